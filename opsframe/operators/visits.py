"""Visits: a visitor's requests with no long pause between them, and how far each visit led."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.operators.requests import BUSINESS_COUNTERS, served

VISITOR = ["client_ip", "user_agent"]


def _sessions(rows: DataFrame, keys: list[str], pause_s: int) -> DataFrame:
    """Unite rows ``started, ended`` of one key whose pauses are short, and add up what they count."""
    order = Window.partitionBy(*keys).orderBy("started", "ended")
    last = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    paused = F.coalesce(F.unix_micros("started") - F.unix_micros(last) > pause_s * 1_000_000, F.lit(True))
    numbered = rows.withColumn("_new", paused.cast("int")).withColumn("_nth", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    counts = [F.sum(name).alias(name) for name in ("requests", "failed", "signups", "logins", "orders")]
    return numbered.groupBy(*keys, "_nth").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *counts,
        F.min("first_login").alias("first_login"), F.max("last_order").alias("last_order")).drop("_nth")


def visitor_sessions(log: DataFrame, pause_s: int = 1800) -> DataFrame:
    """One row per visit: it ends when the visitor's next request comes more than ``pause_s`` later.

    Visits are found hour by hour and then joined over the hours, so a visitor with very many requests is spread over
    many tasks. A visit is ``converted`` when an order follows its first login.
    """
    rows = served(log.filter(F.col("client_ip").isNotNull()), [*VISITOR, "ts", "endpoint", "http_status", "latency_ms"])
    counted = (F.col("http_status") < 400) & F.col("latency_ms").isNotNull()

    def did(metric: str) -> Column:
        path = next(path for path, name in BUSINESS_COUNTERS.items() if name == metric)
        return F.coalesce(counted & (F.col("endpoint") == path), F.lit(False))

    single = rows.select(
        *VISITOR, F.date_trunc("hour", "ts").alias("hour"), F.col("ts").alias("started"), F.col("ts").alias("ended"), F.lit(1).alias("requests"),
        F.coalesce((F.col("http_status") >= 400).cast("int"), F.lit(0)).alias("failed"), did("UserSignupCount").cast("int").alias("signups"),
        did("UserLoginCount").cast("int").alias("logins"), did("OrdersCount").cast("int").alias("orders"),
        F.when(did("UserLoginCount"), F.col("ts")).alias("first_login"), F.when(did("OrdersCount"), F.col("ts")).alias("last_order"))
    hourly = _sessions(single, [*VISITOR, "hour"], pause_s).drop("hour")
    return _sessions(hourly, VISITOR, pause_s).select(
        *VISITOR, "started", "ended", "requests", "failed", "signups", "logins", "orders",
        F.coalesce(F.col("last_order") >= F.col("first_login"), F.lit(False)).alias("converted"))


def daily_funnel(sessions: DataFrame) -> DataFrame:
    """Per UTC day of their start: visits, those with a login, and converted ones."""
    return sessions.groupBy(F.to_date("started").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("logins") > 0).alias("with_login"), F.count_if("converted").alias("converted"))
