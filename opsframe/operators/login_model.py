"""A model of how many logins to expect at each minute of the week, with a band around it.

Logins follow the time of day, and working days differ from weekends. The expected count of a minute is the median over
the training days of its kind of all minutes within ``reach`` of the same time of day, and the spread is their median
distance from it, so a login storm in the training days moves neither. Counts vary by chance even in a steady hour;
the spread is therefore at least the square root of the expected count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.functions.periods import period_start, periods_column


def _minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def minute_counts(points: DataFrame, start: dt.datetime, end: dt.datetime, metric: str = "UserLoginCount") -> DataFrame:
    """``period_start, logins`` for every minute of ``[start, end)``; minutes without points count zero."""
    minutes = points.sparkSession.range(1).select(F.explode(periods_column(start, end, 60)).alias("period_start"))
    counted = points.filter(F.col("metric") == metric).groupBy(period_start("ts", 60).alias("period_start")).agg(F.sum("value").alias("logins"))
    return minutes.join(counted, "period_start", "left").select("period_start", F.coalesce("logins", F.lit(0.0)).alias("logins"))


def fit_login_model(counts: DataFrame, width: float = 4.0, reach: int = 10) -> DataFrame:
    """One row per minute of the week, from Monday 00:00 on: ``minute_of_week, expected, lower, upper, samples``.

    Days of a kind without any training day take the profile of the other kind.
    """
    day = F.weekday("period_start")
    near = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    pooled = counts.select((day >= 5).alias("weekend"), _minute_of_day(F.col("period_start")).alias("at"), "logins", near.alias("off")).select(
        "weekend", F.pmod(F.col("at") + F.col("off"), F.lit(1440)).alias("minute"), "logins")
    middle = pooled.groupBy("weekend", "minute").agg(F.median("logins").alias("expected"), F.count(F.lit(1)).alias("samples"))
    spread = pooled.join(middle, ["weekend", "minute"]).groupBy("weekend", "minute").agg(F.median(F.abs(F.col("logins") - F.col("expected"))).alias("mad"))
    # A median distance times this constant estimates a normal distribution's standard deviation.
    band = F.lit(width) * F.greatest(1.4826 * F.col("mad"), F.sqrt(F.greatest("expected", F.lit(1.0))))
    profile = middle.join(spread, ["weekend", "minute"]).select("minute", "weekend", F.struct("expected", band.alias("band"), "samples").alias("fit"))
    kinds = profile.groupBy("minute").agg(F.max(F.when(~F.col("weekend"), F.col("fit"))).alias("working"), F.max(F.when(F.col("weekend"), F.col("fit"))).alias("free"))
    week = kinds.select("minute", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day"), "working", "free")
    fit = F.when(F.col("day") >= 5, F.coalesce("free", "working")).otherwise(F.coalesce("working", "free"))
    return week.select((F.col("day") * 1440 + F.col("minute")).alias("minute_of_week"), fit.alias("f")).select(
        "minute_of_week", "f.expected", F.greatest(F.lit(0.0), F.col("f.expected") - F.col("f.band")).alias("lower"),
        (F.col("f.expected") + F.col("f.band")).alias("upper"), "f.samples")


def unexpected_minutes(counts: DataFrame, model: DataFrame) -> DataFrame:
    """The minutes whose count lies outside the model's band."""
    at = F.weekday("period_start") * 1440 + _minute_of_day(F.col("period_start"))
    return counts.withColumn("minute_of_week", at).join(model, "minute_of_week").filter("logins < lower OR logins > upper").select(
        "period_start", "logins", "expected", "lower", "upper")
