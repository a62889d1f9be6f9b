"""Half-open time intervals: merging those that overlap, and finding the one that holds a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def _merged(pieces: DataFrame, window) -> DataFrame:
    """Unite pieces of one window that overlap or touch; the key columns are ``day`` and ``started``, ``ended``."""
    before = F.max("ended").over(window.rowsBetween(Window.unboundedPreceding, -1))
    apart = pieces.withColumn("_new", F.coalesce((F.col("started") > before).cast("int"), F.lit(1)))
    numbered = apart.withColumn("_nth", F.sum("_new").over(window.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("day", "_nth").agg(F.min("started").alias("started"), F.max("ended").alias("ended")).drop("_nth")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Unite intervals ``started, ended`` (timestamps) that overlap or touch, directly or through others.

    Intervals are cut at midnight and merged day by day. Only pieces that reach midnight, two a day at most, are then
    joined over all days.
    """
    cut = intervals.select(F.unix_micros("started").alias("a"), F.unix_micros("ended").alias("b")).filter("a < b")
    days = cut.withColumn("day", F.explode(F.sequence(F.floor(F.col("a") / _DAY), F.floor((F.col("b") - 1) / _DAY))))
    pieces = days.select("day", F.greatest("a", F.col("day") * _DAY).alias("started"), F.least("b", (F.col("day") + 1) * _DAY).alias("ended"))
    daily = _merged(pieces, Window.partitionBy("day").orderBy("started", "ended"))
    at_midnight = (F.col("started") % _DAY == 0) | (F.col("ended") % _DAY == 0)
    over_days = _merged(daily.filter(at_midnight).withColumn("day", F.lit(0).cast("long")), Window.orderBy("started", "ended"))
    whole = daily.filter(~at_midnight).unionByName(over_days)
    return whole.select(F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"))


def join_interval(events: DataFrame, ts: str, intervals: DataFrame, step_s: int = 3600) -> DataFrame:
    """Add ``started`` and ``ended`` of the interval that holds ``ts``; events outside all of them are left out.

    Intervals are listed under each step of time that they cover, so the join is on equal steps, not on a range.
    """
    width = step_s * 1_000_000
    step = lambda micros: F.floor(micros / width)
    listed = intervals.withColumn("_step", F.explode(F.sequence(step(F.unix_micros("started")), step(F.unix_micros("ended") - 1))))
    inside = (F.col(ts) >= F.col("started")) & (F.col(ts) < F.col("ended"))
    return events.withColumn("_step", step(F.unix_micros(ts))).join(listed, "_step").filter(inside).drop("_step")
