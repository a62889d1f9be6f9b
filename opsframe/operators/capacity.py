"""Scheduled scaling limits attached to samples, as a cyclic as-of lookup over the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DAY_US = 86_400 * 1_000_000
WEEK_US = 7 * DAY_US
# 1970-01-01 was a Thursday: four days after the Sunday that starts its week.
EPOCH_WEEKDAY = 4


def week_offset(ts: Column) -> Column:
    """Microseconds since Sunday 00:00 UTC of the week holding ``ts``."""
    return F.pmod(F.unix_micros(ts) + F.lit(EPOCH_WEEKDAY * DAY_US), F.lit(WEEK_US))


def _days(field: Column) -> Column:
    """Weekdays (0 = Sunday) named by a cron day field: ``*``, ``a``, ``a-b`` or a comma list."""
    parts = F.split(field, ",")
    expanded = F.transform(parts, lambda p: F.when(p == "*", F.sequence(F.lit(0), F.lit(6))).when(
        F.instr(p, "-") > 0,
        F.sequence(F.split(p, "-")[0].try_cast("int"), F.split(p, "-")[1].try_cast("int"))).otherwise(
        F.array(p.try_cast("int"))))
    return F.array_distinct(F.flatten(expanded))


def firings(actions: DataFrame) -> DataFrame:
    """Each action's weekly firing times from ``Recurrence`` = ``M H * * D``."""
    fields = F.split(F.trim(F.col("Recurrence")), r"\s+")
    minute, hour = fields[0].try_cast("int"), fields[1].try_cast("int")
    return actions.select("*", F.explode(_days(fields[4])).alias("_day"), minute.alias("_m"), hour.alias("_h")).select(
        "*", (F.col("_day") * F.lit(DAY_US) + F.col("_h") * F.lit(3600 * 1_000_000)
              + F.col("_m") * F.lit(60 * 1_000_000)).alias("fire")).drop("_day", "_m", "_h")


def in_force(samples: DataFrame, actions: DataFrame, group_col: str = "group_name") -> DataFrame:
    """Attach the action whose latest firing at or before each sample is the most recent.

    Firings of a group are few, so they travel as one sorted array per group
    (broadcast after a size check); a sample picks the last firing at or
    before its place in the week, or else the last one of the week before.
    """
    fires = firings(actions).groupBy("AutoScalingGroupName").agg(F.array_sort(F.collect_list(F.struct(
        "fire", "ScheduledActionName", "MinSize", "MaxSize", "DesiredCapacity"))).alias("_fires"))
    joined = samples.join(fires.withColumnRenamed("AutoScalingGroupName", group_col),
                          group_col, "left")
    here = week_offset(F.col("ts"))
    before = F.filter("_fires", lambda f: f["fire"] <= here)
    chosen = F.coalesce(F.try_element_at(before, F.lit(-1)), F.try_element_at(F.col("_fires"), F.lit(-1)))
    return joined.withColumn("_a", chosen).drop("_fires")


def scheduled_capacity(points: DataFrame, actions: DataFrame, group: str) -> DataFrame:
    """CPU samples of one scaling group with the scheduled limits in force."""
    name = F.try_element_at("dims", F.lit("AutoScalingGroupName"))
    samples = points.filter((F.col("metric") == "CPUUtilization") & (name == F.lit(group))).select(
        "ts", F.try_element_at("dims", F.lit("InstanceId")).alias("instance_id"), "value",
        name.alias("group_name"))
    acts = actions.filter(F.col("AutoScalingGroupName") == group)
    return in_force(samples, acts).select(
        "ts", "instance_id", "value", F.col("_a.ScheduledActionName").alias("action_name"),
        F.col("_a.MinSize").alias("min_size"), F.col("_a.MaxSize").alias("max_size"),
        F.col("_a.DesiredCapacity").alias("desired"))
