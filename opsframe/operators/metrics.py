"""Period statistics, percentiles, gap filling and series listings for datapoints.

Datapoints: ts, namespace, metric, dims MAP<STRING,STRING>, unit, value.
A series is (namespace, metric, dims_key); periods are epoch-aligned and
half-open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.functions.periods import period_start, periods_column, ts_lit
from opsframe.functions.quantiles import exact_percentiles
from opsframe.functions.series import dims_key

SERIES = ["namespace", "metric", "dims_key"]


def with_series(points: DataFrame) -> DataFrame:
    return points.withColumn("dims_key", dims_key("dims"))


def period_stats(points: DataFrame, period_s: int = 60) -> DataFrame:
    """Sum, average, maximum and sample count per series and period (non-null values)."""
    rows = with_series(points.filter(F.col("value").isNotNull()))
    return rows.groupBy(*SERIES, period_start("ts", period_s).alias("period_start")).agg(
        F.sum("value").alias("sum"), F.avg("value").alias("avg"), F.max("value").alias("max"),
        F.count("value").alias("sample_count"))


def period_percentiles(points: DataFrame, period_s: int = 300, ps: tuple[float, ...] = (90, 99)) -> DataFrame:
    """Exact, linearly interpolated percentiles per series and period.

    Computed by sorting (see ``functions.quantiles``), so a busy series never
    has its values buffered in a single task.
    """
    rows = with_series(points.filter(F.col("value").isNotNull())).withColumn(
        "period_start", period_start("ts", period_s))
    return exact_percentiles(rows, [*SERIES, "period_start"], "value", list(ps), count_name="sample_count")


def fill_missing_periods(points: DataFrame, start: dt.datetime, end: dt.datetime, period_s: int = 60) -> DataFrame:
    """One row per series present and per period of ``[start, end)``; silent periods get count 0.

    The grid is generated per series with ``sequence``/``explode`` and
    left-joined to the per-period aggregates on (series, period).
    """
    keyed = with_series(points)
    lo, hi = ts_lit(start), ts_lit(end)
    in_window = keyed.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
    stats = in_window.groupBy(*SERIES, period_start("ts", period_s).alias("period_start")).agg(
        F.count("value").alias("sample_count"), F.sum("value").alias("sum"))
    grid = keyed.select(*SERIES).distinct().select(
        *SERIES, F.explode(periods_column(start, end, period_s)).alias("period_start"))
    return grid.join(stats, [*SERIES, "period_start"], "left").select(
        *SERIES, "period_start", F.coalesce("sample_count", F.lit(0)).alias("sample_count"), "sum")


def list_metrics(points: DataFrame, namespace: str | None = None) -> DataFrame:
    """Distinct series (optionally of one namespace) with their first and last timestamps."""
    rows = points if namespace is None else points.filter(F.col("namespace") == namespace)
    return with_series(rows).groupBy(*SERIES).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def capacity_recommendation(points: DataFrame, period_s: int = 300, target: float = 50.0,
                            lo: int = 1, hi: int = 4) -> DataFrame:
    """Per scaling group and period: instances, mean CPU and the size for the target.

    Each period stands alone: ``min(hi, max(lo, ceil(instances * cpu / target)))``.
    """
    group = F.try_element_at("dims", F.lit("AutoScalingGroupName"))
    cpu = points.filter((F.col("metric") == "CPUUtilization") & F.col("value").isNotNull()
                        & group.isNotNull())
    agg = cpu.groupBy(group.alias("group_name"), period_start("ts", period_s).alias("period_start")).agg(
        F.count_distinct(F.try_element_at("dims", F.lit("InstanceId"))).alias("instances"),
        F.avg("value").alias("avg_cpu"))
    size = F.least(F.lit(hi), F.greatest(F.lit(lo), F.ceil(F.col("instances") * F.col("avg_cpu") / target)))
    return agg.withColumn("recommended", size.cast("int"))
