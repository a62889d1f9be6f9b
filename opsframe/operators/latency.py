"""Latency percentiles from small stored summaries, for reports over any span without another look at the requests.

A summary is a quantile sketch of one minute of one instance: its size is bounded, and sketches can be merged. A
percentile read from merged sketches is one of the samples, and with ``SKETCH_K`` its rank is off by well under one
percent of the samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.functions.periods import period_start
from opsframe.operators.requests import served

SKETCH_K = 1000
SPANS = ["hour", "day", "week"]


def minute_summaries(log: DataFrame) -> DataFrame:
    """One sketch and sample count per service, instance and minute, with the UTC ``day`` to store it under."""
    samples = served(log, ["ts", "service", "target_id", "latency_ms"]).filter(F.col("latency_ms").isNotNull())
    return samples.groupBy("service", "target_id", period_start("ts", 60).alias("period_start")).agg(
        F.expr(f"kll_sketch_agg_double(latency_ms, {SKETCH_K})").alias("sketch"), F.count(F.lit(1)).alias("sample_count")
    ).withColumn("day", F.to_date("period_start"))


def _merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.expr(f"kll_merge_agg_double(sketch, {SKETCH_K})").alias("sketch"), F.sum("sample_count").alias("sample_count"))


def percentile_rollup(summaries: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Percentiles per span (hour, day, Monday week), service and instance, and over all instances (null ``target_id``).

    Each span merges the sketches of the next shorter one, so minutes are read once.
    """
    out, finer = [], summaries
    for span in SPANS:
        finer = _merged(finer, F.date_trunc(span, "period_start").alias("period_start"), "service", "target_id")
        whole = _merged(finer, "period_start", "service").withColumn("target_id", F.lit(None).cast("string"))
        out.append(finer.unionByName(whole).withColumn("span", F.lit(span)))
    found = out[0].unionByName(out[1]).unionByName(out[2])
    named = [F.expr(f"kll_sketch_get_quantile_double(sketch, {p / 100}D)").alias(f"p{p}") for p in percentiles]
    return found.select("span", "period_start", "service", "target_id", *named, "sample_count")
