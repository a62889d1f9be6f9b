"""Exact, linearly interpolated percentiles without buffering a group in one task.

The rows are sorted by (group, value) with range partitioning, so a group
holding a large share of the rows is split across many tasks. Each sorted
partition is summarized per group (row count and first row index), which
gives every group its size and every partition piece its starting rank.
Only the rows at the ranks the percentiles need (two per percentile and
group) are then picked out by their row id, and interpolated per group.
The sorted, numbered rows are used twice, and a second sort may cut its
partitions differently, so they are checkpointed (keys, value and row id only).

For ``n`` sorted values the p-th percentile sits at 1-based position
``1 + (n - 1) * p / 100``; between two positions it interpolates linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import work_dir


_ROW_BITS = 33


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: list[float],
                      names: list[str] | None = None, count_name: str | None = None) -> DataFrame:
    """Per group of ``keys``: the exact percentiles ``ps`` (0-100) of non-null ``value``."""
    names = names or [f"p{int(p) if float(p).is_integer() else p}" for p in ps]
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    work_dir(df.sparkSession)
    tagged = rows.orderBy(*keys, "_v").withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    pid = F.shiftright("_mid", _ROW_BITS)
    idx = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    pieces = tagged.groupBy(pid.alias("_pid"), *keys).agg(F.count(F.lit(1)).alias("_c"), F.min(idx).alias("_first"))
    by_group = Window.partitionBy(*keys)
    pieces = pieces.withColumn(
        "_before", F.coalesce(F.sum("_c").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).withColumn("_n", F.sum("_c").over(by_group))
    position = [F.lit(1.0) + (F.col("_n") - 1) * F.lit(p / 100.0) for p in ps]
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(h), F.ceil(h)) for h in position])))
    need = pieces.select("*", F.explode(wanted).alias("_rank")).filter(
        (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_c")))
    need = need.select(*keys, "_rank", "_n",
                       (F.shiftleft(F.col("_pid"), _ROW_BITS) + F.col("_first") + F.col("_rank") - F.col("_before")
                        - F.lit(1)).alias("_mid"))
    # The wanted rows are a few per group; adaptive execution broadcasts them once their size is known.
    picked = tagged.select("_mid", "_v").join(need, "_mid")
    per_group = picked.groupBy(*keys).agg(F.first("_n").alias("_n"),
                                          F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    out = []
    for h, name in zip(position, names):
        lo, hi = F.floor(h), F.ceil(h)
        v_lo, v_hi = F.element_at("_at", lo), F.element_at("_at", hi)
        out.append((v_lo + (v_hi - v_lo) * (h - lo)).alias(name))
    cols = [*keys, *out]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    return per_group.select(*cols)
