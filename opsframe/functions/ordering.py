"""Positions in a global order without pulling all rows into one task.

A window with an ``orderBy`` and no ``partitionBy`` moves every row to a
single partition. ``with_position`` instead sorts with range partitioning,
tags each row with ``monotonically_increasing_id`` (partition index in the
upper bits, row index in the lower 33), and adds the row counts of earlier
partitions. A range-partitioned sort may cut its partitions differently when
it runs again, so the tagged rows are checkpointed once, and both the counts
and the rows come from that copy. The per-partition count table has one row
per partition, so it is broadcast with a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import work_dir

_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column | str], name: str = "pos", start: int = 1) -> DataFrame:
    """Add a dense 1-based position in ``order``; order keys should be unique."""
    work_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    idx = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.withColumn("_pid", part)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + idx + F.lit(start)).cast("bigint"))
        .drop("_pid", "_off", "_mid")
    )


def top_k(df: DataFrame, order: list[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered from 1 (a top-k report)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
