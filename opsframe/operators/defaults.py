"""Defaults for new rows: serial ids, creation times and identifiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.functions.ordering import with_position
from opsframe.functions.periods import ts_lit


def assign_defaults(rows: DataFrame, existing: DataFrame, order: list[Column | str], now: dt.datetime,
                    id_col: str = "id", ts_col: str | None = None, uuid_col: str | None = None) -> DataFrame:
    """Fill missing serial ids after the table's largest id, missing times with ``now``, and UUIDs.

    Ids are dense and follow ``order`` among the rows that lack one. They are
    numbered with a distributed global position, not a single-partition
    window; the table's largest id is one aggregate row.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_max"))
    needs = rows.filter(F.col(id_col).isNull())
    numbered = with_position(needs, order, "_pos").withColumn("_one", F.lit(1)).join(
        F.broadcast(top.withColumn("_one", F.lit(1))), "_one").withColumn(
        id_col, (F.col("_max") + F.col("_pos")).cast("bigint")).drop("_one", "_max", "_pos")
    out = rows.filter(F.col(id_col).isNotNull()).unionByName(numbered.select(*rows.columns))
    if ts_col is not None:
        out = out.withColumn(ts_col, F.coalesce(F.col(ts_col), ts_lit(now)))
    if uuid_col is not None:
        out = out.withColumn(uuid_col, F.coalesce(F.col(uuid_col), F.expr("uuid()")))
    return out
