"""Generic keyed-table changes: put, update and delete by key, and table truncation.

Plain Parquet tables cannot be changed in place, so each change takes a
table and a batch and returns the new table (and the rows it affected);
write the result to a new location, never over its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def put_items(table: DataFrame, items: DataFrame, keys: list[str], seq: str | None = None) -> DataFrame:
    """Insert or replace whole rows by key; within the batch the highest ``seq`` wins."""
    batch = items.select(*table.columns, *([seq] if seq and seq not in table.columns else []))
    if seq is not None:
        others = [c for c in batch.columns if c not in keys]
        batch = batch.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(seq)).alias("_r")).select(*keys, "_r.*")
    return table.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*table.columns))


def delete_items(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The table without the given keys, and the rows that were removed."""
    k = keys_df.select(*keys).distinct()
    return table.join(k, keys, "left_anti"), table.join(k, keys, "left_semi")


def update_items(table: DataFrame, changes: DataFrame, keys: list[str],
                 sets: dict[str, Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply assignments to rows matched by key; returns (table, new rows, rejected changes).

    Every assignment reads the old row (``old.<col>``) or the change
    (``new.<col>``); keys cannot be assigned. A key repeated in the batch is
    an error, and changes for absent keys are returned as rejects.
    """
    if set(sets) & set(keys):
        raise ValueError("key columns cannot be updated")
    dup = changes.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dup:
        raise ValueError("a key occurs more than once in the update batch")
    old, new = table.alias("old"), changes.alias("new")
    cond = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in keys]
    matched = old.join(new, cond, "inner").select(
        *[(sets[c] if c in sets else F.col(f"old.{c}")).alias(c) for c in table.columns])
    rejects = changes.join(table.select(*keys), keys, "left_anti")
    return table.join(changes.select(*keys), keys, "left_anti").unionByName(matched), matched, rejects


def truncate_table(spark: SparkSession, name: str) -> int:
    """Remove all rows of a managed table, keeping its schema; returns the rows removed."""
    removed = spark.table(name).count()
    spark.sql(f"TRUNCATE TABLE {name}")
    return removed
