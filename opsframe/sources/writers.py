"""Writers that create, copy and append tables and report what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty Parquet table at ``path`` if it is absent, and return it."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> int:
    """Write ``df`` and return the number of rows written, in the same pass."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return int(obs.get["rows"])


def snapshot_id(table: str, suffix: str, stamp: str) -> str:
    """``<table>-<suffix>-<stamp>`` lower-cased, ``_`` to ``-``, at most 255 characters."""
    return f"{table}-{suffix}-{stamp}".lower().replace("_", "-")[:255]


def metric_sink(points: DataFrame, path: str) -> int:
    """Append datapoints to a metric store partitioned by namespace and UTC date; returns points written."""
    return write_counted(points.withColumn("date", F.to_date("ts")), path, mode="append",
                         partition_by=["namespace", "date"])


def rekeyed_copy(df: DataFrame, part_key: str, sort_key: list[str], path: str) -> int:
    """Write every attribute under a second key: partitioned by ``part_key``, sorted within by ``sort_key``.

    Rows lacking any key column are left out. Rows are dealt out by ranges of
    both keys, so a large ``part_key`` value spreads over several tasks, each
    with its own sort-key range, and min/max statistics skip files on such
    ranges. The copy must be rebuilt after the table changes.
    """
    keyed = df.dropna(subset=[part_key, *sort_key])
    laid_out = keyed.repartitionByRange(part_key, *sort_key).sortWithinPartitions(part_key, *sort_key)
    return write_counted(laid_out, path, mode="errorifexists", partition_by=[part_key])
