"""Named Parquet tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read every row of a table, or only the named columns (pruned at the scan).

    Stored times are UTC, so the session's days and time windows are set to UTC as well.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
