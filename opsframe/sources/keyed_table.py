"""A stored table whose rows can be changed by key without a rewrite of the rest.

Rows lie in buckets by a hash of their key. A change writes new files for the buckets that it touches, and then a short
list that names, for every bucket, the version that holds its current rows. The list is what makes a version real: a
job that ends before writing it leaves the table as it was, and running the job again replaces its own files.
Earlier versions stay readable.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def written_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete folders under ``folder``, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [status.getPath() for status in files.listStatus(path)]
    return sorted(int(p.getName()) for p in found if p.getName().isdigit() and files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


class KeyedTable:
    """A table under ``path`` with the columns of ``schema``, changed by ``keys`` in ``buckets`` parts.

    ``buckets`` is fixed when the table is made: choose it so that one bucket is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path, schema, keys, buckets

    def bucket(self) -> Column:
        """The bucket of a row with the key columns."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets of ``keys``: a bounded list, however many keys there are."""
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())

    def versions(self) -> list[int]:
        return written_versions(self.spark, f"{self.path}/lists")

    def _current(self, version: int) -> dict[int, int]:
        return {r.bucket: r.written for r in self.spark.read.parquet(f"{self.path}/lists/{version:010d}").collect()}

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0."""
        self._write(0, {}, list(range(self.buckets)), rows)

    def _write(self, version: int, current: dict[int, int], buckets: list[int], rows: DataFrame) -> None:
        # Each bucket's rows go to one task, or to several if they are many.
        spread = rows.select(*self.schema.names).withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket")
        # Bloom filters on the keys, no larger than the keys need, let a lookup skip files that lack them.
        blooms = {f"parquet.bloom.filter.enabled#{key}": "true" for key in self.keys} | {"parquet.bloom.filter.adaptive.enabled": "true"}
        spread.write.mode("overwrite").options(**blooms).partitionBy("_bucket").parquet(f"{self.path}/rows/_version={version}")
        current = current | dict.fromkeys(buckets, version)
        names = self.spark.createDataFrame(sorted(current.items()), "bucket int, written int")
        names.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/{version:010d}")

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The rows of a version (the newest by default), in all buckets or only in some. Other buckets' files are not opened."""
        current = self._current(self.versions()[-1] if version is None else version)
        wanted = {b: v for b, v in current.items() if buckets is None or b in buckets}
        schema = StructType(list(self.schema)).add("_version", "integer").add("_bucket", "integer")
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/rows")
        by_version: dict[int, list[int]] = {}
        for bucket, written in wanted.items():
            by_version.setdefault(written, []).append(bucket)
        chosen = F.lit(False)
        for written, own in by_version.items():
            chosen = chosen | ((F.col("_version") == written) & F.col("_bucket").isin(own))
        return rows.filter(chosen).select(*self.schema.names)

    def find(self, keys: list[tuple]) -> DataFrame:
        """The rows with one of a few full keys. Only their buckets are opened, and in those only parts that may hold them."""
        types = StructType([self.schema[key] for key in self.keys])
        wanted = F.lit(False)
        for key in keys:
            same = [F.col(name) == F.lit(value) for name, value in zip(self.keys, key, strict=True)]
            wanted = wanted | reduce(and_, same)
        return self.read(buckets=self.touched(self.spark.createDataFrame(keys, types))).filter(wanted)

    def change(self, buckets: list[int], new_rows: Callable[[DataFrame], DataFrame], version: int | None = None, based_on: int | None = None) -> int:
        """Replace the rows of ``buckets`` by ``new_rows`` of them, and return the new version.

        ``version`` names the new version, so that a repeated job replaces its own; later ones are ignored. ``new_rows``
        gets the current rows, or those of the version ``based_on``. All keys of its result must belong to ``buckets``.
        """
        earlier = [v for v in self.versions() if version is None or v < version]
        version = earlier[-1] + 1 if version is None else version
        rows = self.read(earlier[-1] if based_on is None else based_on, buckets)
        self._write(version, self._current(earlier[-1]), buckets, new_rows(rows))
        return version
