"""Global positions and percentiles must be complete on inputs large enough to be sorted in many partitions."""

from pyspark.sql import functions as F

from opsframe.functions.ordering import with_position
from opsframe.functions.quantiles import exact_percentiles


def test_every_row_gets_one_position(spark):
    n = 1_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = with_position(rows, ["key"]).agg(F.count("pos"), F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(found) == (n, n, 1, n)


def test_percentiles_do_not_depend_on_reused_shuffles(spark):
    rows = spark.range(700_007).select((F.col("id") % 7).alias("g"), F.floor(F.col("id") / 7).cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = exact_percentiles(rows, ["g"], "v", [50, 90]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {(r.g, r.p50, r.p90) for r in found} == {(g, 50_000.0, 90_000.0) for g in range(7)}
