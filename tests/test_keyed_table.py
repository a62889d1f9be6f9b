"""A stored table changed by key, against the same changes on a plain dictionary."""

import pytest
from pyspark.sql import functions as F

from opsframe.operators import keyed
from opsframe.sources.keyed_table import KeyedTable

KEYS = ["id", "kind"]


def _scanned(frame) -> int:
    """Rows that left the scan of a collected frame."""
    leaf = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


@pytest.fixture
def table(spark, tmp_path):
    rows = spark.range(5000).select(F.concat(F.lit("k"), F.sha1(F.col("id").cast("string"))).alias("id"), F.lit("a").alias("kind"), F.col("id").alias("n"))
    found = KeyedTable(spark, str(tmp_path / "table"), rows.schema, KEYS, buckets=8)
    found.create(rows)
    return found


def test_changes_rewrite_only_their_buckets(spark, table):
    before = {(r.id, r.kind): r.n for r in table.read().collect()}
    assert len(before) == 5000
    some = sorted(before)[:2]
    new = spark.createDataFrame([(*some[0], -1), ("new", "a", -2)], table.schema)
    version = table.change(table.touched(new), lambda rows: keyed.put_items(rows, new, KEYS))
    gone = spark.createDataFrame([some[1]], "id string, kind string")
    table.change(table.touched(gone), lambda rows: keyed.delete_items(rows, gone, KEYS)[0])
    expected = before | {some[0]: -1, ("new", "a"): -2}
    del expected[some[1]]
    assert {(r.id, r.kind): r.n for r in table.read().collect()} == expected
    assert {(r.id, r.kind): r.n for r in table.read(0).collect()} == before
    assert list(table._current(version).values()).count(version) == len(table.touched(new))
    # A repeated change replaces its own files, and the versions after it stand on it.
    table.change(table.touched(new), lambda rows: keyed.put_items(rows, new, KEYS), version)
    assert table.read(version).count() == 5001


def test_lookups_skip_what_cannot_hold_the_key(table):
    known = table.read().filter("n = 77").first()
    found = table.find([(known.id, "a"), ("k5 is no key", "a")])
    assert [r.n for r in found.collect()] == [77]
    assert _scanned(found) < 1500
    missing = table.find([("k5 is no key", "a")])
    assert missing.collect() == [] and _scanned(missing) == 0
