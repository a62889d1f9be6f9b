from pyspark.sql import functions as F

from opsframe.operators import keyed


def _table(spark):
    return spark.createDataFrame([("a", "x", 10), ("b", "x", 5)], "k string, c string, stock bigint")


def test_put_update_delete_sequence(spark):
    t = _table(spark)
    t = keyed.put_items(t, spark.createDataFrame([("n", "x", 25, 1), ("n", "x", 30, 2)],
                                                 "k string, c string, stock bigint, seq int"), ["k", "c"], "seq")
    assert sorted(tuple(r) for r in t.collect()) == [("a", "x", 10), ("b", "x", 5), ("n", "x", 30)]
    changes = spark.createDataFrame([("n", "x", 5), ("zz", "x", 1)], "k string, c string, delta bigint")
    t, new, rejects = keyed.update_items(t, changes, ["k", "c"], {"stock": F.col("old.stock") - F.col("new.delta")})
    assert [r.stock for r in new.collect()] == [25] and [r.k for r in rejects.collect()] == ["zz"]
    t, removed = keyed.delete_items(t, spark.createDataFrame([("n", "x")], "k string, c string"), ["k", "c"])
    assert [r.stock for r in removed.collect()] == [25] and t.count() == 2


def test_truncate(spark):
    spark.sql("DROP TABLE IF EXISTS opsframe_truncate_demo")
    _table(spark).write.saveAsTable("opsframe_truncate_demo")
    assert keyed.truncate_table(spark, "opsframe_truncate_demo") == 2
    assert spark.table("opsframe_truncate_demo").count() == 0
    assert spark.table("opsframe_truncate_demo").columns == ["k", "c", "stock"]
    spark.sql("DROP TABLE opsframe_truncate_demo")
