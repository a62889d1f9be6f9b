"""Every job that persists its result writes, reports and reads back consistently."""

from pyspark.sql import functions as F

from opsframe.plans import alarms, requests
from opsframe.session import scratch_path


def test_alarm_state_writer(spark, sf0001):
    base = scratch_path(spark, "writers")
    report = alarms.write_states(spark, sf0001, f"{base}/alarms")
    states = spark.read.parquet(f"{base}/alarms/states")
    assert report["states"] == states.count()
    assert report["transitions"] == spark.read.parquet(f"{base}/alarms/transitions").count()
    assert states.filter(F.col("state").isNull()).count() == 0
