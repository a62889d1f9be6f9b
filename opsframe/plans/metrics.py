"""Metric jobs over ``metric_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators import dashboards, inventory, metrics
from opsframe.operators import requests as rq
from opsframe.plans import requests
from opsframe.plans.requests import WEEK_END, WEEK_START
from opsframe.session import work_dir
from opsframe.sources.tables import read_table


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_points")


_DIMS_KEY_SQL = "to_json(list_sort(map_entries(dims)))::VARCHAR"


def period_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.period_stats(_points(spark, root), 60)


PERIOD_STATS_SQL = f"""
SELECT namespace, metric, {_DIMS_KEY_SQL} AS dims_key,
       time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS period_start,
       sum(value) AS sum, avg(value) AS avg, max(value) AS max, count(value) AS sample_count
FROM metric_points WHERE value IS NOT NULL GROUP BY ALL
"""


def period_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return metrics.period_percentiles(_points(spark, root), 300, (90, 99))


PERIOD_PERCENTILES_SQL = f"""
SELECT namespace, metric, {_DIMS_KEY_SQL} AS dims_key,
       time_bucket(INTERVAL 300 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS period_start,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99, count(value) AS sample_count
FROM metric_points WHERE value IS NOT NULL GROUP BY ALL
"""


def fill_missing_periods(spark: SparkSession, root: str) -> DataFrame:
    return metrics.fill_missing_periods(_points(spark, root), WEEK_START, WEEK_END, 60)


FILL_MISSING_PERIODS_SQL = f"""
WITH p AS (SELECT *, {_DIMS_KEY_SQL} AS dims_key FROM metric_points),
s AS (SELECT DISTINCT namespace, metric, dims_key FROM p),
g AS (SELECT s.*, t AS period_start FROM s,
      range(TIMESTAMPTZ '2026-11-02 00:00:00+00', TIMESTAMPTZ '2026-11-09 00:00:00+00', INTERVAL 60 SECOND) r(t)),
a AS (SELECT namespace, metric, dims_key,
             time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS period_start,
             count(value) AS sample_count, sum(value) AS sum
      FROM p WHERE ts >= TIMESTAMPTZ '2026-11-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-11-09 00:00:00+00'
      GROUP BY ALL)
SELECT g.namespace, g.metric, g.dims_key, g.period_start, coalesce(a.sample_count, 0) AS sample_count, a.sum
FROM g LEFT JOIN a USING (namespace, metric, dims_key, period_start)
"""


def list_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.list_metrics(_points(spark, root))


LIST_METRICS_SQL = f"""
SELECT namespace, metric, {_DIMS_KEY_SQL} AS dims_key, min(ts) AS first_ts, max(ts) AS last_ts
FROM metric_points GROUP BY ALL
"""


def capacity_recommendation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.capacity_recommendation(_points(spark, root), 300, 50.0, 1, 4)


CAPACITY_RECOMMENDATION_SQL = """
WITH s AS (SELECT dims['AutoScalingGroupName'] AS group_name, dims['InstanceId'] AS instance_id,
                  time_bucket(INTERVAL 300 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS period_start, value
           FROM metric_points
           WHERE metric = 'CPUUtilization' AND value IS NOT NULL AND dims['AutoScalingGroupName'] IS NOT NULL),
g AS (SELECT group_name, period_start, count(DISTINCT instance_id) AS instances, avg(value) AS avg_cpu
      FROM s GROUP BY ALL)
SELECT *, least(4, greatest(1, ceil(instances * avg_cpu / 50)))::INT AS recommended FROM g
"""


def dashboard_series(spark: SparkSession, root: str) -> DataFrame:
    """Panel series over the published metrics, the points derived from requests, and host counts from probes."""
    hosts = requests.healthy_host_counts(spark, root).filter(F.col("target_group").isNotNull())
    points = _points(spark, root).unionByName(rq.app_datapoints(requests.app_points(spark, root))).unionByName(rq.host_datapoints(hosts))
    return dashboards.dashboard_series(points, dashboards.panel_table(spark))


def fleet_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Series of the fleet dashboard: storage posture by region, hosts and traffic by target group, function duration."""
    work_dir(spark)
    posture = inventory.posture_datapoints(inventory.posture_by_scan(read_table(spark, root, "resource_pages")))
    functions = _points(spark, root).filter((F.col("namespace") == "Infra/Function") & (F.col("metric") == "Duration"))
    # A count at the end of a minute belongs to the period that ends there.
    hosts = rq.host_datapoints(requests.healthy_host_counts(spark, root)).withColumn("ts", F.col("ts") - F.expr("INTERVAL 60 SECONDS"))
    served = rq.served(read_table(spark, root, "request_log"), ["ts", "target_group", "latency_ms"])
    traffic = served.select(F.inline(F.array(
        F.struct(F.lit("RequestCount").alias("metric"), F.col("target_group").alias("series"), "ts", F.lit(1.0).alias("value")),
        F.struct(F.lit("TargetResponseTime").alias("metric"), F.col("target_group").alias("series"), "ts", F.col("latency_ms").alias("value")))))
    points = traffic
    for published, dim in ((posture, "region"), (functions, "FunctionName"), (hosts, "TargetGroup")):
        points = points.unionByName(published.select("metric", F.try_element_at("dims", F.lit(dim)).alias("series"), "ts", "value"))
    # Plain statistics and each percentile read the points.
    return dashboards.fleet_series(points.checkpoint())


FLEET_DASHBOARD_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, target_group, latency_ms FROM request_log WHERE endpoint <> '/health'),
t AS (SELECT *, time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS p FROM r)
SELECT 'RequestCount' AS metric, 'Sum' AS stat, target_group AS series, 60 AS period_s, p AS period_start, count(*)::DOUBLE AS value
FROM t GROUP BY ALL
UNION ALL SELECT 'TargetResponseTime', 'Average', target_group, 60, p, avg(latency_ms) FROM t WHERE latency_ms IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'TargetResponseTime', 'p99', target_group, 60, p, quantile_cont(latency_ms, 0.99) FROM t
          WHERE latency_ms IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'Duration', 'p90', dims['FunctionName'], 300, time_bucket(INTERVAL 300 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS p,
                 quantile_cont(value, 0.9) FROM metric_points
          WHERE namespace = 'Infra/Function' AND metric = 'Duration' AND value IS NOT NULL AND dims['FunctionName'] IS NOT NULL GROUP BY ALL
"""
