"""Access-log jobs over ``request_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsframe.functions.periods import utc
from opsframe.operators import latency, visits
from opsframe.operators import requests as rq
from opsframe.session import scratch_path, work_dir
from opsframe.sources.tables import read_table
from opsframe.sources.writers import metric_sink, write_counted

WEEK_START = utc("2026-11-02 00:00:00")
WEEK_END = utc("2026-11-09 00:00:00")

LOG_COLUMNS = ["request_id", "ts", "logged_at", "service", "endpoint", "method", "http_status",
               "latency_ms", "bytes_sent", "target_id", "target_group", "client_ip", "user_agent"]


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_log")


def app_points(spark: SparkSession, root: str) -> DataFrame:
    """The app points every metric and alarm job reads."""
    return rq.request_points(rq.unique_requests(_log(spark, root), rq.POINT_COLUMNS))


# SQL for the app points, shared by the reference SQL of the jobs that read them.
APP_POINTS_CTE = """
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn_
                       FROM request_log) WHERE rn_ = 1),
pts AS (
  SELECT request_id, ts, 'Shop/App' AS namespace, 'RequestLatencyMs' AS metric, service, endpoint,
         'Milliseconds' AS unit, round(latency_ms, 2) AS value
  FROM req WHERE endpoint <> '/health' AND http_status IS NOT NULL AND latency_ms IS NOT NULL
  UNION ALL
  SELECT request_id, ts, 'Shop/App', 'ErrorCount', service, endpoint, 'Count', 1.0
  FROM req WHERE endpoint <> '/health' AND http_status >= 400 AND latency_ms IS NOT NULL
  UNION ALL
  SELECT request_id, ts, 'Shop/App',
         CASE endpoint WHEN '/orders' THEN 'OrdersCount' WHEN '/auth/login' THEN 'UserLoginCount'
                       ELSE 'UserSignupCount' END, service, NULL, 'Count', 1.0
  FROM req WHERE http_status < 400 AND latency_ms IS NOT NULL
             AND endpoint IN ('/orders', '/auth/login', '/auth/signup'))
"""


def _clean(log: DataFrame) -> DataFrame:
    return rq.clean_requests(log).select(*LOG_COLUMNS, "day", "late")


def request_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned requests by day and return the stored table."""
    dest = scratch_path(spark, "requests")
    write_request_table(spark, root, dest)
    columns = _clean(_log(spark, root))
    return spark.read.schema(columns.schema).parquet(dest).select(*columns.columns)


def write_request_table(spark: SparkSession, root: str, dest: str) -> dict:
    """Store the cleaned requests by day; report rows read, copies dropped and late rows."""
    log = _log(spark, root)
    read = log.count()
    clean = _clean(log)
    written = write_counted(clean, dest, mode="errorifexists", partition_by=["day"])
    late = spark.read.schema(clean.schema).parquet(dest).filter("late").count()
    return {"rows_read": read, "duplicates_dropped": read - written, "late_rows": late}


REQUEST_LOG_INGEST_SQL = """
SELECT * EXCLUDE (rn_), CAST(ts AS DATE) AS day, (epoch_us(logged_at) - epoch_us(ts)) > 120000000 AS late
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn_ FROM request_log)
WHERE rn_ = 1
"""


def check_unique_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.duplicate_ids(_log(spark, root))


CHECK_UNIQUE_REQUESTS_SQL = """
SELECT request_id, count(*) AS copies FROM request_log GROUP BY request_id HAVING count(*) > 1
"""


def request_metrics_publish(spark: SparkSession, root: str) -> DataFrame:
    """Append the app points to a metric store and return them with the requests they come from."""
    work_dir(spark)
    points = app_points(spark, root).checkpoint()
    metric_sink(rq.app_datapoints(points), scratch_path(spark, "metric-store"))
    return points


def publish_request_metrics(spark: SparkSession, root: str, store: str) -> int:
    """Append the app points to a metric store partitioned by namespace and UTC date."""
    return metric_sink(rq.app_datapoints(app_points(spark, root)), store)


REQUEST_METRICS_PUBLISH_SQL = "WITH " + APP_POINTS_CTE + " SELECT * FROM pts"


_SERVED_CTE = """
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn_
                     FROM request_log WHERE endpoint <> '/health') WHERE rn_ = 1)
"""


def endpoint_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    return rq.endpoint_latency_daily(_log(spark, root))


ENDPOINT_LATENCY_DAILY_SQL = "WITH " + _SERVED_CTE + """
SELECT service, endpoint, CAST(ts AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE http_status >= 400) AS errors,
       count(*) FILTER (WHERE http_status IS NULL) AS no_response,
       quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99
FROM s GROUP BY service, endpoint, CAST(ts AS DATE)
"""


def error_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return rq.error_hotspots(_log(spark, root), 20)


ERROR_HOTSPOTS_SQL = "WITH " + _SERVED_CTE + """,
g AS (SELECT service, endpoint, count(*) FILTER (WHERE http_status >= 400) AS errors, count(*) AS requests
      FROM s GROUP BY service, endpoint HAVING count(*) FILTER (WHERE http_status >= 400) > 0)
SELECT row_number() OVER (ORDER BY errors DESC, service, endpoint) AS rank, service, endpoint, errors,
       requests, errors / requests AS error_share
FROM g ORDER BY errors DESC, service, endpoint LIMIT 20
"""


def distinct_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    return rq.distinct_clients(_log(spark, root))


def top_endpoints_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return rq.top_endpoints_by_volume(_log(spark, root), 10)


TOP_ENDPOINTS_BY_VOLUME_SQL = "WITH " + _SERVED_CTE + """,
c AS (SELECT CAST(ts AS DATE) AS day, service, endpoint, count(*) AS requests FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, service, endpoint) AS rank FROM c)
SELECT day, rank, service, endpoint, requests FROM r WHERE rank <= 10
"""


def slow_request_share(spark: SparkSession, root: str) -> DataFrame:
    return rq.slow_request_share(_log(spark, root))


SLOW_REQUEST_SHARE_SQL = "WITH " + _SERVED_CTE + """
SELECT target_id, date_trunc('hour', ts) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE latency_ms > 1000) AS slow,
       count(*) FILTER (WHERE latency_ms > 1000) / count(*) AS slow_share
FROM s WHERE latency_ms IS NOT NULL GROUP BY ALL
"""


def target_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    return rq.target_traffic_daily(_log(spark, root))


TARGET_TRAFFIC_DAILY_SQL = "WITH " + _SERVED_CTE + """
SELECT target_id, target_group, CAST(ts AS DATE) AS day, count(*) AS requests,
       coalesce(sum(bytes_sent), 0) AS bytes, count(*) FILTER (WHERE http_status >= 500) AS server_errors
FROM s GROUP BY ALL
"""


def dimension_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rq.rollup_stats(app_points(spark, root), 60)


DIMENSION_ROLLUP_SQL = "WITH " + APP_POINTS_CTE + """
SELECT service, metric, time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS period_start,
       sum(value) AS sum, avg(value) AS avg, max(value) AS max, count(value) AS sample_count
FROM pts GROUP BY ALL
"""


def error_rate_series(spark: SparkSession, root: str) -> DataFrame:
    return rq.error_rate(app_points(spark, root), 60)


ERROR_RATE_SERIES_SQL = "WITH " + APP_POINTS_CTE + """,
g AS (SELECT service, time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS period_start,
             count(*) FILTER (WHERE metric = 'RequestLatencyMs') AS requests,
             count(*) FILTER (WHERE metric = 'ErrorCount') AS e
      FROM pts GROUP BY ALL)
SELECT service, period_start, requests, CASE WHEN e > 0 THEN e END AS errors,
       CASE WHEN e > 0 THEN 100.0 * e / requests END AS error_rate
FROM g WHERE requests > 0
"""


def period_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return rq.latency_percentiles_approx(app_points(spark, root), 300)


def target_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the state of every target after each probe and return the stored table."""
    dest = scratch_path(spark, "probe-states")
    write_probe_states(spark, root, dest)
    return spark.read.parquet(dest)


def healthy_host_counts(spark: SparkSession, root: str) -> DataFrame:
    return rq.healthy_host_counts(rq.probe_states(_log(spark, root)), WEEK_START, WEEK_END, 60)


def write_probe_states(spark: SparkSession, root: str, dest: str) -> int:
    return write_counted(rq.probe_states(_log(spark, root)), dest, mode="errorifexists")


TARGET_HEALTH_REPORT_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn_
                          FROM request_log WHERE endpoint = '/health') WHERE rn_ = 1),
f AS (SELECT request_id, target_id, target_group, ts,
             coalesce(http_status = 200 AND latency_ms IS NOT NULL AND latency_ms <= 5000, false) AS success
      FROM p),
w AS (SELECT *, count(*) OVER w3 AS n3, count(*) FILTER (WHERE success) OVER w3 AS ok3,
             count(*) FILTER (WHERE NOT success) OVER w3 AS bad3
      FROM f WINDOW w3 AS (PARTITION BY target_id ORDER BY ts, request_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
v AS (SELECT *, CASE WHEN n3 = 3 AND ok3 = 3 THEN 'healthy' WHEN n3 = 3 AND bad3 = 3 THEN 'unhealthy' END AS v
      FROM w)
SELECT request_id, target_id, target_group, ts, success,
       coalesce(last_value(v IGNORE NULLS) OVER (PARTITION BY target_id ORDER BY ts, request_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'initial') AS state
FROM v
"""


def service_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily availability of each service against a 99.9 percent target."""
    return rq.availability_daily(_log(spark, root), 99.9)


SERVICE_AVAILABILITY_DAILY_SQL = "WITH " + _SERVED_CTE + """
SELECT service, CAST(ts AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status >= 500) AS failures,
       100.0 * (1 - count(*) FILTER (WHERE http_status IS NULL OR http_status >= 500) / count(*)) AS availability,
       (count(*) FILTER (WHERE http_status IS NULL OR http_status >= 500) / count(*)) / 0.001 AS budget_used
FROM s GROUP BY ALL
"""


def write_latency_summaries(log: DataFrame, dest: str) -> None:
    """Store the minute summaries of request latency by day."""
    latency.minute_summaries(log).write.mode("errorifexists").partitionBy("day").parquet(dest)


def latency_percentile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store a latency summary for every minute and instance, and derive hourly, daily and weekly percentiles from those alone."""
    dest = scratch_path(spark, "latency-summaries")
    write_latency_summaries(read_table(spark, root, "request_log"), dest)
    return latency.percentile_rollup(spark.read.parquet(dest))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Store all visits and their daily funnel, and return the stored visits."""
    dest = scratch_path(spark, "visits")
    write_visits(_log(spark, root), dest)
    return spark.read.parquet(f"{dest}/sessions")


def write_visits(log: DataFrame, dest: str) -> int:
    written = write_counted(visits.visitor_sessions(log), f"{dest}/sessions", mode="errorifexists")
    write_counted(visits.daily_funnel(log.sparkSession.read.parquet(f"{dest}/sessions")), f"{dest}/funnel", mode="errorifexists")
    return written


VISITOR_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_ip, user_agent, ts, endpoint, http_status, latency_ms FROM request_log
           WHERE endpoint <> '/health' AND client_ip IS NOT NULL),
g AS (SELECT *, coalesce(http_status < 400 AND latency_ms IS NOT NULL, false) AS ok,
             CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM r WINDOW w AS (PARTITION BY client_ip, user_agent ORDER BY ts, request_id)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY client_ip, user_agent ORDER BY ts, request_id) AS nth FROM g)
SELECT client_ip, user_agent, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       count(*) FILTER (WHERE http_status >= 400) AS failed,
       count(*) FILTER (WHERE ok AND endpoint = '/auth/signup') AS signups,
       count(*) FILTER (WHERE ok AND endpoint = '/auth/login') AS logins,
       count(*) FILTER (WHERE ok AND endpoint = '/orders') AS orders,
       coalesce(max(ts) FILTER (WHERE ok AND endpoint = '/orders')
                >= min(ts) FILTER (WHERE ok AND endpoint = '/auth/login'), false) AS converted
FROM s GROUP BY client_ip, user_agent, nth
"""
