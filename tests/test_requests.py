import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from opsframe.operators import requests as ops
from opsframe.plans import requests as rq
from tests.oracle import assert_same, duck_rows

ORACLES = [
    (rq.request_log_ingest, rq.REQUEST_LOG_INGEST_SQL),
    (rq.check_unique_requests, rq.CHECK_UNIQUE_REQUESTS_SQL),
    (rq.request_metrics_publish, rq.REQUEST_METRICS_PUBLISH_SQL),
    (rq.endpoint_latency_daily, rq.ENDPOINT_LATENCY_DAILY_SQL),
    (rq.error_hotspots, rq.ERROR_HOTSPOTS_SQL),
    (rq.top_endpoints_by_volume, rq.TOP_ENDPOINTS_BY_VOLUME_SQL),
    (rq.slow_request_share, rq.SLOW_REQUEST_SHARE_SQL),
    (rq.target_traffic_daily, rq.TARGET_TRAFFIC_DAILY_SQL),
    (rq.dimension_rollup, rq.DIMENSION_ROLLUP_SQL),
    (rq.error_rate_series, rq.ERROR_RATE_SERIES_SQL),
    (rq.target_health_report, rq.TARGET_HEALTH_REPORT_SQL),
    (rq.service_availability_daily, rq.SERVICE_AVAILABILITY_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def test_distinct_clients_within_five_percent(spark, odd):
    got = {(r.service, r.hour_start): (r.clients, r.requests) for r in rq.distinct_clients_approx(spark, odd).collect()}
    _, exact = duck_rows("""SELECT service, date_trunc('hour', ts) h, count(DISTINCT client_ip), count(*)
                            FROM request_log GROUP BY ALL""", odd)
    assert len(exact) == len(got)
    for service, h, n, total in exact:
        clients, requests = got[(service, h.replace(tzinfo=None))]
        assert requests == total
        assert (clients == 0) if n == 0 else abs(clients - n) <= 0.05 * n


def test_approx_percentiles_rank_bound(spark, sf001):
    got = rq.period_percentiles_approx(spark, sf001)
    points = rq.app_points(spark, sf001).filter(F.col("metric") == "RequestLatencyMs")
    from opsframe.functions.periods import period_start
    vals = points.groupBy("service", "endpoint", period_start("ts", 300).alias("period_start")).agg(
        F.array_sort(F.collect_list("value")).alias("v"))
    for r in got.join(vals, ["service", "endpoint", "period_start"]).collect():
        n = r.sample_count
        assert n == len(r.v)
        for p, value in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(p * n / 100)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _probe_log(spark, statuses, target="i-1", start=dt.datetime(2026, 11, 2, 0, 0, 10)):
    rows = [(f"r{i:03d}", start + dt.timedelta(seconds=30 * i), start, "svc", "/health", "GET", s,
             None if s is None else 3.0, 0, target, "tg-svc", None, "HealthChecker/2.0")
            for i, s in enumerate(statuses)]
    schema = ("request_id string, ts timestamp, logged_at timestamp, service string, endpoint string, "
              "method string, http_status int, latency_ms double, bytes_sent bigint, target_id string, "
              "target_group string, client_ip string, user_agent string")
    return spark.createDataFrame(rows, schema)


def test_health_runs_of_three(spark):
    log = _probe_log(spark, [200, 200, 200, 500, 500, 500, 200, None])
    got = [r.state for r in ops.probe_states(log).orderBy("ts").collect()]
    assert got == ["initial", "initial", "healthy", "healthy", "healthy", "unhealthy", "unhealthy", "unhealthy"]


def test_host_counts_match_brute_force(spark, odd):
    states = rq.target_health_report(spark, odd).collect()
    got = {(r.target_group, r.eval_ts): (r.healthy, r.unhealthy, r.initial)
           for r in rq.healthy_host_counts(spark, odd).collect()}
    by_target = {}
    for s in sorted(states, key=lambda s: (s.ts, s.request_id)):
        by_target.setdefault((s.target_group, s.target_id), []).append(s)
    groups = {g for g, _ in by_target}
    start = dt.datetime(2026, 11, 2)
    assert len(got) == len(groups) * 10080
    import bisect
    for minute in range(1, 10081, 97):
        b = start + dt.timedelta(minutes=minute)
        counts = {g: [0, 0, 0] for g in groups}
        for (g, _), probes in by_target.items():
            i = bisect.bisect_left([p.ts for p in probes], b)
            if i:
                counts[g][["healthy", "unhealthy", "initial"].index(probes[i - 1].state)] += 1
        for g in groups:
            assert got[(g, b)] == tuple(counts[g]), (g, b)


def test_metric_store_append(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    n = rq.publish_request_metrics(spark, sf0001, store)
    back = spark.read.parquet(store)
    assert n == back.count() == rq.request_metrics_publish(spark, sf0001).count()
    assert {"namespace", "date"} <= set(back.columns)
