"""Visits, retention and fleet series against reference SQL and plain counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsframe.operators.visits import daily_funnel, visitor_sessions
from opsframe.plans import inventory, metrics, requests, shop
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(shop.customer_retention(spark, root), shop.CUSTOMER_RETENTION_SQL, root)
    assert_same(requests.visitor_sessions(spark, root), requests.VISITOR_SESSIONS_SQL, root)


def test_a_pause_of_exactly_half_an_hour_continues_a_visit(spark):
    day = dt.datetime(2026, 11, 3, 23, 0)
    rows = [(str(n), day + dt.timedelta(seconds=s), "1.1.1.1", "", path, 200, 1.0)
            for n, (s, path) in enumerate([(0, "/orders"), (1800, "/auth/login"), (3600, "/x"), (5400, "/orders"), (7201, "/auth/login")])]
    log = spark.createDataFrame(rows, "request_id string, ts timestamp, client_ip string, user_agent string, endpoint string, http_status int, latency_ms double")
    found = visitor_sessions(log).orderBy("started")
    assert [(r.requests, r.logins, r.orders, r.converted) for r in found.collect()] == [(4, 1, 2, True), (1, 1, 0, False)]
    assert sorted(tuple(r) for r in daily_funnel(found).collect()) == [(dt.date(2026, 11, 3), 1, 1, 1), (dt.date(2026, 11, 4), 1, 1, 0)]


def test_fleet_series(spark, sf001):
    found = metrics.fleet_dashboard(spark, sf001).checkpoint()
    assert found.groupBy("metric", "stat", "series", "period_start").count().filter("count > 1").count() == 0
    of_requests = found.filter(F.col("metric").isin("RequestCount", "TargetResponseTime", "Duration"))
    assert_same(of_requests, metrics.FLEET_DASHBOARD_SQL, sf001)
    hosts = {(r.target_group, r.eval_ts - dt.timedelta(seconds=60)): float(r.healthy) for r in requests.healthy_host_counts(spark, sf001).collect()}
    assert {(r.series, r.period_start): r.value for r in found.filter("metric = 'HealthyHostCount'").collect()} == hosts
    most = {}
    for r in inventory.posture_collect(spark, sf001).collect():
        start = r.captured_at - dt.timedelta(minutes=r.captured_at.minute % 5, seconds=r.captured_at.second, microseconds=r.captured_at.microsecond)
        most[r.region, start] = max(most.get((r.region, start), 0), r.unattached_gib)
    assert {(r.series, r.period_start): r.value for r in found.filter("metric = 'UnattachedVolumesTotalSizeGiB'").collect()} == most
