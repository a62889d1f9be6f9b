"""Streams over small made-up arrivals that come out of order, with a stop and restart between deliveries."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from opsframe.operators import alarms as al
from opsframe.operators import catalog
from opsframe.operators import requests as rq
from opsframe.sources.typed_json import CATALOG_COLUMNS
from opsframe.streaming import jobs

DAY = dt.datetime(2026, 11, 5)
LOG = "log_group string, log_stream string, ts timestamp, ingested_at timestamp, message string"
REQUEST = "request_id string, ts timestamp, logged_at timestamp, service string, endpoint string, http_status int, latency_ms double"


@pytest.fixture
def place(tmp_path):
    return lambda name: str(tmp_path / name)


def _lines(spark, source, *rows):
    lines = spark.createDataFrame([("/app/a", "s", DAY, DAY + dt.timedelta(hours=h), m) for h, m in rows], LOG)
    lines.coalesce(1).write.mode("append").parquet(source)
    return lines.schema


def test_log_tail_keeps_late_lines_once_over_a_restart(spark, place):
    def deliver_and_run(*rows):
        schema = _lines(spark, place("source"), *rows)
        jobs.log_tail_stream(spark, place("source"), schema, place("sink"), place("checkpoint"), "/app/a", "ERROR").awaitTermination()

    deliver_and_run((100, "ERROR one"), (100, "fine"))
    # Delivered days behind the newest line: a new line, and an earlier copy of a known one.
    deliver_and_run((1, "ERROR late"), (2, "ERROR one"), (2, "ERROR one"))
    found = jobs.read_log_tail(spark, place("sink")).collect()
    assert sorted((r.message, r.ingested_at) for r in found) == [("ERROR late", DAY + dt.timedelta(hours=1)), ("ERROR one", DAY + dt.timedelta(hours=2))]


def test_dead_letters_keep_late_deliveries_and_the_earliest_copy(spark, place):
    failed = '{"event": "invocation_error"}'

    def deliver_and_run(*rows):
        schema = _lines(spark, place("source"), *rows)
        jobs.dead_letter_stream(spark, place("source"), schema, place("sink"), place("checkpoint"), "/app/a").awaitTermination()

    deliver_and_run((90, failed), (90, "stale"), (90, "copy of a line in time"), (0, "in time"))
    deliver_and_run((1, "days late"), (2, failed), (3, "stale"), (3, "stale"), (0, "copy of a line in time"), (0, '{"cut off'))
    found = jobs.read_dead_letters(spark, place("sink"), spark.read.parquet(place("source"))).collect()
    # "days late" was taken in one hour after its time: in time still.
    assert sorted((r.message, (r.ingested_at - DAY) // dt.timedelta(hours=1), r.reason) for r in found) == [
        ("stale", 3, "stale"), ('{"cut off', 0, "failed"), (failed, 2, "failed")]
    counts = spark.read.parquet(place("sink") + "/counts").agg(F.sum("failed"), F.sum("stale")).first()
    assert tuple(counts) == (3, 4)  # deliveries


def _requests(spark, source, *rows):
    made = [(i, DAY + dt.timedelta(minutes=m), DAY + dt.timedelta(minutes=m, seconds=s), "shop-api", "/orders", status, latency) for i, m, s, status, latency in rows]
    frame = spark.createDataFrame(made, REQUEST)
    frame.coalesce(1).write.mode("append").parquet(source)
    return frame


def test_request_stats_count_what_they_drop(spark, place):
    def deliver_and_run(*rows):
        schema = _requests(spark, place("source"), *rows).schema
        query = jobs.request_stats_stream(spark, place("source"), schema, place("sink"), place("checkpoint"))
        query.awaitTermination()
        jobs.store_dropped_rows(spark, query, place("dropped"))

    deliver_and_run(("a", 0, 1, 200, 5.0), ("b", 0, 1, 500, 7.0), ("late", 0, 121, 200, 9.0), ("c", 60, 1, 200, 1.0))
    # In the second file: a copy within the margin, another request beside it, and one two hours behind.
    deliver_and_run(("c", 60, 1, 200, 1.0), ("d", 60, 1, 200, 2.0), ("behind", -60, 1, 200, 3.0), ("end", 600, 1, 200, 1.0))
    found = {(r.metric, r.period_start): (r.sum, r.sample_count) for r in spark.read.parquet(place("sink")).collect()}
    hour = DAY + dt.timedelta(hours=1)
    assert found == {("RequestLatencyMs", DAY): (12.0, 2), ("ErrorCount", DAY): (1.0, 1), ("OrdersCount", DAY): (1.0, 1),
                     ("RequestLatencyMs", hour): (3.0, 2), ("OrdersCount", hour): (2.0, 2)}
    dropped = spark.read.parquet(place("dropped")).agg(F.sum("late_rows"), F.sum("behind_watermark")).first()
    assert tuple(dropped) == (1, 1)


def test_alarm_stream_equals_the_batch_and_ends_alarms_in_silence(spark, place):
    rules = spark.createDataFrame(
        [
            ("errors", "Shop/App", "ErrorCount", {"Service": "shop-api"}, "rollup", "Sum", 60, ">=", 1.0, 2, "notBreaching", None, None, ["topic:a", "topic:b"]),
            ("slow", "Shop/App", "RequestLatencyMs", {"Service": "shop-api"}, "rollup", "p90", 120, ">", 6.0, 1, "ignore", None, None, ["topic:a"]),
            ("silent", "Infra", "Beat", {"Host": "h"}, "exact", "SampleCount", 60, "<", 1.0, 3, "missing", None, None, None),
            ("band", "Infra", "Load", {"Host": "h"}, "exact", "Average", 60, "outside_band", None, 1, None, 2.0, None, None),
            ("never", "Infra", "Nothing", {}, "exact", "Maximum", 300, ">", 1.0, 2, "breaching", None, None, None),
            ("both", None, None, None, None, None, None, "and", None, None, None, None, ["errors", "slow"], ["topic:c"]),
        ],
        "alarm string, namespace string, metric string, dims map<string,string>, match string, stat string, period_s int, op string, "
        "threshold double, n_periods int, missing string, band_width double, members array<string>, actions array<string>")
    end = DAY + dt.timedelta(hours=2)
    minutes = range(0, 115)
    requests = [(f"r{m}-{k}", m, 1, 500 if 20 <= m < 30 or m == 50 else 200, float(k + (5 if 24 <= m < 40 else 0))) for m in minutes if not 60 <= m < 80 for k in range(3)]
    points = [(DAY + dt.timedelta(minutes=m), "Infra", metric, {"Host": "h"}, float(m % 7 + (50 if m in (40, 41, 90) else 0)))
              for m in minutes for metric in ("Beat", "Load") if metric == "Load" or not 30 <= m < 45]
    point_schema = "ts timestamp, namespace string, metric string, dims map<string,string>, value double"

    def run(some_requests, some_points):
        log = _requests(spark, place("requests"), *some_requests)
        metrics = spark.createDataFrame(some_points, point_schema)
        metrics.coalesce(1).write.mode("append").parquet(place("points"))
        query = jobs.alarm_stream(spark, place("requests"), log.schema, place("points"), metrics.schema, rules, place("out"), place("checkpoint"), DAY, end)
        query.awaitTermination()

    half, rows = len(requests) // 2, len(points) // 2
    run(requests[:half][::-1], points[:rows])
    run([*requests[half:], requests[half - 1], ("closing", 600, 0, 200, 1.0)], [*points[rows:], (DAY + dt.timedelta(hours=10), "None", "None", {}, 0.0)])

    log = rq.unique_requests(spark.read.parquet(place("requests")), rq.POINT_COLUMNS)
    columns = ["ts", "namespace", "metric", "dims", "value"]
    both = rq.app_datapoints(rq.request_points(log)).select(*columns).unionByName(spark.read.parquet(place("points")).select(*columns))
    want = al.transitions(al.evaluate_all(al.alarm_values(both, rules), rules, DAY, end), rules)

    def key(frame):
        return sorted(str(r) for r in frame.select("alarm", "eval_ts", "old_state", "new_state", "action").collect())

    assert key(jobs.read_transitions(spark, place("out"), rules)) == key(want)
    assert {r.alarm for r in want.collect()} == {"errors", "slow", "silent", "band", "never", "both"}


def test_catalog_stream_rewrites_touched_buckets_and_sets_invalid_requests_aside(spark, place):
    items = [(f"p{i}", "toys", None, "old", i, None, {}) for i in range(40)]
    base = spark.createDataFrame(items, "ProductID string, Category string, Price decimal(12,2), Name string, Stock long, Description string, extra map<string,struct<S:string,N:string>>")
    text, key = lambda v: {"S": v}, lambda i: {"ProductID": {"S": f"p{i}"}, "Category": {"S": "toys"}}

    def deliver_and_run(*rows):
        changes = spark.createDataFrame([(i, i, op, request if isinstance(request, str) else json.dumps(request)) for i, op, request in rows], "change_id long, seq long, op string, request string")
        changes.coalesce(1).write.mode("append").parquet(place("source"))
        jobs.catalog_change_stream(spark, place("source"), changes.schema, base, place("dest"), place("checkpoint"), buckets=16).awaitTermination()

    deliver_and_run((5, "update", {"Key": key(1), "Set": {"Name": text("fifth")}}), (6, "delete", {"Key": key(2)}), (7, "put", "{cut off"))
    # An earlier request arrives later, one arrives twice, and a new key appears.
    deliver_and_run((4, "update", {"Key": key(1), "Set": {"Name": text("fourth")}, "Add": {"Stock": {"N": "5"}}}), (6, "delete", {"Key": key(2)}), (8, "put", {"Item": key(99)}))
    table = jobs.catalog_table(spark, base, place("dest"), 16)
    expected = catalog.apply_changes(base, catalog.decode_changes(spark.read.parquet(place("source"))))["table"]
    rows = lambda frame: sorted(str(r) for r in frame.select(*CATALOG_COLUMNS).collect())
    assert rows(table.read()) == rows(expected) and rows(table.read(0)) == rows(base)
    assert {r.ProductID: r.Name for r in table.read().collect()}["p1"] == "fifth"
    assert [(r.change_id, r.reason) for r in spark.read.parquet(place("dest") + "/quarantine").collect()] == [(7, "unparsable")]
    assert len(set(table._current(1).values())) == 2  # two of sixteen buckets were written anew
