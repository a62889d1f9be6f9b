"""Incidents, latency summaries and the login model against plain Python."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from opsframe.functions.intervals import merge_intervals
from opsframe.operators import latency
from opsframe.operators import requests as rq
from opsframe.operators.alarms import ALARM, OK
from opsframe.operators.incidents import incident_report
from opsframe.operators.login_model import fit_login_model, minute_counts, unexpected_minutes
from opsframe.plans import alarms
from opsframe.plans.requests import WEEK_END, WEEK_START

DAY = dt.datetime(2026, 11, 3)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def _merge(intervals):
    out = []
    for a, b in sorted(intervals):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def test_intervals_merge_over_midnight(spark):
    random.seed(4)
    made = [(a := random.randrange(0, 9000), a + random.choice([1, 5, 60, 400])) for _ in range(150)] + [(1440, 1441), (1439, 1440), (8000, 12000)]
    rows = spark.createDataFrame([(at(a), at(b)) for a, b in made], "started timestamp, ended timestamp").repartition(5)
    assert sorted(tuple(r) for r in merge_intervals(rows).collect()) == [(at(a), at(b)) for a, b in _merge(made)]


def test_incident_report_matches_brute_force(spark):
    random.seed(9)
    rules = spark.createDataFrame([("a", ["topic:x"]), ("b", ["scale:1", "topic:y"]), ("c", ["topic:x"]), ("quiet", ["scale:1"]), ("none", None)], "alarm string, actions array<string>")
    states = []
    for alarm, width in (("a", 5), ("b", 1), ("c", 5), ("quiet", 1), ("none", 1)):
        state = OK
        for start in range(0, 3000, width):
            if random.random() < 0.02 * width:
                state = ALARM if state == OK else OK
            states.append((alarm, at(start), at(start + width), state if alarm != "c" or start < 1500 else OK))
    events = [(at(random.randrange(-100, 3100)), random.choice(["RequestLatencyMs"] * 3 + ["ErrorCount", "OrdersCount"]), random.choice(["s1", "s2"]), random.choice(["/x", "/y"])) for _ in range(3000)]
    lines = [(random.choice(["/app/a", "/fn/b"]), "s", at(random.randrange(0, 3000)), random.choice(["ERROR x", "error y", "fine"])) for _ in range(900)]
    found = incident_report(
        spark.createDataFrame(states, "alarm string, period_start timestamp, eval_ts timestamp, state string"), rules,
        spark.createDataFrame(events, "ts timestamp, metric string, service string, endpoint string"),
        spark.createDataFrame([*lines, *lines[:50]], "log_group string, log_stream string, ts timestamp, message string")).collect()

    episodes, open_ = [], {}
    for alarm, start, end, state in states:
        if alarm in ("a", "b", "c"):
            if state == ALARM:
                open_.setdefault(alarm, [start, end])[1] = end
            elif alarm in open_:
                episodes.append((*open_.pop(alarm), alarm))
    episodes += [(*times, alarm) for alarm, times in open_.items()]
    expected = []
    for a, b in _merge([e[:2] for e in episodes]):
        own = [e for e in episodes if a <= e[0] < b]
        inside = [e for e in events if a <= e[0] < b]
        errors = [e[2:] for e in inside if e[1] == "ErrorCount"]
        worst = min(set(errors), key=lambda e: (-errors.count(e), e), default=(None, None))
        n_lines = len({x for x in lines if a <= x[2] < b and x[0] == "/app/a" and x[3] == "ERROR x"})
        expected.append((a, b, sorted({e[2] for e in own}), min((e[0], e[2]) for e in own)[1], sum(e[1] == "RequestLatencyMs" for e in inside), len(errors), *worst, n_lines))
    assert len(expected) > 5 and sorted(tuple(r) for r in found) == expected


def test_percentiles_from_summaries_are_samples_near_their_rank(spark, sf001):
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    summaries = latency.minute_summaries(log)
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 40_000
    samples = {}
    for r in rq.served(log, ["ts", "service", "target_id", "latency_ms"]).filter("latency_ms is not null").collect():
        day = r.ts.replace(hour=0, minute=0, second=0, microsecond=0)
        for span, start in (("hour", day + dt.timedelta(hours=r.ts.hour)), ("day", day), ("week", day - dt.timedelta(days=r.ts.weekday()))):
            for target in (r.target_id, None):
                samples.setdefault((span, start, r.service, target), []).append(r.latency_ms)
    found = latency.percentile_rollup(summaries).collect()
    assert len(found) == len(samples)
    for r in found:
        own = sorted(samples[r.span, r.period_start, r.service, r.target_id])
        assert r.sample_count == len(own)
        for p, value in ((50, r.p50), (90, r.p90), (99, r.p99)):
            ranks = [i for i, x in enumerate(own, 1) if x == value]
            assert min(abs(i - math.ceil(p * len(own) / 100)) for i in ranks) <= 0.02 * len(own) + 1


def test_login_model_holds_on_a_day_it_has_not_seen(spark, sf001):
    points = alarms._app_points(spark, sf001).withColumn("service", F.col("dims")["Service"]).filter("service = 'shop-api'")
    counts = minute_counts(points, WEEK_START, WEEK_END).checkpoint()
    held_out = F.to_date("period_start") == F.lit("2026-11-05").cast("date")
    model = fit_login_model(counts.filter(~held_out)).checkpoint()
    assert model.count() == 10_080 and model.filter("lower > expected or expected > upper or lower < 0").count() == 0
    day = counts.filter(held_out)
    assert unexpected_minutes(day, model).count() <= 0.05 * day.count()
    storm = day.withColumn("logins", F.col("logins") + 100)
    assert unexpected_minutes(storm, model).count() == day.count()
