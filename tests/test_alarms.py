import datetime as dt
import math

import pytest

from opsframe.operators import alarms as ops
from opsframe.plans import alarms

START = dt.datetime(2026, 11, 2)
RULE_SCHEMA = ("alarm string, namespace string, metric string, dims map<string,string>, match string, "
               "stat string, period_s int, op string, threshold double, n_periods int, missing string, "
               "band_width double, members array<string>, actions array<string>, "
               "steps array<struct<lower:double,upper:double,adjustment:int>>")
POINT_SCHEMA = "ts timestamp, namespace string, metric string, dims map<string,string>, unit string, value double"


def _rule(alarm, stat="Sum", period=60, op=">", threshold=100.0, n=1, missing=None, match="exact",
          dims=None, metric="M", band=None, members=None, actions=None, steps=None, namespace="NS"):
    return (alarm, namespace, metric, dims if dims is not None else {"k": "v"}, match, stat, period, op,
            threshold, n, missing, band, members, actions if actions is not None else ["topic:a"], steps)


def _points(spark, values, period=60, dims=None, metric="M"):
    rows = []
    for i, v in enumerate(values):
        if v is not None:
            rows.append((START + dt.timedelta(seconds=period * i + 1), "NS", metric, dims or {"k": "v"}, "Count", float(v)))
    return spark.createDataFrame(rows, POINT_SCHEMA)


def _states(spark, rules, points, end_periods, period=60):
    rules_df = spark.createDataFrame(rules, RULE_SCHEMA)
    end = START + dt.timedelta(seconds=period * end_periods)
    values = ops.alarm_values(points, rules_df)
    return ops.evaluate(values, rules_df, START, end).orderBy("alarm", "period_start").collect()


def test_run_of_two_breaks_on_silence(spark):
    pts = _points(spark, [150, 150, None, 150, 150, 100])
    got = [r.state for r in _states(spark, [_rule("r", n=2)], pts, 6)]
    assert got == ["OK", "ALARM", "OK", "OK", "ALARM", "OK"]


def test_missing_policies(spark):
    pts = _points(spark, [150, None, None, 150])
    rules = [_rule("brk", missing="breaching", n=2), _rule("ign", missing="ignore"),
             _rule("mis", n=2), _rule("nb", missing="notBreaching")]
    got = {}
    for r in _states(spark, rules, pts, 4):
        got.setdefault(r.alarm, []).append(r.state)
    assert got["brk"] == ["OK", "ALARM", "ALARM", "ALARM"]
    assert got["ign"] == ["ALARM", "ALARM", "ALARM", "ALARM"]
    assert got["mis"] == ["OK", "OK", "INSUFFICIENT_DATA", "OK"]
    assert got["nb"] == ["ALARM", "OK", "OK", "ALARM"]


def test_error_count_threshold(spark):
    # 5 errors in a 120 s period alarm (>= 5); 4 do not.
    rows = [(START + dt.timedelta(seconds=s), "NS", "M", {"k": "v", "e": "x"}, "Count", 1.0) for s in range(5)]
    rows += [(START + dt.timedelta(seconds=130 + s), "NS", "M", {"k": "v"}, "Count", 1.0) for s in range(4)]
    pts = spark.createDataFrame(rows, POINT_SCHEMA)
    got = [r.state for r in _states(spark, [_rule("e", period=120, op=">=", threshold=5.0, match="rollup")], pts, 2, 120)]
    assert got == ["ALARM", "OK"]
    exact = [r.state for r in _states(spark, [_rule("e", period=120, op=">=", threshold=5.0, missing="notBreaching")], pts, 2, 120)]
    assert exact == ["OK", "OK"]


def test_anomaly_band_example(spark):
    values = [9 if i % 2 == 0 else 11 for i in range(60)] + [100, 100, 100]
    pts = _points(spark, values)
    rules = spark.createDataFrame([_rule("band", op="outside_band", band=2.0, n=3, missing="notBreaching",
                                         threshold=None)], RULE_SCHEMA)
    end = START + dt.timedelta(minutes=63)
    got = ops.anomaly_band(ops.alarm_values(pts, rules), rules, START, end).orderBy("period_start").collect()
    assert [r.state for r in got].count("ALARM") == 1 and got[-1].state == "ALARM"
    assert got[5].lower is None and got[10].lower is not None


def test_composite_and_steps(spark):
    members = spark.createDataFrame([
        ("a", START + dt.timedelta(minutes=2), "ALARM"), ("b", START + dt.timedelta(minutes=1), "OK"),
        ("b", START + dt.timedelta(minutes=2), "ALARM"), ("b", START + dt.timedelta(minutes=3), "ALARM"),
        ("a", START + dt.timedelta(minutes=4), "OK"), ("b", START + dt.timedelta(minutes=4), "ALARM")],
        "alarm string, eval_ts timestamp, state string")
    rules = spark.createDataFrame([_rule("c", op="and", members=["a", "b"], namespace=None)], RULE_SCHEMA)
    got = ops.composite(members, rules, START, START + dt.timedelta(minutes=4)).orderBy("eval_ts").collect()
    assert [r.state for r in got] == ["OK", "ALARM", "ALARM", "OK"]
    steps = [(0.0, 100.0, 1), (100.0, None, 2)]
    srules = spark.createDataFrame([_rule("s", threshold=100.0, steps=steps),
                                    _rule("l", op="<", threshold=20.0, steps=[(None, 0.0, -1)])], RULE_SCHEMA)
    states = spark.createDataFrame(
        [("s", START, 150.0, "ALARM"), ("s", START + dt.timedelta(minutes=1), 200.0, "ALARM"),
         ("s", START + dt.timedelta(minutes=2), 201.0, "ALARM"), ("l", START, 19.0, "ALARM"),
         ("l", START + dt.timedelta(minutes=1), 25.0, "OK")],
        "alarm string, eval_ts timestamp, value double, state string")
    adj = {(r.alarm, r.value): r.adjustment for r in ops.step_adjustments(states, srules).collect()}
    assert adj == {("s", 150.0): 1, ("s", 200.0): 1, ("s", 201.0): 2, ("l", 19.0): -1}


def test_transitions_and_board(spark):
    states = spark.createDataFrame(
        [("x", START + dt.timedelta(minutes=i), s) for i, s in enumerate(["OK", "ALARM", "ALARM", "OK", "ALARM"])]
        + [("y", START + dt.timedelta(minutes=1), "OK")], "alarm string, eval_ts timestamp, state string")
    rules = spark.createDataFrame([_rule("x", actions=["t1", "t2"]), _rule("y", actions=[]), _rule("z")], RULE_SCHEMA)
    t = ops.transitions(states, rules).collect()
    assert len(t) == 6 and {r.action for r in t} == {"t1", "t2"}
    board = {r.alarm: (r.state, r.since) for r in ops.status_board(states, rules, START).collect()}
    assert board["x"] == ("ALARM", START + dt.timedelta(minutes=4))
    assert board["y"] == ("OK", START) and board["z"] == ("OK", START)


def _brute_states(rule, points):
    """Sequential evaluation of one comparison rule over the week."""
    p = rule.period_s
    buckets = {}
    for pt in points:
        if pt.value is None or pt.namespace != rule.namespace or pt.metric != rule.metric:
            continue
        if (rule.match or "exact") == "rollup":
            if any(pt.dims.get(k) != v for k, v in rule.dims.items()):
                continue
        elif dict(pt.dims) != dict(rule.dims):
            continue
        secs = int(pt.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) // 1_000_000
        b = secs - secs % p
        buckets.setdefault(b, []).append(pt.value)
    start = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    out, run, silent_run, state = [], 0, 0, "OK"
    for k in range(7 * 86400 // p):
        b = start + k * p
        vals = buckets.get(b)
        if vals:
            v = {"Sum": sum(vals), "Average": sum(vals) / len(vals), "Maximum": max(vals),
                 "SampleCount": float(len(vals))}.get(rule.stat)
            if v is None:
                s = sorted(vals)
                pos = (len(s) - 1) * float(rule.stat[1:]) / 100
                lo = math.floor(pos)
                v = s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (pos - lo)
            breach = {">": v > rule.threshold, ">=": v >= rule.threshold, "<": v < rule.threshold,
                      "<=": v <= rule.threshold}[rule.op]
            silent = False
        else:
            v, silent = None, True
            breach = rule.missing == "breaching"
        run = run + 1 if breach else 0
        silent_run = silent_run + 1 if silent else 0
        if silent and rule.missing == "ignore":
            pass
        elif run >= (rule.n_periods or 1):
            state = "ALARM"
        elif (rule.missing in (None, "missing")) and silent_run >= (rule.n_periods or 1):
            state = "INSUFFICIENT_DATA"
        else:
            state = "OK"
        out.append((rule.alarm, b, v, state))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_infra_matches_sequential(spark, request, which):
    root = request.getfixturevalue(which)
    rules = [r for r in spark.read.parquet(f"{root}/alarm_rules.parquet").collect()
             if r.namespace not in (None, "Shop/App") and r.op in (">", ">=", "<", "<=")]
    points = spark.read.parquet(f"{root}/metric_points.parquet").collect()
    want = {}
    for rule in rules:
        for alarm, b, v, s in _brute_states(rule, points):
            want[(alarm, b)] = (v, s)
    got = {(r.alarm, int(r.period_start.replace(tzinfo=dt.timezone.utc).timestamp())): (r.value, r.state)
           for r in alarms.infra_alarm_evaluation(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (v, s) in want.items():
        gv, gs = got[k]
        assert gs == s, k
        assert (gv is None and v is None) or abs(gv - v) <= 1e-6 * max(1.0, abs(v)), k


def test_time_in_state(spark):
    states = spark.createDataFrame(
        [("x", START + dt.timedelta(minutes=1), "OK"), ("x", START + dt.timedelta(minutes=2), "ALARM"),
         ("x", START + dt.timedelta(minutes=5), "OK")], "alarm string, eval_ts timestamp, state string")
    got = {(r.alarm, r.state): (r.seconds, r.periods)
           for r in ops.time_in_state(states, START).collect()}
    assert got == {("x", "OK"): (60.0 + 180.0, 2), ("x", "ALARM"): (60.0, 1)}
