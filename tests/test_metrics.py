import pytest

from opsframe.plans import metrics
from tests.oracle import assert_same

ORACLES = [
    (metrics.period_stats, metrics.PERIOD_STATS_SQL),
    (metrics.period_percentiles, metrics.PERIOD_PERCENTILES_SQL),
    (metrics.fill_missing_periods, metrics.FILL_MISSING_PERIODS_SQL),
    (metrics.list_metrics, metrics.LIST_METRICS_SQL),
    (metrics.capacity_recommendation, metrics.CAPACITY_RECOMMENDATION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def test_percentile_interpolates(spark):
    import datetime as dt
    from opsframe.operators.metrics import period_percentiles
    rows = [(dt.datetime(2026, 11, 2, 0, 0, i), "ns", "m", {"a": "b"}, "Count", float(i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "ts timestamp, namespace string, metric string, dims map<string,string>, "
                                     "unit string, value double")
    r = period_percentiles(df, 300).first()
    assert abs(r.p90 - 9.1) < 1e-9 and r.sample_count == 10


def test_exact_percentiles_split_hot_group(spark):
    import random

    from opsframe.functions.quantiles import exact_percentiles

    random.seed(7)
    rows = [("hot" if i % 3 else f"g{i % 13}", float(random.randint(0, 40))) for i in range(12000)]
    rows += [("single", 3.5), ("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.p50, r.p90, r.p99, r.n) for r in
           exact_percentiles(df, ["g"], "v", [50, 90, 99], count_name="n").collect()}

    def interp(vals, p):
        vals = sorted(vals)
        h = (len(vals) - 1) * p / 100
        lo = int(h)
        return vals[lo] + (vals[min(lo + 1, len(vals) - 1)] - vals[lo]) * (h - lo)

    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: (interp(v, 50), interp(v, 90), interp(v, 99), len(v)) for g, v in groups.items()}
    assert got.keys() == want.keys()
    for g in want:
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g][:3], want[g][:3])) and got[g][3] == want[g][3]


def test_dashboard_statistics(spark):
    import datetime as dt

    from opsframe.operators.dashboards import dashboard_series, panel_table
    points = spark.createDataFrame(
        [(dt.datetime(2026, 11, 2, 0, i // 60, i % 60), "ns", "m", {"a": "b", "c": str(i % 2)}, "Count", float(v))
         for i, v in ((0, 1), (10, 2), (59, 6), (60, 10), (61, 20))],
        "ts timestamp, namespace string, metric string, dims map<string,string>, unit string, value double")
    stats = {"Sum": [9.0, 30.0], "Average": [3.0, 15.0], "Maximum": [6.0, 20.0], "SampleCount": [3.0, 2.0], "p50": [2.0, 15.0]}
    panels = [("board", "panel", stat, "ns", "m", {"a": "b"}, "rollup", stat, 60) for stat in stats]
    rows = dashboard_series(points, panel_table(spark, panels)).orderBy("period_start").collect()
    assert {stat: [r.value for r in rows if r.label == stat] for stat in stats} == stats


def test_dashboard_shows_every_panel(spark, sf001):
    from opsframe.operators.dashboards import panel_table
    shown = metrics.dashboard_series(spark, sf001).select("dashboard", "panel", "label").distinct()
    missing = panel_table(spark).select("dashboard", "panel", "label").subtract(shown).collect()
    assert not missing
