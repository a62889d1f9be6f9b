import datetime as dt
import json
import random

import pytest

from opsframe.operators.catalog import apply_changes, decode_changes
from opsframe.operators.history import item_history
from opsframe.plans import catalog

COLUMNS = ["ProductID", "Category", "Price", "Name", "Stock", "Description"]


def _plain(row):
    return (*(row[c] for c in COLUMNS), tuple(sorted((k, v.S, v.N) for k, v in (row.extra or {}).items())))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_states_that_still_hold_are_the_changed_catalog(spark, request, which):
    root = request.getfixturevalue(which)
    rows = catalog.catalog_history(spark, root).collect()
    now = sorted(map(str, (_plain(r) for r in rows if r.ended_by is None)))
    assert now == sorted(map(str, map(_plain, catalog.catalog_apply_changes(spark, root).collect())))
    assert len({(r.ProductID, r.Category, r.change_id) for r in rows}) == len(rows)
    deletes = {r.change_id for r in spark.read.parquet(f"{root}/product_changes.parquet").filter("op = 'delete'").collect()}
    started = {(r.ProductID, r.Category, r.change_id) for r in rows}
    assert all(r.ended_by in deletes or (r.ProductID, r.Category, r.ended_by) in started for r in rows if r.ended_by is not None)


def test_one_item_with_most_changes_spreads_over_tasks(spark):
    """Each state equals the catalog after the requests up to it. All rows are made up for the test."""
    chance = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    key = lambda n: {"ProductID": {"S": f"p{n}"}, "Category": {"S": "c"}}
    rows = []
    for n in range(1, 301):
        item = 1 if chance.random() < 0.9 else chance.randrange(4)
        op = chance.choices(["update", "put", "delete"], [96, 2, 2])[0]
        if op == "put":
            request = {"Item": {**key(item), "Stock": {"N": str(n)}, "color": {"S": "red"}}}
        else:
            request = {"Key": key(item)}
        if op == "update":
            request |= {"Add": {chance.choice(["Stock", "Price", "size"]): {"N": chance.choice(["2", "-1.5", "0.25", "x"])}}}
            if chance.random() < 0.3:
                request["Set"] = {chance.choice(["Stock", "Name", "size"]): {"N": "7"}}
        rows.append((n, n, start + dt.timedelta(minutes=n), op, json.dumps(request)))
    changes = spark.createDataFrame(rows, "change_id long, seq long, issued_at timestamp, op string, request string")
    items = spark.createDataFrame(
        [("p1", "c", None, "one", 5, None, {}), ("p9", "c", None, None, None, None, None)],
        "ProductID string, Category string, Price decimal(12,2), Name string, Stock bigint, Description string, extra map<string,struct<S:string,N:string>>")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep all eight tasks, however few rows there are
    try:
        history = item_history(items, decode_changes(changes, "issued_at")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert all(r.valid_from == (r.change_id and start + dt.timedelta(minutes=r.change_id)) for r in history)
    for upto in (0, 40, 222, 300):
        want = apply_changes(items, decode_changes(changes.filter(f"seq <= {upto}")))["table"].collect()
        got = [_plain(r) for r in history if (r.change_id or 0) <= upto and (r.ended_by is None or r.ended_by > upto)]
        assert sorted(map(str, got)) == sorted(map(str, map(_plain, want))), upto
