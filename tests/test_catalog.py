import json

import pytest
from pyspark.sql import functions as F

from opsframe.operators import catalog as ops
from opsframe.plans import catalog
from tests.oracle import assert_same

ORACLES = [
    (catalog.query_partition, catalog.QUERY_PARTITION_SQL),
    (catalog.query_between, catalog.QUERY_BETWEEN_SQL),
    (catalog.query_compare, catalog.QUERY_COMPARE_SQL),
    (catalog.query_prefix, catalog.QUERY_PREFIX_SQL),
    (catalog.query_reverse, catalog.QUERY_REVERSE_SQL),
    (catalog.project_attributes, catalog.PROJECT_ATTRIBUTES_SQL),
    (catalog.scan_filter, catalog.SCAN_FILTER_SQL),
    (catalog.query_page, catalog.QUERY_PAGE_SQL),
    (catalog.stock_by_category, catalog.STOCK_BY_CATEGORY_SQL),
    (catalog.catalog_capacity_report, catalog.CATALOG_CAPACITY_REPORT_SQL),
    (catalog.catalog_alt_key_copy, catalog.CATALOG_ALT_KEY_COPY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


SCHEMA = "ProductID string, Category string, Price decimal(12,2), Name string, Stock bigint, " \
         "Description string, extra map<string,struct<S:string,N:string>>"


@pytest.fixture(scope="module")
def products(spark):
    """Made-up catalog rows: equal prices, a missing price, and prices exactly at the limits that the tests use."""
    from decimal import Decimal as D
    lamps = [("lamp-c", D("10.00")), ("lamp-a", D("20.00")), ("lamp-b", D("20.00")), ("lamp-d", D("30.00")), ("lamp-e", D("30.01")), ("lamp-f", None)]
    ropes = [("rope-1", D("10.00")), ("rope-2", D("9.99"))]
    rows = [(i, "Lamps", price, i.upper(), stock) for stock, (i, price) in enumerate(lamps)]
    rows += [(i, "Ropes", price, None, 100) for i, price in ropes]
    return spark.createDataFrame([(*r, None, {}) for r in rows], SCHEMA)


def _ids(df):
    return [r.ProductID for r in df.orderBy("pos").collect()]


def test_keyed_reads(products):
    from decimal import Decimal as D
    by_price = ["lamp-c", "lamp-a", "lamp-b", "lamp-d", "lamp-e"]
    whole = _ids(ops.query_partition(products, "Lamps"))
    assert [i for i in whole if i != "lamp-f"] == by_price and len(whole) == len(set(whole))
    assert _ids(ops.query_between(products, "Lamps", D("20"), D("30"))) == ["lamp-a", "lamp-b", "lamp-d"]
    assert _ids(ops.query_compare(products, "Lamps", ">=", D("30"))) == ["lamp-d", "lamp-e"]
    assert _ids(ops.query_compare(products, "Lamps", "<", D("10"))) == []
    assert [i for i in _ids(ops.query_reverse(products, "Lamps")) if i[-1] in "cde"] == ["lamp-e", "lamp-d", "lamp-c"]
    rows, counts = ops.scan_filter(products, F.col("Stock") < 2)
    assert sorted(r.ProductID for r in rows.collect()) == ["lamp-a", "lamp-c"]
    assert tuple(counts.first()) == (8, 2)


def test_pages_split_equal_prices(products):
    pages = ops.paginate(products, "Lamps", 2).orderBy("page_no", "pos").collect()
    assert [r.ProductID for r in pages] == _ids(ops.query_partition(products, "Lamps"))
    second = next(r for r in pages if r.ProductID == "lamp-a")
    after = ops.read_page(products, "Lamps", 2, (second.Price, "lamp-a")).collect()
    assert [r.ProductID for r in after] == ["lamp-b", "lamp-d"]


def test_pages_concatenate_to_whole(spark, sf001):
    pages = catalog.query_page(spark, sf001).orderBy("page_no", "pos").collect()
    whole = catalog.query_partition(spark, sf001).orderBy("pos").collect()
    assert [r.ProductID for r in pages] == [r.ProductID for r in whole]


def test_export_round_trip(spark, odd):
    from opsframe.sources import typed_json as tj
    exported = catalog.catalog_export(spark, odd)
    sizes = exported.groupBy("batch_no").count().collect()
    assert all(1 <= r["count"] <= 25 for r in sizes)
    back = exported.select(F.from_json("request", "struct<PutRequest:struct<Item:map<string,struct<S:string,N:string>>>>")
                           .alias("r")).select(*tj.decode_tagged(F.col("r.PutRequest.Item")))
    original = spark.read.parquet(f"{odd}/product_items.parquet").select(*back.columns)

    def flat(df):
        return df.withColumn("extra", F.to_json(F.array_sort(F.map_entries("extra"))))

    assert flat(back).exceptAll(flat(original)).count() == 0
    assert flat(original).exceptAll(flat(back)).count() == 0


def _change(spark, rows):
    return spark.createDataFrame(rows, "change_id bigint, seq bigint, op string, request string")


def test_changes_create_move_and_remove_rows(spark, products):
    def key(product, category="Ropes"):
        return {"ProductID": {"S": product}, "Category": {"S": category}}

    requests = [
        # An update of a missing row, a delete of a missing row, and one row replaced by a later put.
        ("update", {"Key": key("rope-9"), "Add": {"Stock": {"N": "7"}}}),
        ("delete", {"Key": key("rope-8")}),
        ("put", {"Item": {**key("rope-1"), "Stock": {"N": "1"}}}),
        ("delete", {"Key": key("lamp-c", "Lamps")}),
        ("put", {"Item": {**key("lamp-c", "Ropes"), "Price": {"N": "3.50"}}}),
    ]
    rows = [(i, i, op, json.dumps(body)) for i, (op, body) in enumerate(requests, 1)]
    rows += [(6, 6, "put", '{"Item": {"Prod'), (7, 7, "delete", json.dumps({"Key": {"ProductID": {"S": "rope-2"}}}))]
    result = ops.apply_changes(products, ops.decode_changes(_change(spark, rows)))
    table = {(r.ProductID, r.Category): r for r in result["table"].collect()}
    assert len(table) == 8 and ("lamp-c", "Lamps") not in table
    assert str(table["lamp-c", "Ropes"].Price) == "3.50"
    assert table["rope-1", "Ropes"].Stock == 1 and table["rope-1", "Ropes"].Price is None
    assert 1 in {r.change_id for r in result["rejects"].collect()}
    assert sorted((r.change_id, r.reason) for r in result["invalid"].collect()) == [(6, "unparsable"), (7, "missing_key")]


def test_updates_read_the_old_row(spark, products):
    # Two updates out of arrival order: seq decides, and adds sum on the assigned value.
    k = {"ProductID": {"S": "lamp-a"}, "Category": {"S": "Lamps"}}
    changes = _change(spark, [
        (7, 70, "update", json.dumps({"Key": k, "Add": {"Stock": {"N": "3"}}})),
        (5, 50, "update", json.dumps({"Key": k, "Set": {"Stock": {"N": "100"}}})),
        (6, 60, "update", json.dumps({"Key": k, "Add": {"Stock": {"N": "-1"}}, "Set": {"Price": {"N": "1.50"}}})),
    ])
    row = ops.apply_changes(products, ops.decode_changes(changes))["table"].filter("ProductID = 'lamp-a'").first()
    assert row.Stock == 102 and str(row.Price) == "1.50"


def _brute_apply(items, changes):
    """Sequential re-implementation: apply each request in (seq, change_id) order to a dict."""
    from decimal import Decimal as D
    table = {}
    for r in items:
        attrs = {"ProductID": {"S": r.ProductID}, "Category": {"S": r.Category}}
        for name, tag in (("Price", "N"), ("Name", "S"), ("Stock", "N"), ("Description", "S")):
            if r[name] is not None:
                attrs[name] = {tag: str(r[name])}
        for k, v in (r.extra or {}).items():
            attrs[k] = {t: x for t, x in (("S", v.S), ("N", v.N)) if x is not None}
        table[(r.ProductID, r.Category)] = attrs
    unique = {c.change_id: c for c in changes}
    for c in sorted(unique.values(), key=lambda c: (c.seq, c.change_id)):
        try:
            req = json.loads(c.request)
        except ValueError:
            continue
        if not isinstance(req, dict):
            continue
        keymap = req.get("Item") if c.op == "put" else req.get("Key")
        try:
            key = (keymap["ProductID"]["S"], keymap["Category"]["S"])
        except (KeyError, TypeError):
            continue
        if key[0] is None or key[1] is None:
            continue
        if c.op == "put":
            table[key] = dict(keymap)
        elif c.op == "delete":
            table.pop(key, None)
        elif key in table:
            old = table[key]
            new = dict(old)
            for k, v in (req.get("Set") or {}).items():
                new[k] = v
            for k, v in (req.get("Add") or {}).items():
                if k in (req.get("Set") or {}):
                    continue
                cur = old.get(k, {}).get("N")
                if cur is not None:
                    new[k] = {"N": str(D(cur) + D(v["N"]))}
            table[key] = new
    out = set()
    for (pid, cat), a in table.items():
        def num(name, q):
            t = a.get(name, {})
            x = t.get("N", t.get("S"))
            return None if x is None else (D(x).quantize(D(q)) if q else int(D(x)))
        def txt(name):
            t = a.get(name, {})
            return t.get("S", t.get("N"))
        extra = tuple(sorted((k, v.get("S"), v.get("N")) for k, v in a.items()
                             if k not in ("ProductID", "Category", "Price", "Name", "Stock", "Description")))
        out.add((pid, cat, num("Price", "0.01"), txt("Name"), num("Stock", None), txt("Description"), extra))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_apply_changes_matches_sequential(spark, request, which):
    root = request.getfixturevalue(which)
    items = spark.read.parquet(f"{root}/product_items.parquet").collect()
    changes = spark.read.parquet(f"{root}/product_changes.parquet").collect()
    want = _brute_apply(items, changes)
    got = {(r.ProductID, r.Category, r.Price, r.Name, r.Stock, r.Description,
            tuple(sorted((k, v.S, v.N) for k, v in (r.extra or {}).items())))
           for r in catalog.catalog_apply_changes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_get_items_reads_table_before_changes(spark, request, which):
    root = request.getfixturevalue(which)
    keys = set()
    for c in spark.read.parquet(f"{root}/product_changes.parquet").collect():
        try:
            req = json.loads(c.request)
            part = req.get("Item") if c.op == "put" else req.get("Key")
            k = (part["ProductID"]["S"], part["Category"]["S"])
        except (ValueError, KeyError, TypeError, AttributeError):
            continue
        if None not in k and c.op in ("put", "update", "delete"):
            keys.add(k)
    items = {(r.ProductID, r.Category) for r in spark.read.parquet(f"{root}/product_items.parquet").collect()}
    got = [(r.ProductID, r.Category) for r in catalog.get_items(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == keys & items


def test_typed_json_scan_reads_item_arrays(spark, tmp_path):
    from opsframe.sources.typed_json import typed_json_scan
    items = [{"ProductID": {"S": "p1"}, "Category": {"S": "Books"}, "Price": {"N": "24.99"}, "Stock": {"N": "3"},
              "Color": {"S": "red"}},
             {"ProductID": {"S": "p2"}, "Category": {"S": "Home"}}]
    (tmp_path / "items.json").write_text(json.dumps(items, indent=2))
    rows = {r.ProductID: r for r in typed_json_scan(spark, str(tmp_path / "items.json")).collect()}
    assert str(rows["p1"].Price) == "24.99" and rows["p1"].Stock == 3 and rows["p1"].extra["Color"].S == "red"
    assert rows["p2"].Price is None and rows["p2"].extra == {}
    (tmp_path / "bad.json").write_text('[{"ProductID": {"S": "p1"}')
    with pytest.raises(Exception):
        typed_json_scan(spark, str(tmp_path / "bad.json")).collect()


def test_export_batches_written_as_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "batches")
    lines = catalog.write_export(spark, sf001, out)
    text = spark.read.text(out).collect()
    assert len(text) == lines
    total = sum(len(json.loads(r.value)["products"]) for r in text)
    assert total == spark.read.parquet(f"{sf001}/product_items.parquet").count()


def test_second_key_spreads_a_large_category(spark, tmp_path):
    from opsframe.sources.writers import rekeyed_copy

    items = spark.range(40_000).select(
        F.concat(F.lit("p"), "id").alias("ProductID"), F.lit("Books").alias("Category"), (F.col("id") * 7919 % 40_000).alias("Price"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rekeyed_copy(items, "Category", ["Price", "ProductID"], str(tmp_path / "copy")) == 40_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(str(tmp_path / "copy")).groupBy(F.input_file_name()).agg(F.min("Price").alias("lo"), F.max("Price").alias("hi"))
    ranges = sorted((r.lo, r.hi) for r in files.collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_restored_catalog_equals_the_exported_one(spark, request, which):
    root = request.getfixturevalue(which)

    def rows(df):
        return sorted(repr((*r[:6], sorted((k, v.S, v.N) for k, v in (r.extra or {}).items() if v and (v.S, v.N) != (None, None)))) for r in df.collect())

    items = spark.read.parquet(f"{root}/product_items.parquet").select(*catalog.tj.CATALOG_COLUMNS)
    assert rows(catalog.catalog_restore(spark, root)) == rows(items)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_purge_names_every_key_once(spark, request, which):
    root = request.getfixturevalue(which)
    got = catalog.catalog_purge(spark, root).collect()
    items = spark.read.parquet(f"{root}/product_items.parquet")
    assert sorted((r.ProductID, r.Category) for r in got) == sorted(map(tuple, items.select("ProductID", "Category").distinct().collect()))
    assert all(json.loads(r.request) == {"DeleteRequest": {"Key": {"ProductID": {"S": r.ProductID}, "Category": {"S": r.Category}}}} for r in got)
