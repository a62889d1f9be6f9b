"""One JSON array split over many tasks. The items are made up to hold every sign that could mislead a splitter."""

import json

import pytest

from opsframe.plans.catalog import load_catalog_file
from opsframe.sources.json_array import json_array_items

TEXTS = ['plain', 'a } and { inside', 'quote " and }', 'ends in backslash \\', '\\"}', '["[{', 'line\nbreak } ', 'ünïcode 日本 😀 }', '', '}}}}', ',{"a":1},']


def _items(n):
    return [{"ProductID": {"S": f"p{i}"}, "Category": {"S": TEXTS[i % len(TEXTS)]}, "Name": {"S": TEXTS[(i * 7) % len(TEXTS)]}, "Stock": {"N": str(i)}, "own": {"S": "}"}} for i in range(n)]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("layout", [{"indent": 2}, {"separators": (",", ":"), "ensure_ascii": False}, {"separators": (" ,\n\t", " : ")}])
def test_items_come_back_however_they_are_laid_out(spark, tmp_path, small_splits, layout):
    items = _items(60)
    file = tmp_path / "items.json"
    file.write_text(json.dumps(items, **layout), encoding="utf-8")
    assert [json.loads(r.item) for r in json_array_items(spark, str(file)).orderBy("nth").collect()] == items
    loaded = load_catalog_file(spark, str(file), str(tmp_path / "loaded")).collect()
    assert {(r.ProductID, r.Category, r.Name, r.Stock, r.extra["own"]["S"]) for r in loaded} == {
        (i["ProductID"]["S"], i["Category"]["S"], i["Name"]["S"], int(i["Stock"]["N"]), "}") for i in items}


def test_files_that_are_no_array_load_nothing(spark, tmp_path):
    whole = json.dumps(_items(5))
    for nth, text in enumerate([whole[:-1], whole[:-2], whole[:-30], whole[1:], whole + "]", whole.replace("}, {", "} {", 1), whole.replace(": {", " {", 1), "", "{}", "[1]"]):
        file = tmp_path / f"bad{nth}.json"
        file.write_text(text)
        with pytest.raises(ValueError):
            load_catalog_file(spark, str(file), str(tmp_path / f"none{nth}"))
        assert not (tmp_path / f"none{nth}").exists()
    (tmp_path / "empty.json").write_text(" [\n] ")
    assert load_catalog_file(spark, str(tmp_path / "empty.json"), str(tmp_path / "no rows")).count() == 0
