"""Keyed reads, pages, capacity estimates and change application for the catalog.

The catalog is keyed by (ProductID, Category), with the alternate key
(Category, Price). Prices are decimals, so they order as numbers.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.ordering import with_position
from opsframe.sources import typed_json as tj

ITEM_COLUMNS = ["ProductID", "Category", "Price", "Name", "Stock"]
KEY = ["ProductID", "Category"]

COMPARISONS = {
    "=": operator.eq, "<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge,
}


def query_partition(items: DataFrame, category: str, condition: Column | None = None,
                    descending: bool = False) -> DataFrame:
    """One category in price order (ties by ProductID), numbered from 1.

    Rows without a price have no alternate key and are not returned. The
    category filter is an equality on a stored column, so it reaches the
    Parquet scan.
    """
    rows = items.filter((F.col("Category") == F.lit(category)) & F.col("Price").isNotNull())
    if condition is not None:
        rows = rows.filter(condition)
    order = [F.desc("Price"), F.desc("ProductID")] if descending else [F.asc("Price"), F.asc("ProductID")]
    return with_position(rows, order)


def query_between(items: DataFrame, category: str, lo, hi) -> DataFrame:
    """Sort-key range, inclusive at both ends."""
    return query_partition(items, category, F.col("Price").between(F.lit(lo), F.lit(hi)))


def query_compare(items: DataFrame, category: str, op: str, value) -> DataFrame:
    """One comparison on the sort key: ``=``, ``<``, ``>``, ``<=`` or ``>=``."""
    if op not in COMPARISONS:
        raise ValueError(f"unsupported comparison {op!r}")
    return query_partition(items, category, COMPARISONS[op](F.col("Price"), F.lit(value)))


def query_reverse(items: DataFrame, category: str) -> DataFrame:
    return query_partition(items, category, descending=True)


def query_prefix(items: DataFrame, prefix: str, column: str = "Category") -> DataFrame:
    """Rows whose string sort key starts with ``prefix`` (case-sensitive, untrimmed)."""
    rows = items.filter(F.col(column).startswith(F.lit(prefix)))
    return with_position(rows, [F.asc("ProductID"), F.asc("Category")])


def project_attributes(items: DataFrame, category: str, names: list[str]) -> DataFrame:
    """Only the named attributes of one category, in price order."""
    return query_partition(items, category).select("pos", *[F.col(f"`{n}`") for n in names])


def scan_filter(items: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Rows matching a non-key predicate, and the scanned and matched counts.

    The counts are one aggregate over the table; a NULL predicate counts as
    scanned but not matched.
    """
    counts = items.agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("matched"),
    )
    return items.filter(predicate), counts


def read_page(items: DataFrame, category: str, limit: int, after: tuple | None = None) -> DataFrame:
    """One page of a category in (Price, ProductID) order, after a continuation key.

    The keyset test on the pair is not pushed to the scan, so the first
    component is also tested alone, which is.
    """
    rows = items.filter((F.col("Category") == F.lit(category)) & F.col("Price").isNotNull())
    if after is not None:
        price, pid = after
        rows = rows.filter(F.col("Price") >= F.lit(price)).filter(
            (F.col("Price") > F.lit(price)) | (F.col("ProductID") > F.lit(pid))
        )
    return rows.orderBy("Price", "ProductID").limit(limit)


def paginate(items: DataFrame, category: str, size: int) -> DataFrame:
    """Split a category into pages of ``size`` with continuation keys and ``has_more``."""
    ranked = query_partition(items, category)
    total = ranked.agg(F.count(F.lit(1)).alias("_total"))
    paged = ranked.withColumn("page_no", F.floor((F.col("pos") - 1) / size).cast("bigint") + 1).withColumn(
        "in_page", ((F.col("pos") - 1) % size + 1).cast("bigint")
    )
    last = paged.filter(F.col("in_page") == size).select(
        "page_no", F.col("Price").alias("_lp"), F.col("ProductID").alias("_lid"), F.col("pos").alias("_lpos")
    )
    joined = paged.join(last, "page_no", "left").withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    has_more = F.coalesce(F.col("_lpos") < F.col("_total"), F.lit(False))
    return joined.select(
        "page_no",
        F.col("in_page").alias("pos"),
        "ProductID",
        "Category",
        "Price",
        has_more.alias("has_more"),
        F.when(has_more, F.col("_lp")).alias("after_price"),
        F.when(has_more, F.col("_lid")).alias("after_product_id"),
    )


def stock_by_category(items: DataFrame) -> DataFrame:
    return items.groupBy("Category").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("Stock"), F.lit(0)).cast("bigint").alias("units"),
        F.count_if(F.col("Stock") == 0).alias("out_of_stock"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
    )


def item_size(df: DataFrame) -> Column:
    """UTF-8 bytes of every non-null attribute name plus its value text."""
    parts = []
    for name in ["ProductID", "Category", "Price", "Name", "Stock", "Description"]:
        parts.append(F.when(F.col(name).isNotNull(),
                            F.octet_length(F.lit(name)) + F.octet_length(F.col(name).cast("string"))))
    extra = F.aggregate(
        F.map_entries(F.coalesce(F.col("extra"), F.create_map().cast(tj.TAGGED_MAP))),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.octet_length(e["key"])
        + F.coalesce(F.octet_length(e["value"]["S"]), F.lit(0))
        + F.coalesce(F.octet_length(e["value"]["N"]), F.lit(0)),
    )
    total = extra
    for p in parts:
        total = total + F.coalesce(p, F.lit(0))
    return total.cast("bigint")


def capacity_estimate(items: DataFrame, by: str = "Category") -> DataFrame:
    """Item bytes and read/write units (4 KB reads, 1 KB writes) per group and for a scan."""
    sized = items.select(by, item_size(items).alias("_size"))
    groups = sized.groupBy(by).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("_size").cast("bigint").alias("total_bytes"),
        F.sum(F.ceil(F.col("_size") / 1024)).cast("bigint").alias("write_units"),
    )
    scan = groups.agg(F.ceil(F.sum("total_bytes") / 4096).cast("bigint").alias("scan_read_units"))
    query_units = F.ceil(F.col("total_bytes") / 4096).cast("bigint")
    return groups.withColumn("_one", F.lit(1)).join(F.broadcast(scan.withColumn("_one", F.lit(1))), "_one").select(
        by, "item_count", "total_bytes", "write_units",
        query_units.alias("query_read_units"),
        F.ceil(query_units / 2).cast("bigint").alias("eventual_read_units"),
        "scan_read_units",
    )


def put_requests(items: DataFrame, rows_per_partition_bits: int = 33) -> DataFrame:
    """Each row as a tagged put request, with write batches of at most 25 rows.

    Batches are cut inside each input partition from the row index of
    ``monotonically_increasing_id``, so no shuffle is needed.
    """
    request = F.to_json(F.struct(F.struct(tj.tagged_map(items).alias("Item")).alias("PutRequest")))
    return items.select(_batch_no(rows_per_partition_bits), "ProductID", "Category", request.alias("request"))


def _batch_no(rows_per_partition_bits: int = 33) -> Column:
    mid = F.monotonically_increasing_id()
    part = F.shiftright(mid, rows_per_partition_bits)
    idx = mid.bitwiseAND(F.lit((1 << rows_per_partition_bits) - 1))
    return (part * F.lit(1 << 28) + F.floor(idx / 25)).cast("bigint").alias("batch_no")


def delete_requests(items: DataFrame) -> DataFrame:
    """One tagged delete request per key, with write batches of at most 25."""
    keys = items.select(*KEY).distinct()
    key = F.struct(*[F.struct(F.col(k).alias("S")).alias(k) for k in KEY])
    return keys.select(_batch_no(), *KEY, F.to_json(F.struct(F.struct(key.alias("Key")).alias("DeleteRequest"))).alias("request"))


def read_batches(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The requests in files of write batches, one row per batch: ``requests``. A line that is not valid JSON is an error."""
    request = "struct<PutRequest:struct<Item:map<string,struct<S:string,N:string>>>,DeleteRequest:struct<Key:map<string,struct<S:string,N:string>>>>"
    parsed = F.from_json("value", f"map<string,array<{request}>>", {"mode": "FAILFAST"})
    return spark.read.text(path).select(F.try_element_at(parsed, F.lit(table)).alias("requests"))


def batch_lines(requests: DataFrame, table: str) -> DataFrame:
    """One text line per batch: ``{"<table>": [request, ...]}``."""
    grouped = requests.groupBy("batch_no").agg(F.collect_list("request").alias("r"))
    line = F.concat(F.lit('{"' + table + '": ['), F.concat_ws(", ", "r"), F.lit("]}"))
    return grouped.select(line.alias("value"))


# ---------------------------------------------------------------- changes

INVALID_JSON = "unparsable"
MISSING_KEY = "missing_key"


def decode_changes(changes: DataFrame, *others: str) -> DataFrame:
    """Parse each distinct change once; mark it valid or give the reason it is not. ``others`` names columns to keep.

    A request is valid when it parses and its Item (put) or Key (update,
    delete) names ProductID and Category as S values.
    """
    distinct = changes.dropDuplicates(["change_id"])
    req = F.from_json("request", tj.request_schema())
    parsed = distinct.select("change_id", "seq", "op", "request", *others, req.alias("r"),
                             F.try_parse_json("request").isNotNull().alias("_parses"))
    keymap = F.when(F.col("op") == "put", F.col("r.Item")).otherwise(F.col("r.Key"))
    pid = F.try_element_at(keymap, F.lit("ProductID")).getField("S")
    cat = F.try_element_at(keymap, F.lit("Category")).getField("S")
    reason = F.when(~F.col("_parses"), F.lit(INVALID_JSON)).when(
        pid.isNull() | cat.isNull() | ~F.col("op").isin("put", "update", "delete"), F.lit(MISSING_KEY))
    return parsed.select(
        "change_id", "seq", "op", "request", *others,
        F.when(F.col("_parses"), pid).alias("ProductID"),
        F.when(F.col("_parses"), cat).alias("Category"),
        F.col("r.Item").alias("item"), F.col("r.Set").alias("set"), F.col("r.Add").alias("add"),
        reason.alias("reason"),
    )


def _order(seq: Column, change_id: Column) -> Column:
    return F.struct(seq.alias("seq"), change_id.alias("change_id"))


def apply_changes(items: DataFrame, decoded: DataFrame) -> dict[str, DataFrame]:
    """Apply valid changes per key in (seq, change_id) order.

    Per key, the last put or delete is the base; without one the stored row
    is. Updates after the base assign (Set) or add (Add) per attribute, each
    reading the row as it was before that request; updates of an absent key
    are rejects. The fold is expressed as aggregations per (key, attribute),
    so a product changed many times is combined map-side, never collected.

    Returns ``table`` (the new catalog), ``rejects`` and ``invalid``.
    """
    table = items.select(*tj.CATALOG_COLUMNS)
    valid = decoded.filter(F.col("reason").isNull())
    invalid = decoded.filter(F.col("reason").isNotNull()).select("change_id", "seq", "op", "reason")
    ordv = _order(F.col("seq"), F.col("change_id"))

    writes = valid.filter(F.col("op").isin("put", "delete")).groupBy(*KEY).agg(
        F.max_by(F.struct(F.col("op").alias("op"), F.col("item").alias("item")), ordv).alias("_b"),
        F.max(ordv).alias("base_ord"),
    ).select(*KEY, F.col("_b.op").alias("base_op"), F.col("_b.item").alias("base_item"), "base_ord")

    stored = table.select(*KEY, tj.tagged_map(table).alias("stored_map"))
    touched = valid.select(*KEY).distinct()
    bases = touched.join(writes, KEY, "left").join(stored, KEY, "left")
    exists = F.when(F.col("base_op") == "put", True).when(F.col("base_op") == "delete", False).otherwise(
        F.col("stored_map").isNotNull())
    bases = bases.select(*KEY, "base_ord", exists.alias("exists"),
                         F.when(F.col("base_op") == "put", F.col("base_item"))
                         .when(F.col("base_op").isNull(), F.col("stored_map")).alias("base_map"))

    updates = valid.filter(F.col("op") == "update").join(bases, KEY, "inner").filter(
        F.col("base_ord").isNull() | (ordv > F.col("base_ord")))
    rejects = updates.filter(~F.col("exists")).select("change_id", "seq", *KEY, F.lit("absent_key").alias("reason"))
    applied = updates.filter(F.col("exists"))

    low = _order(F.lit(-(2**63)).cast("bigint"), F.lit(-(2**63)).cast("bigint"))
    base_attrs = bases.filter(F.col("exists")).select(
        *KEY, F.coalesce("base_ord", low).alias("ord"), F.explode("base_map").alias("attr", "v"))
    set_attrs = applied.select(*KEY, ordv.alias("ord"), F.explode("set").alias("attr", "v"))
    assigns = base_attrs.unionByName(set_attrs).groupBy(*KEY, "attr").agg(
        F.max_by("v", "ord").alias("v"), F.max("ord").alias("last_ord"))
    adds = applied.select(*KEY, ordv.alias("ord"), F.explode("add").alias("attr", "d")).join(
        assigns.select(*KEY, "attr", "last_ord"), [*KEY, "attr"], "inner"
    ).filter(F.col("ord") > F.col("last_ord")).groupBy(*KEY, "attr").agg(
        F.sum(F.col("d.N").try_cast("decimal(38,9)")).alias("delta"))
    finals = assigns.join(adds, [*KEY, "attr"], "left")
    number = F.col("v.N").try_cast("decimal(38,9)")
    added = F.when(F.col("delta").isNotNull() & number.isNotNull(),
                   F.struct(F.lit(None).cast("string").alias("S"),
                            F.regexp_replace(F.regexp_replace((number + F.col("delta")).cast("string"),
                                                              r"(\.\d*?)0+$", "$1"), r"\.$", "").alias("N"))
                   ).otherwise(F.col("v"))
    rebuilt = finals.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("attr", added))).alias("m"))
    decoded_rows = rebuilt.select(*KEY, *tj.decode_tagged(F.col("m"), keys=False))

    untouched = table.join(touched, KEY, "left_anti")
    new_table = untouched.unionByName(decoded_rows.select(*tj.CATALOG_COLUMNS))
    return {"table": new_table, "rejects": rejects, "invalid": invalid}


def change_keys(decoded: DataFrame) -> DataFrame:
    """Distinct keys named by valid requests."""
    return decoded.filter(F.col("reason").isNull()).select(*KEY).distinct()


def get_items(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows for full primary keys; a missing key gives no row, a repeated key one."""
    return items.join(keys.select(*KEY).distinct(), KEY, "left_semi")
