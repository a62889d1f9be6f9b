"""Catalog jobs over ``product_items`` and ``product_changes``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators import catalog
from opsframe.operators.history import item_history
from opsframe.operators.keyed import delete_items
from opsframe.session import scratch_path, work_dir
from opsframe.sources import typed_json as tj
from opsframe.sources.tables import read_table
from opsframe.sources.writers import rekeyed_copy, write_counted


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_items")


_PARTITION_COLUMNS = ["pos", "ProductID", "Category", "Price", "Name", "Stock"]


def query_partition(spark: SparkSession, root: str) -> DataFrame:
    return catalog.query_partition(_items(spark, root), "Electronics").select(*_PARTITION_COLUMNS)


QUERY_PARTITION_SQL = """
SELECT row_number() OVER (ORDER BY Price, ProductID) AS pos, ProductID, Category, Price, Name, Stock
FROM product_items WHERE Category = 'Electronics' AND Price IS NOT NULL
"""


def query_between(spark: SparkSession, root: str) -> DataFrame:
    return catalog.query_between(_items(spark, root), "Electronics", Decimal("100.00"),
                                 Decimal("500.00")).select(*_PARTITION_COLUMNS)


QUERY_BETWEEN_SQL = """
SELECT row_number() OVER (ORDER BY Price, ProductID) AS pos, ProductID, Category, Price, Name, Stock
FROM product_items WHERE Category = 'Electronics' AND Price BETWEEN 100.00 AND 500.00
"""


def query_compare(spark: SparkSession, root: str) -> DataFrame:
    return catalog.query_compare(_items(spark, root), "Books", ">=", Decimal("25.00")).select(*_PARTITION_COLUMNS)


QUERY_COMPARE_SQL = """
SELECT row_number() OVER (ORDER BY Price, ProductID) AS pos, ProductID, Category, Price, Name, Stock
FROM product_items WHERE Category = 'Books' AND Price >= 25.00
"""


def query_prefix(spark: SparkSession, root: str) -> DataFrame:
    return catalog.query_prefix(_items(spark, root), "Ho").select(*_PARTITION_COLUMNS)


QUERY_PREFIX_SQL = """
SELECT row_number() OVER (ORDER BY ProductID, Category) AS pos, ProductID, Category, Price, Name, Stock
FROM product_items WHERE starts_with(Category, 'Ho')
"""


def query_reverse(spark: SparkSession, root: str) -> DataFrame:
    return catalog.query_reverse(_items(spark, root), "Home").select(*_PARTITION_COLUMNS)


QUERY_REVERSE_SQL = """
SELECT row_number() OVER (ORDER BY Price DESC, ProductID DESC) AS pos, ProductID, Category, Price, Name, Stock
FROM product_items WHERE Category = 'Home' AND Price IS NOT NULL
"""


def project_attributes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.project_attributes(_items(spark, root), "Clothing", ["Name", "Price"])


PROJECT_ATTRIBUTES_SQL = """
SELECT row_number() OVER (ORDER BY Price, ProductID) AS pos, Name, Price
FROM product_items WHERE Category = 'Clothing' AND Price IS NOT NULL
"""


def scan_filter(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root)
    rows, counts = catalog.scan_filter(items, F.col("Stock") < 10)
    return rows.select("ProductID", "Category", "Stock", F.lit(1).alias("_one")).join(
        F.broadcast(counts.withColumn("_one", F.lit(1))), "_one").drop("_one")


SCAN_FILTER_SQL = """
SELECT ProductID, Category, Stock,
       (SELECT count(*) FROM product_items) AS scanned,
       (SELECT count(*) FROM product_items WHERE Stock < 10) AS matched
FROM product_items WHERE Stock < 10
"""


def query_page(spark: SparkSession, root: str) -> DataFrame:
    return catalog.paginate(_items(spark, root), "Electronics", 3)


QUERY_PAGE_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY Price, ProductID) AS n, ProductID, Category, Price
  FROM product_items WHERE Category = 'Electronics' AND Price IS NOT NULL),
p AS (SELECT *, (n - 1) // 3 + 1 AS page_no, (n - 1) % 3 + 1 AS pos, count(*) OVER () AS total FROM r),
l AS (SELECT page_no, Price AS lp, ProductID AS lid, n AS ln FROM p WHERE pos = 3)
SELECT p.page_no, p.pos, p.ProductID, p.Category, p.Price,
       coalesce(l.ln < p.total, false) AS has_more,
       CASE WHEN l.ln < p.total THEN l.lp END AS after_price,
       CASE WHEN l.ln < p.total THEN l.lid END AS after_product_id
FROM p LEFT JOIN l USING (page_no)
"""


def stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stock_by_category(_items(spark, root))


STOCK_BY_CATEGORY_SQL = """
SELECT Category, count(*) AS items, coalesce(sum(Stock), 0) AS units,
       count(*) FILTER (WHERE Stock = 0) AS out_of_stock, min(Price) AS min_price, max(Price) AS max_price
FROM product_items GROUP BY Category
"""


def catalog_capacity_report(spark: SparkSession, root: str) -> DataFrame:
    return catalog.capacity_estimate(_items(spark, root))


CATALOG_CAPACITY_REPORT_SQL = """
WITH s AS (
  SELECT Category,
    coalesce(strlen('ProductID') + strlen(ProductID), 0)
    + coalesce(strlen('Category') + strlen(Category), 0)
    + coalesce(strlen('Price') + strlen(Price::VARCHAR), 0)
    + coalesce(strlen('Name') + strlen(Name), 0)
    + coalesce(strlen('Stock') + strlen(Stock::VARCHAR), 0)
    + coalesce(strlen('Description') + strlen(Description), 0)
    + coalesce((SELECT sum(strlen(k) + coalesce(strlen(v.S), 0)
                          + coalesce(strlen(v.N), 0))
                FROM (SELECT unnest(map_keys(extra)) AS k, unnest(map_values(extra)) AS v)), 0) AS size
  FROM product_items),
g AS (SELECT Category, count(*) AS item_count, sum(size) AS total_bytes,
             sum(ceil(size / 1024)) AS write_units FROM s GROUP BY Category)
SELECT Category, item_count, total_bytes::BIGINT AS total_bytes, write_units::BIGINT AS write_units,
       ceil(total_bytes / 4096)::BIGINT AS query_read_units,
       ceil(ceil(total_bytes / 4096) / 2)::BIGINT AS eventual_read_units,
       (SELECT ceil(sum(total_bytes) / 4096) FROM g)::BIGINT AS scan_read_units
FROM g
"""


def write_alt_key_copy(items: DataFrame, path: str) -> int:
    """Write all attributes under (Category, Price): partitioned by Category, sorted by price.

    Rows without a price are left out. Files within a category are sorted by
    (Price, ProductID), so min/max statistics skip files on price ranges.
    """
    return rekeyed_copy(items, "Category", ["Price", "ProductID"], path)


def catalog_alt_key_copy(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "catalog-by-price")
    write_alt_key_copy(_items(spark, root), path)
    return spark.read.parquet(path).select(*tj.CATALOG_COLUMNS)


CATALOG_ALT_KEY_COPY_SQL = """
SELECT ProductID, Category, Price, Name, Stock, Description, extra FROM product_items WHERE Price IS NOT NULL
"""


def catalog_export(spark: SparkSession, root: str) -> DataFrame:
    """Write all items as text batches of put requests and return the requests."""
    write_export(spark, root, scratch_path(spark, "catalog-export"))
    return catalog.put_requests(_items(spark, root))


def write_export(spark: SparkSession, root: str, path: str, table: str = "products") -> int:
    """Write the put requests as text, one write batch per line."""
    return write_counted(catalog.batch_lines(catalog.put_requests(_items(spark, root)), table), path,
                         mode="errorifexists", fmt="text")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return catalog.decode_changes(read_table(spark, root, "product_changes"))


def get_items(spark: SparkSession, root: str) -> DataFrame:
    return catalog.get_items(_items(spark, root), catalog.change_keys(_decoded(spark, root)))


def apply_catalog_changes(spark: SparkSession, root: str, dest: str) -> dict:
    """Apply all change requests and write the new table and side tables under ``dest``.

    The new table goes to a new location, never over its input. Returns the
    rows before and after, requests applied, rejected and invalid.
    """
    work_dir(spark)
    items = _items(spark, root)
    # The table, its side tables and the counts all read the decoded requests.
    decoded = _decoded(spark, root).checkpoint()
    result = catalog.apply_changes(items, decoded)
    invalid = write_counted(result["invalid"], f"{dest}/invalid", mode="errorifexists")
    rejected = write_counted(result["rejects"], f"{dest}/rejects", mode="errorifexists")
    after = write_counted(result["table"], f"{dest}/table", mode="errorifexists")
    valid = decoded.filter(F.col("reason").isNull()).count()
    return {"rows_before": items.count(), "rows_after": after, "applied": valid - rejected,
            "rejected": rejected, "invalid": invalid, "table_path": f"{dest}/table"}


def catalog_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply all change requests and return the stored new table."""
    report = apply_catalog_changes(spark, root, scratch_path(spark, "catalog"))
    return spark.read.parquet(report["table_path"])


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every state that each item has had, with the requests that started and ended it, and return the stored table."""
    dest = scratch_path(spark, "catalog-history")
    write_history(_items(spark, root), read_table(spark, root, "product_changes"), dest)
    return spark.read.parquet(dest)


def write_history(items: DataFrame, changes: DataFrame, dest: str) -> int:
    """Write the history of ``items`` under ``changes`` as a new table; returns its rows."""
    return write_counted(item_history(items, catalog.decode_changes(changes, "issued_at")), dest, mode="errorifexists")


def catalog_restore(spark: SparkSession, root: str) -> DataFrame:
    """Export all items as text batches, load them back into a new table, and return that table."""
    files, dest = scratch_path(spark, "catalog-export"), scratch_path(spark, "catalog-restored")
    write_export(spark, root, files)
    restore_export(spark, files, dest)
    return spark.read.parquet(dest)


def restore_export(spark: SparkSession, files: str, dest: str, table: str = "products") -> int:
    """Write the items of exported put requests as a catalog table; returns the rows, which must equal the items read."""
    batches = catalog.read_batches(spark, files, table)
    items = batches.select(F.explode("requests.PutRequest.Item").alias("item")).select(*tj.decode_tagged(F.col("item")))
    loaded = write_counted(items.select(*tj.CATALOG_COLUMNS), dest, mode="errorifexists")
    expected = batches.agg(F.coalesce(F.sum(F.size("requests")), F.lit(0))).first()[0]
    if loaded != expected:
        raise RuntimeError(f"{expected} items in the files, {loaded} loaded")
    return loaded


def load_catalog_file(spark: SparkSession, file: str, dest: str) -> DataFrame:
    """Load a file that holds one JSON array of tagged items into a new catalog table, and return that table.

    The whole file is checked before a row is written, and the rows are counted against its items afterwards.
    """
    items = tj.typed_json_scan(spark, file)
    loaded = write_counted(items.select(*tj.CATALOG_COLUMNS), dest, mode="errorifexists")
    if loaded != (expected := items.count()):
        raise RuntimeError(f"{expected} items in the file, {loaded} loaded")
    return spark.read.parquet(dest)


def catalog_purge(spark: SparkSession, root: str) -> DataFrame:
    """Empty a copy of the catalog through delete requests, and return the requests."""
    work_dir(spark)
    requests = catalog.delete_requests(_items(spark, root)).checkpoint()
    purge_copy(_items(spark, root), requests, scratch_path(spark, "catalog-purge"))
    return requests


def purge_copy(items: DataFrame, requests: DataFrame, dest: str, table: str = "products") -> int:
    """Write ``requests`` as text batches and apply them to a copy of ``items``; returns the rows removed.

    ``dest`` then holds the ``requests`` files and the emptied table ``emptied``, which keeps all columns. The input
    stays as it is. Rows that are left over are an error.
    """
    spark = items.sparkSession
    write_counted(catalog.batch_lines(requests, table), f"{dest}/requests", mode="errorifexists", fmt="text")
    copied = write_counted(items, f"{dest}/copy", mode="errorifexists")
    keys = catalog.read_batches(spark, f"{dest}/requests", table).select(F.explode("requests.DeleteRequest.Key").alias("key")).select(
        *[F.col("key")[k]["S"].alias(k) for k in catalog.KEY])
    remaining, _ = delete_items(spark.read.parquet(f"{dest}/copy"), keys, catalog.KEY)
    left = write_counted(remaining, f"{dest}/emptied", mode="errorifexists")
    if left or set(spark.read.parquet(f"{dest}/emptied").columns) != set(items.columns):
        raise RuntimeError(f"{left} rows are left in the purged copy")
    return copied
