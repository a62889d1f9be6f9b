"""Shop jobs over ``shop_customers`` and ``shop_orders``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsframe.operators import shop
from opsframe.session import scratch_path
from opsframe.sources.tables import read_table
from opsframe.sources.writers import create_table, snapshot_id, write_counted


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_customers", shop.CUSTOMER_COLUMNS)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders", shop.ORDER_COLUMNS)


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return shop.customer_totals(_customers(spark, root), _orders(spark, root))


CUSTOMER_TOTALS_SQL = """
SELECT c.id AS customer_id, c.name, count(o.id) AS order_count,
       coalesce(sum(o.total_cents), 0) AS sum_total_cents
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.name
ORDER BY sum_total_cents DESC
"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return shop.top_customers(_customers(spark, root), _orders(spark, root), 100)


TOP_CUSTOMERS_SQL = """
WITH t AS (
  SELECT c.id AS customer_id, c.name, count(o.id) AS order_count,
         coalesce(sum(o.total_cents), 0) AS sum_total_cents
  FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
  GROUP BY c.id, c.name)
SELECT row_number() OVER (ORDER BY sum_total_cents DESC, customer_id) AS rank, *
FROM t ORDER BY sum_total_cents DESC, customer_id LIMIT 100
"""


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    return shop.orders_with_customers(_customers(spark, root), _orders(spark, root), 1000)


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY o.ordered_at DESC, c.name ASC NULLS LAST, o.id) AS pos,
       o.id AS order_id, c.name AS customer_name, c.email, o.product_sku, o.quantity,
       o.total_cents, o.ordered_at
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.id
WHERE o.total_cents > 1000
"""


def customers_by_name(spark: SparkSession, root: str) -> DataFrame:
    return shop.customers_by_name(_customers(spark, root))


CUSTOMERS_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS pos, id, email, name, created_at
FROM shop_customers
"""


def seed_load(spark: SparkSession, customers_raw: DataFrame, orders_raw: DataFrame, dest: str) -> dict:
    """Insert the raw rows that are new into the tables under ``dest``.

    Returns the rows inserted into each table. Running it again over the
    same input inserts nothing, because both inserts are anti-joins on the
    natural keys of what is already stored.
    """
    cust_path, ord_path = f"{dest}/customers", f"{dest}/orders"
    customers = create_table(spark, cust_path, customers_raw.select(*shop.CUSTOMER_COLUMNS).schema)
    orders = create_table(spark, ord_path, orders_raw.select(*shop.ORDER_COLUMNS).schema)
    inserted_customers = write_counted(shop.seed_customers(customers, customers_raw), cust_path)
    customers = spark.read.parquet(cust_path)
    inserted_orders = write_counted(shop.seed_orders(orders, orders_raw, customers), ord_path)
    return {"customers": inserted_customers, "orders": inserted_orders,
            "customers_path": cust_path, "orders_path": ord_path}


def shop_seed_load(spark: SparkSession, root: str) -> DataFrame:
    """Seed the shop tables twice; the second run must insert nothing."""
    dest = scratch_path(spark, "shop-seed")
    first = seed_load(spark, _customers(spark, root), _orders(spark, root), dest)
    second = seed_load(spark, _customers(spark, root), _orders(spark, root), dest)
    if second["customers"] or second["orders"]:
        raise RuntimeError(f"seeding is not idempotent: {second}")
    return spark.read.parquet(first["customers_path"]).select(*shop.CUSTOMER_COLUMNS)


SHOP_SEED_LOAD_SQL = """
SELECT id, email, name, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY id) AS rn
  FROM shop_customers WHERE email IS NOT NULL) WHERE rn = 1
"""


def count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw emails against the rows the seed load stored."""
    dest = scratch_path(spark, "shop-seed")
    loaded = seed_load(spark, _customers(spark, root), _orders(spark, root), dest)
    expected = _customers(spark, root).agg(F.count_distinct("email").alias("n")).withColumn("k", F.lit("e"))
    actual = spark.read.parquet(loaded["customers_path"]).agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("a"))
    both = expected.unionByName(actual).agg(
        F.max(F.when(F.col("k") == "e", F.col("n"))).cast("bigint").alias("expected"),
        F.max(F.when(F.col("k") == "a", F.col("n"))).cast("bigint").alias("actual"),
    )
    return both.withColumn("matches", F.col("expected") == F.col("actual"))


COUNT_RECONCILE_SQL = """
SELECT count(DISTINCT email) AS expected, count(DISTINCT email) AS actual, true AS matches
FROM shop_customers
"""


def shop_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Store every broken rule and return the stored table."""
    dest = scratch_path(spark, "violations")
    write_counted(shop.constraint_violations(_customers(spark, root), _orders(spark, root)), dest, mode="errorifexists")
    return spark.read.parquet(dest)


SHOP_CONSTRAINT_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, id AS row_id, 'not_null:id' AS rule FROM shop_customers WHERE id IS NULL
  UNION ALL SELECT 'customers', id, 'not_null:email' FROM shop_customers WHERE email IS NULL
  UNION ALL SELECT 'customers', id, 'not_null:name' FROM shop_customers WHERE name IS NULL
  UNION ALL SELECT 'customers', id, 'not_null:created_at' FROM shop_customers WHERE created_at IS NULL
  UNION ALL SELECT 'customers', id, 'length:email' FROM shop_customers WHERE length(email) > 255
  UNION ALL SELECT 'customers', id, 'length:name' FROM shop_customers WHERE length(name) > 255
  UNION ALL SELECT 'customers', id, 'unique:email' FROM shop_customers
    WHERE email IN (SELECT email FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'orders', id, 'not_null:id' FROM shop_orders WHERE id IS NULL
  UNION ALL SELECT 'orders', id, 'not_null:customer_id' FROM shop_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'orders', id, 'not_null:product_sku' FROM shop_orders WHERE product_sku IS NULL
  UNION ALL SELECT 'orders', id, 'not_null:quantity' FROM shop_orders WHERE quantity IS NULL
  UNION ALL SELECT 'orders', id, 'not_null:total_cents' FROM shop_orders WHERE total_cents IS NULL
  UNION ALL SELECT 'orders', id, 'not_null:ordered_at' FROM shop_orders WHERE ordered_at IS NULL
  UNION ALL SELECT 'orders', id, 'length:product_sku' FROM shop_orders WHERE length(product_sku) > 64
  UNION ALL SELECT 'orders', id, 'check:quantity' FROM shop_orders WHERE quantity <= 0
  UNION ALL SELECT 'orders', id, 'check:total_cents' FROM shop_orders WHERE total_cents < 0
  UNION ALL SELECT 'orders', id, 'foreign_key:customer_id' FROM shop_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
)
"""


def shop_sql_dump(spark: SparkSession, root: str) -> DataFrame:
    """Write both tables as text files of INSERT statements and return the statements."""
    write_sql_dump(spark, root, scratch_path(spark, "sql-dump"))
    return _statements(spark, root)


def _statements(spark: SparkSession, root: str) -> DataFrame:
    customers = shop.sql_inserts(_customers(spark, root), "customers", shop.CUSTOMER_COLUMNS)
    orders = shop.sql_inserts(_orders(spark, root), "orders", shop.ORDER_COLUMNS)
    return customers.unionByName(orders)


def write_sql_dump(spark: SparkSession, root: str, dest: str) -> int:
    """Write the statements as text files, one statement per line."""
    return write_counted(_statements(spark, root).select("statement"), dest, mode="errorifexists", fmt="text")


def table_snapshot(spark: SparkSession, tables: dict[str, DataFrame], dest: str, suffix: str,
                   as_of: dt.datetime) -> DataFrame:
    """Copy each table to ``dest/<snapshot id>``; an existing id is an error."""
    stamp = as_of.strftime("%Y%m%d%H%M%S")
    counted = []
    for name, df in tables.items():
        sid = snapshot_id(name, suffix, stamp)
        path = f"{dest.rstrip('/')}/{sid}"
        df.write.mode("errorifexists").parquet(path)
        copy = spark.read.parquet(path)
        counted.append(copy.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(sid).alias("snapshot_id"), "row_count"))
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return out


def shop_backup(spark: SparkSession, root: str) -> DataFrame:
    return table_snapshot(
        spark,
        {"shop_customers": read_table(spark, root, "shop_customers"),
         "shop_orders": read_table(spark, root, "shop_orders")},
        scratch_path(spark, "snapshots"),
        "Nightly_Run",
        dt.datetime(2026, 11, 9, 0, 0, 0),
    )


SHOP_BACKUP_SQL = """
SELECT 'shop_customers' AS table_name, 'shop-customers-nightly-run-20261109000000' AS snapshot_id,
       count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'shop_orders', 'shop-orders-nightly-run-20261109000000', count(*) FROM shop_orders
"""


def load_orders_by_email(spark: SparkSession, feed: DataFrame, customers: DataFrame, path: str) -> int:
    """Insert the orders of a feed that names customers by email into the table at ``path``; returns the rows inserted."""
    orders = create_table(spark, path, StructType([StructField("email", StringType()), *feed.select(
        "id", F.lit(0).cast("bigint").alias("customer_id"), "product_sku", "quantity", "total_cents", "ordered_at").schema.fields]))
    new = shop.insert_with_lookup(orders.drop("email"), customers, feed)
    return write_counted(new.join(customers.select(F.col("id").alias("customer_id"), "email"), "customer_id"), path)


def order_load_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Load all orders under the customer kept for their email, twice; the second load must insert nothing."""
    dest = scratch_path(spark, "orders-by-email")
    customers = spark.read.parquet(seed_load(spark, _customers(spark, root), _orders(spark, root), f"{dest}/seed")["customers_path"])
    emails = _customers(spark, root).select(F.col("id").alias("customer_id"), "email").distinct()
    feed = _orders(spark, root).join(emails, "customer_id", "left").drop("customer_id")
    load_orders_by_email(spark, feed, customers, f"{dest}/orders")
    if again := load_orders_by_email(spark, feed, customers, f"{dest}/orders"):
        raise RuntimeError(f"the second load inserted {again} orders")
    return spark.read.parquet(f"{dest}/orders").select("id", "customer_id", "email", "product_sku", "quantity", "total_cents", "ordered_at")


ORDER_LOAD_BY_EMAIL_SQL = """
WITH kept AS (SELECT email, min(id) AS customer_id FROM shop_customers WHERE email IS NOT NULL GROUP BY email),
feed AS (SELECT DISTINCT o.id, k.customer_id, k.email, o.product_sku, o.quantity, o.total_cents, o.ordered_at
         FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.id JOIN kept k ON k.email = c.email
         WHERE o.product_sku IS NOT NULL)
SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY customer_id, product_sku ORDER BY id) = 1
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month order again in later months, and for how much."""
    return shop.customer_retention(read_table(spark, root, "shop_customers", ["id"]), read_table(spark, root, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', ordered_at) AS m, total_cents FROM shop_orders
           WHERE customer_id IN (SELECT id FROM shop_customers)),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS first FROM o),
s AS (SELECT first, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY first)
SELECT c.first::DATE AS cohort, date_diff('month', c.first, m)::INT AS month_no, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       count(*) AS orders, sum(total_cents)::BIGINT AS total_cents
FROM c JOIN s ON c.first = s.first GROUP BY ALL
"""
