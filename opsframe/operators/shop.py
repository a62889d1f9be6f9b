"""Relational reports, seeding and constraint checks for the shop tables.

``customers``: id, email, name, created_at.
``orders``: id, customer_id, product_sku, quantity, total_cents, ordered_at.
Money stays in integer cents throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.ordering import top_k, with_position
from opsframe.operators.quality import check_foreign_key, check_row_constraints, check_unique, not_null_rules

CUSTOMER_COLUMNS = ["id", "email", "name", "created_at"]
ORDER_COLUMNS = ["id", "customer_id", "product_sku", "quantity", "total_cents", "ordered_at"]


def order_totals(orders: DataFrame) -> DataFrame:
    """Orders and cents per customer id, aggregated before any join.

    Pre-aggregating keeps a customer who places many orders from turning
    into one oversized join key: the partial aggregate combines map-side.
    """
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_cents").alias("sum_total_cents"),
    )


def customer_totals(customers: DataFrame, orders: DataFrame, sort: bool = True) -> DataFrame:
    """Per customer (id and name), order count and total cents; zeros without orders."""
    totals = customers.select(F.col("id").alias("customer_id"), "name").join(
        order_totals(orders), "customer_id", "left"
    )
    out = totals.select(
        "customer_id",
        "name",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("sum_total_cents", F.lit(0)).cast("bigint").alias("sum_total_cents"),
    )
    return out.orderBy(F.desc("sum_total_cents"), "customer_id") if sort else out


def top_customers(customers: DataFrame, orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest totals, ties by ascending id."""
    ranked = top_k(
        customer_totals(customers, orders, sort=False),
        [F.desc("sum_total_cents"), F.asc("customer_id")],
        n,
    )
    return ranked.select("rank", "customer_id", "name", "order_count", "sum_total_cents")


def orders_with_customers(customers: DataFrame, orders: DataFrame, min_cents: int = 1000) -> DataFrame:
    """Orders above ``min_cents`` with the customer's name and email, newest first."""
    big = orders.filter(F.col("total_cents") > F.lit(min_cents))
    joined = big.join(
        customers.select(
            F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "email"
        ),
        "customer_id",
        "inner",
    )
    ranked = with_position(
        joined,
        [F.desc("ordered_at"), F.asc_nulls_last("customer_name"), F.asc("id")],
    )
    return ranked.select(
        "pos",
        F.col("id").alias("order_id"),
        "customer_name",
        "email",
        "product_sku",
        "quantity",
        "total_cents",
        "ordered_at",
    )


def customers_by_name(customers: DataFrame) -> DataFrame:
    """All customers in binary name order, null names last, ties by id."""
    return with_position(customers, [F.asc_nulls_last("name"), F.asc("id")]).select(
        "pos", *CUSTOMER_COLUMNS
    )


def first_per_key(rows: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``.

    Done as an aggregate of ``min(struct(order_col, ...))`` so that a key
    repeated many times is combined map-side instead of sorted in one task.
    """
    others = [c for c in rows.columns if c not in key and c != order_col]
    packed = F.min(F.struct(order_col, *others)).alias("_first")
    return rows.groupBy(*key).agg(packed).select(*key, "_first.*").select(*rows.columns)


def insert_if_absent(table: DataFrame, rows: DataFrame, natural_key: list[str], order_col: str = "id") -> DataFrame:
    """Rows of the batch whose natural key is new to ``table`` (NOT EXISTS).

    Batch rows with a null natural key are skipped; repeated keys in the
    batch keep the row with the smallest ``order_col``.
    """
    usable = rows.dropna(subset=natural_key)
    firsts = first_per_key(usable, natural_key, order_col)
    return firsts.join(table.select(*natural_key), natural_key, "left_anti")


def seed_customers(existing: DataFrame, raw: DataFrame) -> DataFrame:
    """New customer rows: email is the natural key, the smallest id wins."""
    return insert_if_absent(existing, raw.select(*CUSTOMER_COLUMNS), ["email"])


def seed_orders(existing: DataFrame, raw: DataFrame, kept_customers: DataFrame) -> DataFrame:
    """New order rows: kept customers only, first order per (customer, sku)."""
    for_kept = raw.select(*ORDER_COLUMNS).join(
        kept_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"
    )
    return insert_if_absent(existing, for_kept, ["customer_id", "product_sku"])


def constraint_violations(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every broken row rule, duplicate email and orphan order, one row each.

    As in SQL, a NULL value passes length and CHECK rules; only the not-null
    rule reports it.
    """
    def tagged(df: DataFrame, table: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "row_id", "rule")

    customer_rows = check_row_constraints(customers, not_null_rules(CUSTOMER_COLUMNS) + [
        (F.char_length("email") > 255, "length:email"),
        (F.char_length("name") > 255, "length:name"),
    ])
    order_rows = check_row_constraints(orders, not_null_rules(ORDER_COLUMNS) + [
        (F.char_length("product_sku") > 64, "length:product_sku"),
        (F.col("quantity") <= 0, "check:quantity"),
        (F.col("total_cents") < 0, "check:total_cents"),
    ])
    duplicates = check_unique(customers, ["email"], rule="unique:email")
    orphans = check_foreign_key(orders, customers, {"customer_id": "id"}, rule="foreign_key:customer_id")
    return (tagged(customer_rows, "customers").unionByName(tagged(duplicates, "customers"))
            .unionByName(tagged(order_rows, "orders")).unionByName(tagged(orphans, "orders")).distinct())


def _sql_text(c: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))


def _sql_value(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType.typeName()
    c = F.col(name)
    if kind in ("long", "integer", "short", "byte"):
        text = c.cast("string")
    elif kind == "timestamp":
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00'"))
    else:
        text = _sql_text(c.cast("string"))
    return F.coalesce(text, F.lit("NULL"))


def sql_inserts(df: DataFrame, table: str, columns: list[str], id_col: str = "id") -> DataFrame:
    """One portable ``INSERT`` statement per row; text quotes are doubled."""
    values = F.concat_ws(", ", *[_sql_value(df, c) for c in columns])
    statement = F.concat(
        F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("), values, F.lit(");")
    )
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(id_col).cast("bigint").alias("row_id"),
        statement.alias("statement"),
    )


def insert_with_lookup(orders: DataFrame, customers: DataFrame, rows: DataFrame,
                       natural_key: list[str] = ("customer_id", "product_sku")) -> DataFrame:
    """New order rows whose customer is named by email: resolve the id, skip existing pairs.

    ``rows`` carry ``email`` instead of ``customer_id``; an unknown email
    inserts nothing, and a (customer, sku) pair already stored is skipped.
    """
    resolved = rows.join(customers.select(F.col("id").alias("customer_id"), "email"), "email", "inner").drop("email")
    return insert_if_absent(orders, resolved.select(*[c for c in orders.columns if c in resolved.columns]),
                            list(natural_key))


def customer_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of the first order and months since: the customers who ordered, their orders and spending.

    Orders are first added up by customer and month, so later steps see a few rows of each customer.
    """
    known = orders.join(customers.select(F.col("id").alias("customer_id")).distinct(), "customer_id", "left_semi")
    monthly = known.groupBy("customer_id", F.trunc("ordered_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_cents").alias("total_cents"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = monthly.withColumn("cohort", cohort).withColumn(
        "month_no", (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort"))
    found = since.groupBy("cohort", "month_no").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("total_cents").alias("total_cents"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return found.withColumn("cohort_size", size).select(
        "cohort", "month_no", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "total_cents")
