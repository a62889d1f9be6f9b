import pytest

from opsframe.plans import shop
from tests.oracle import assert_same

ORACLES = [
    (shop.customer_totals, shop.CUSTOMER_TOTALS_SQL),
    (shop.top_customers, shop.TOP_CUSTOMERS_SQL),
    (shop.orders_with_customers, shop.ORDERS_WITH_CUSTOMERS_SQL),
    (shop.customers_by_name, shop.CUSTOMERS_BY_NAME_SQL),
    (shop.shop_seed_load, shop.SHOP_SEED_LOAD_SQL),
    (shop.count_reconcile, shop.COUNT_RECONCILE_SQL),
    (shop.shop_constraint_audit, shop.SHOP_CONSTRAINT_AUDIT_SQL),
    (shop.shop_backup, shop.SHOP_BACKUP_SQL),
    (shop.order_load_by_email, shop.ORDER_LOAD_BY_EMAIL_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def test_totals_and_large_orders(spark):
    """Made-up customers: two namesakes, one without orders, and orders just at and above the limit of 1000 cents."""
    customers = spark.createDataFrame(
        [(i, f"c{i}@example.com", name, None) for i, name in enumerate(["Kim", "Noor", "Kim"], 11)],
        "id bigint, email string, name string, created_at timestamp",
    )
    orders = spark.createDataFrame(
        [(i, customer, "SKU", 1, cents, None) for i, (customer, cents) in enumerate([(11, 1000), (11, 1001), (13, 2001)], 1)],
        "id bigint, customer_id bigint, product_sku string, quantity int, total_cents bigint, ordered_at timestamp",
    )
    from opsframe.operators import shop as ops

    assert [tuple(r) for r in ops.customer_totals(customers, orders).collect()] == [(11, "Kim", 2, 2001), (13, "Kim", 1, 2001), (12, "Noor", 0, 0)]
    assert {r.order_id for r in ops.orders_with_customers(customers, orders).collect()} == {2, 3}


def test_seed_twice_changes_nothing(spark, sf0001):
    from opsframe.session import scratch_path
    from opsframe.sources.tables import read_table

    dest = scratch_path(spark, "seed-test")
    c, o = read_table(spark, sf0001, "shop_customers"), read_table(spark, sf0001, "shop_orders")
    first = shop.seed_load(spark, c, o, dest)
    second = shop.seed_load(spark, c, o, dest)
    assert first["customers"] > 0 and first["orders"] > 0
    assert second["customers"] == 0 and second["orders"] == 0


def test_sql_dump_quotes(spark):
    from opsframe.operators import shop as ops

    # Made-up row with a quote and a line break in the name.
    df = spark.createDataFrame([(7, "o'neil@example.com", "O'Neil\nJr", None)],
                               "id bigint, email string, name string, created_at timestamp")
    stmt = ops.sql_inserts(df, "customers", ops.CUSTOMER_COLUMNS).collect()[0].statement
    assert stmt == "INSERT INTO customers (id, email, name, created_at) VALUES (7, 'o''neil@example.com', 'O''Neil\nJr', NULL);"


def test_insert_with_lookup(spark):
    from opsframe.operators import shop as ops

    customers = spark.createDataFrame([(1, "a@example.com", "A", None), (2, "b@example.com", "B", None)],
                                      "id bigint, email string, name string, created_at timestamp")
    orders = spark.createDataFrame([(10, 1, "SKU-1", 1, 100, None)],
                                   "id bigint, customer_id bigint, product_sku string, quantity int, "
                                   "total_cents bigint, ordered_at timestamp")
    rows = spark.createDataFrame([(11, "a@example.com", "SKU-1", 1, 100, None), (12, "b@example.com", "SKU-1", 2, 5, None),
                                  (13, "nobody@example.com", "SKU-9", 1, 1, None)],
                                 "id bigint, email string, product_sku string, quantity int, total_cents bigint, "
                                 "ordered_at timestamp")
    got = [(r.id, r.customer_id) for r in ops.insert_with_lookup(orders, customers, rows).collect()]
    assert got == [(12, 2)]
