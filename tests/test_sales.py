import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.plans import sales as S

CASES = [(S.shop_sales_rollup, S.SALES_ROLLUP_SQL), (S.products_bought_together, S.BOUGHT_TOGETHER_SQL), (S.employee_sales, S.EMPLOYEE_SALES_SQL),
         (S.shop_customer_retention, S.CUSTOMER_RETENTION_SQL)]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_reports_match_sql(spark, request, data, query, sql):
    d = request.getfixturevalue(data)
    assert_same_rows(query(spark, d), d, sql)


def test_an_order_counts_once_at_every_level(spark):
    # Made-up orders: the first spans two categories and a product without one.
    details = spark.createDataFrame([(1, 1, 2), (1, 2, 1), (1, 3, None), (2, 1, -1), (3, 1, 5), (4, 9, 5)], "order_id long, product_id long, quantity int")
    orders = spark.createDataFrame([(1, dt.datetime(2024, 1, 31)), (2, dt.datetime(2024, 2, 1)), (3, None), (4, dt.datetime(2024, 2, 1))], "order_id long, order_date timestamp_ntz")
    products = spark.createDataFrame([(1, 7, 10), (2, 8, 4), (3, None, 3)], "product_id long, category_id long, price int").withColumn("price", F.col("price").cast("decimal(18,2)"))
    got = {(r.level, str(r.month)[:7], r.category_id): (r.order_lines, r.orders, int(r.revenue)) for r in S.sales_rollup(details, orders, products).collect()}
    assert got == {("category", "2024-01", 7): (1, 1, 20), ("category", "2024-01", 8): (1, 1, 4), ("category", "2024-01", None): (1, 1, 0), ("category", "2024-02", 7): (1, 1, -10),
                   ("month", "2024-01", None): (3, 1, 24), ("month", "2024-02", None): (1, 1, -10), ("total", "None", None): (4, 2, 14)}
    assert S.sales_rollup(details.limit(0), orders, products).count() == 0


@pytest.mark.parametrize("part_products", [1, 7, 1000])
def test_large_baskets_lose_and_repeat_no_pair(spark, part_products):
    rng = random.Random(1)
    baskets = {o: set(rng.sample(range(60), k)) for o, k in enumerate([50, 31, 8, 2, 1, 1])}
    lines = [(o, p) for o, basket in baskets.items() for p in basket for _ in range(rng.choice([1, 2]))]
    got = S.bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), part_products).collect()
    held = [sum(p in b for b in baskets.values()) for p in range(60)]
    expected = {(a, b): sum({a, b} <= basket for basket in baskets.values()) for a in range(60) for b in range(a + 1, 60)}
    assert {(r.product_a, r.product_b): r.orders_both for r in got} == {pair: n for pair, n in expected.items() if n} and len(got) == sum(map(bool, expected.values()))
    for r in got:
        assert (r.orders_a, r.orders_b) == (held[r.product_a], held[r.product_b]) and abs(r.lift - r.orders_both * 6 / (r.orders_a * r.orders_b)) < 1e-12


def test_months_without_a_returning_customer_count_none(spark):
    # Made-up orders over a turn of the year.
    days = [(1, dt.datetime(2023, 11, 30)), (1, dt.datetime(2023, 11, 1)), (1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2023, 11, 2)),
            (3, dt.datetime(2023, 12, 31)), (None, dt.datetime(2024, 5, 1)), (4, None)]
    orders = spark.createDataFrame(days, "customer_id long, order_date timestamp_ntz")
    got = sorted((r.cohort_month.isoformat()[:7], r.months_since, r.customers, r.cohort_size, r.share) for r in S.customer_retention(orders).collect())
    assert got == [("2023-11", 0, 2, 2, 1.0), ("2023-11", 1, 0, 2, 0.0), ("2023-11", 2, 1, 2, 0.5), ("2023-12", 0, 1, 1, 1.0), ("2023-12", 1, 0, 1, 0.0)]
    assert S.customer_retention(orders.limit(0)).count() == 0
