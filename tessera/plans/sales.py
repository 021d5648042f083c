"""Sales reports over the order database: a monthly rollup, products bought together, employees, and
customers who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Baskets of more products than this are paired up in parts, each by a task of its own.
PART_PRODUCTS = 256


def line_amount() -> Column:
    """Price times quantity in exact decimals; a missing one gives 0."""
    return F.coalesce(F.col("price") * F.col("quantity"), F.lit(0)).cast("decimal(38,2)")


def sales_rollup(details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per month and category, per month, and in total.

    Lines are joined once and added up per order first. One category of each order carries the order
    for the coarser levels, so these need no distinct count of their own and come from the small
    monthly table.
    """
    lines = (details.join(orders.filter(F.col("order_date").isNotNull()).select("order_id", F.trunc("order_date", "month").alias("month")), "order_id")
             .join(products.select("product_id", "category_id", "price"), "product_id"))
    per_order = lines.groupBy("order_id", "month", "category_id").agg(F.count(F.lit(1)).alias("order_lines"), F.sum(line_amount()).alias("revenue"))
    carries = F.row_number().over(Window.partitionBy("order_id").orderBy("category_id")) == 1
    monthly = (per_order.withColumn("carries", carries).groupBy("month", "category_id")
               .agg(F.sum("order_lines").alias("order_lines"), F.count(F.lit(1)).alias("own_orders"),
                    F.count_if("carries").alias("carried_orders"), F.sum("revenue").alias("revenue")))
    level = F.grouping_id()
    return (monthly.groupingSets([["month", "category_id"], ["month"], []], "month", "category_id")
            .agg(F.when(level == 0, "category").when(level == 1, "month").otherwise("total").alias("level"),
                 F.sum("order_lines").alias("order_lines"),
                 F.when(level == 0, F.sum("own_orders")).otherwise(F.sum("carried_orders")).alias("orders"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .select("level", "month", "category_id", "order_lines", "orders", "revenue"))


def bought_together(details: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Pairs of products that share a basket (the distinct products of an order), with the baskets that
    hold both and each, and the lift: how much more often than by chance they meet.

    A basket of many products is dealt into parts, and each two parts meet in a group of their own, so
    no task forms more than about ``part_products`` squared pairs of one basket.
    """
    baskets = details.filter("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    large = (baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part_products).cast("int").alias("parts")).filter("parts > 1"))
    dealt = (baskets.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "product_id", "part"))
    left, right = (dealt.select("order_id", "low", "high", F.col("product_id").alias(f"product_{side}"), F.col("part").alias(f"part_{side}")) for side in "ab")
    # Products of one part also meet in that part's groups with others, where they do not count again.
    pairs = (left.join(right, ["order_id", "low", "high"])
             .filter("product_a < product_b AND (low = high OR part_a <> part_b)")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    return (pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(held.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def sales_per_employee(orders: DataFrame, employees: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, revenue and last order date of every employee, also of those without an order.

    Revenue is added up per order before it meets the orders, so an order with many lines counts once.
    """
    revenue = (details.join(products.select("product_id", "price"), "product_id")
               .groupBy("order_id").agg(F.sum(line_amount()).alias("revenue")))
    sales = (orders.join(revenue, "order_id", "left").groupBy("employee_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                  F.sum("revenue").alias("revenue"), F.max("order_date").alias("last_order_date")))
    none = F.lit(0)
    return (sales.join(employees.select("employee_id", "last_name", "first_name"), "employee_id", "right")
            .select("employee_id", "last_name", "first_name", F.coalesce("orders", none).alias("orders"), F.coalesce("customers", none).alias("customers"),
                    F.coalesce("revenue", none).cast("decimal(38,2)").alias("revenue"), "last_order_date"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers whose first order fell in a month, how many order in each month after it, up to
    the latest month with an order. Months in which none of them orders count 0."""
    months = (orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .select("customer_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")).distinct())
    active = (months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("customers")))
    last = months.agg(F.max("month")).scalar()
    every_month = (active.filter("months_since = 0")
                   .select("cohort", F.col("customers").alias("cohort_size"), F.explode(F.sequence(F.lit(0), last - F.col("cohort"))).alias("months_since")))
    customers = F.coalesce("customers", F.lit(0))
    return (every_month.join(active, ["cohort", "months_since"], "left")
            .select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"), "months_since",
                    customers.alias("customers"), "cohort_size", (customers / F.col("cohort_size")).alias("share")))


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def shop_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per product category with monthly subtotals and a grand total."""
    return sales_rollup(*_read(spark, tables_dir, "order_details", "shop_orders", "products"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(*_read(spark, tables_dir, "order_details"))


def employee_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_per_employee(*_read(spark, tables_dir, "shop_orders", "shop_employees", "order_details", "products"))


def shop_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers order again in the months after."""
    return customer_retention(*_read(spark, tables_dir, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY 1),
s AS (SELECT c, count(*) AS size FROM f GROUP BY c),
g AS (SELECT c, size, unnest(range(date_diff('month', c, (SELECT max(m) FROM o)) + 1)) AS k FROM s)
SELECT g.c AS cohort_month, g.k::INTEGER AS months_since, count(o.customer_id) AS customers, g.size AS cohort_size, count(o.customer_id) / g.size AS share
FROM g JOIN f ON f.c = g.c LEFT JOIN o ON o.customer_id = f.customer_id AND date_diff('month', g.c, o.m) = g.k
GROUP BY g.c, g.k, g.size
"""

SALES_ROLLUP_SQL = """
WITH l AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, p.category_id, d.order_id, coalesce(p.price * d.quantity, 0) AS amount
  FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id JOIN products p ON d.product_id = p.product_id
  WHERE o.order_date IS NOT NULL
)
SELECT 'category' AS level, month, category_id, count(*) AS order_lines, count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(38,2) AS revenue FROM l GROUP BY ALL
UNION ALL
SELECT 'month', month, NULL, count(*), count(DISTINCT order_id), sum(amount)::DECIMAL(38,2) FROM l GROUP BY ALL
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT order_id), sum(amount)::DECIMAL(38,2) FROM l HAVING count(*) > 0
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT p.*, a.n AS orders_a, c.n AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN h a ON a.product_id = product_a JOIN h c ON c.product_id = product_b
"""

EMPLOYEE_SALES_SQL = """
WITH r AS (
  SELECT d.order_id, sum(coalesce(p.price * d.quantity, 0)) AS revenue
  FROM order_details d JOIN products p ON d.product_id = p.product_id GROUP BY 1
)
SELECT e.employee_id, e.last_name, e.first_name, count(o.order_id) AS orders, count(DISTINCT o.customer_id) AS customers,
       coalesce(sum(r.revenue), 0)::DECIMAL(38,2) AS revenue, max(o.order_date) AS last_order_date
FROM shop_orders o LEFT JOIN r ON o.order_id = r.order_id RIGHT JOIN shop_employees e ON o.employee_id = e.employee_id
GROUP BY e.employee_id, e.last_name, e.first_name
"""
