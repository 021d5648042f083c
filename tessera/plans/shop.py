"""Relational queries and table maintenance over the order database (customers, suppliers,
products, orders, order lines).

Joins are plain equi-joins; the planner picks broadcast or sort-merge from runtime sizes, and
adaptive execution splits skewed join partitions (a few customers and products take a large share
of orders and lines). Parquet tables have no row-level changes, so inserts, updates and deletes are
functions from the old table to the new one, published as a new version under the same name.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import ntz_literal
from tessera.operators.ranking import global_row_index, ranked_small
from tessera.session import checkpoint_root, new_work_dir
from tessera.sources.sinks import publish_version
from tessera.sources.tables import read_table

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "contact_name", "address", "city", "postal_code", "country"]
CUSTOMER_SCHEMA = ("customer_id bigint, customer_name string, contact_name string, address string, "
                   "city string, postal_code string, country string")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _tables_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tessera/tables"


# ---------------------------------------------------------------------------------------------
# Column expressions
# ---------------------------------------------------------------------------------------------

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def like_ascii_ci(col: Column, pattern: str) -> Column:
    """SQL LIKE that folds only ASCII A-Z on both sides ('Ä' does not match 'a')."""
    return F.translate(col, _UPPER, _LOWER).like(pattern.translate(str.maketrans(_UPPER, _LOWER)))


def concat_strict(*cols: Column) -> Column:
    """String concatenation where any null part gives null (``concat``, not ``concat_ws``)."""
    return F.concat(*cols)


def quantity_label(q: Column) -> Column:
    """Searched CASE on quantity; null, zero and negative fall to the default branch."""
    return (F.when(q > 30, F.lit("The quantity is greater than 30"))
            .when(q == 30, F.lit("The quantity is 30"))
            .otherwise(F.lit("The quantity is under 30")))


def in_range(ts: Column, start: dt.datetime, stop: dt.datetime) -> Column:
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(stop))


# ---------------------------------------------------------------------------------------------
# Filters, projections, sorts
# ---------------------------------------------------------------------------------------------

def customers_missing_postal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_t(spark, tables_dir, "shop_customers").filter(F.col("postal_code").isNull())
            .select("customer_id", "customer_name", "country"))


def customer_name_like(spark: SparkSession, tables_dir: str, pattern: str = "a%") -> DataFrame:
    return (_t(spark, tables_dir, "shop_customers").filter(like_ascii_ci(F.col("customer_name"), pattern))
            .select("customer_id", "customer_name"))


DEFAULT_FILTER_COUNTRIES = ["Andor", "Belkaix", "Belcal"]


def customers_boolean_filter(spark: SparkSession, tables_dir: str,
                             countries: Sequence[str] = DEFAULT_FILTER_COUNTRIES, city: str = "Anan",
                             excluded_name: str = "Quipomardor Trading") -> DataFrame:
    """country IN (...) AND (city = :city OR postal_code LIKE '0%') AND NOT (name = :excluded),
    under three-valued logic: only rows where the condition is true are kept."""
    cond = (F.col("country").isin(list(countries))
            & ((F.col("city") == city) | F.col("postal_code").like("0%"))
            & ~(F.col("customer_name") == excluded_name))
    return (_t(spark, tables_dir, "shop_customers").filter(cond)
            .select("customer_id", "customer_name", "city", "postal_code", "country"))


def product_price_between(spark: SparkSession, tables_dir: str, lo: float = 10, hi: float = 20) -> DataFrame:
    return (_t(spark, tables_dir, "products")
            .filter(F.col("price").between(F.lit(lo).cast("decimal(18,2)"), F.lit(hi).cast("decimal(18,2)")))
            .select("product_id", "product_name", "price"))


def customer_contact_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    label = concat_strict(F.col("address"), F.lit(", "), F.col("postal_code"), F.lit(" "), F.col("city"),
                          F.lit(", "), F.col("country"))
    return _t(spark, tables_dir, "shop_customers").select("customer_id", "customer_name", label.alias("label"))


def product_id_bitwise(spark: SparkSession, tables_dir: str, mask: int = 6) -> DataFrame:
    pid, m = F.col("product_id"), F.lit(mask).cast("bigint")
    return _t(spark, tables_dir, "products").select(
        "product_id", pid.bitwiseAND(m).alias("id_and"), pid.bitwiseOR(m).alias("id_or"),
        pid.bitwiseXOR(m).alias("id_xor"))


def order_quantity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "order_details").select("order_detail_id", "quantity",
                                                         quantity_label(F.col("quantity")).alias("label"))


def customers_by_city_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer positioned by city, or country where the city is null, then id."""
    customers = _t(spark, tables_dir, "shop_customers").select(
        "customer_id", "city", "country", F.coalesce("city", "country").alias("_key"))
    ranked = global_row_index(customers, [F.col("_key").asc_nulls_first(), F.col("customer_id").asc()])
    return ranked.select("position", "customer_id", "city", "country")


def customer_names_collated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names in Unicode Collation Algorithm order (root locale, tertiary strength), ties
    between names equal under it broken by code point."""
    names = _t(spark, tables_dir, "shop_customers").select("customer_name").distinct()
    ranked = global_row_index(names.withColumn("_k", F.collate("customer_name", "UNICODE")),
                              [F.col("_k").asc_nulls_first(), F.col("customer_name").asc_nulls_first()])
    return ranked.select("position", "customer_name")


# ---------------------------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------------------------

def product_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = F.col("price")
    return _t(spark, tables_dir, "products").agg(
        F.count(F.lit(1)).alias("products"), F.count(p).alias("priced"),
        F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        F.sum(p).alias("sum_price"), F.avg(p).alias("avg_price"))


def customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per country text, ranked; one row per country, so the rank runs on a small frame."""
    counts = _t(spark, tables_dir, "shop_customers").groupBy("country").agg(F.count("customer_id").alias("customers"))
    return ranked_small(counts, [F.col("customers").desc(), F.col("country").asc_nulls_first()]).withColumn(
        "position", F.col("position").cast("int"))


def countries_with_many_customers(spark: SparkSession, tables_dir: str, min_customers: int = 5) -> DataFrame:
    return (_t(spark, tables_dir, "shop_customers").groupBy("country")
            .agg(F.count("customer_id").alias("customers"))
            .filter(F.col("customers") > min_customers))


# ---------------------------------------------------------------------------------------------
# Joins and subqueries
# ---------------------------------------------------------------------------------------------

def order_lines_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "order_details")
    orders = _t(spark, tables_dir, "shop_orders").select("order_id", "order_date", "customer_id")
    customers = _t(spark, tables_dir, "shop_customers").select("customer_id", "customer_name")
    products = _t(spark, tables_dir, "products").select("product_id", "product_name", "price")
    return (lines.join(orders, "order_id").join(customers, "customer_id").join(products, "product_id")
            .select("order_detail_id", "order_id", "order_date", "customer_id", "customer_name", "product_id",
                    "product_name", "quantity", "price", (F.col("price") * F.col("quantity")).alias("line_amount")))


def order_line_value_nullsafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COALESCE(price, 0) * COALESCE(quantity, 0) over a left join: never null."""
    lines = _t(spark, tables_dir, "order_details")
    products = _t(spark, tables_dir, "products").select("product_id", "price")
    value = (F.coalesce(F.col("price"), F.lit(0).cast("decimal(18,2)"))
             * F.coalesce(F.col("quantity"), F.lit(0)))
    return lines.join(products, "product_id", "left").select("order_detail_id", value.alias("line_value"))


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT EXISTS semantics: orders with a null customer match nobody and hide nobody."""
    orders = _t(spark, tables_dir, "shop_orders").select("customer_id")
    return (_t(spark, tables_dir, "shop_customers").join(orders, "customer_id", "left_anti")
            .select("customer_id", "customer_name"))


def order_customer_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _t(spark, tables_dir, "shop_orders").select("order_id", F.col("customer_id").alias("order_customer_id"))
    c = _t(spark, tables_dir, "shop_customers").select("customer_id", "customer_name")
    return (o.join(c, o["order_customer_id"] == c["customer_id"], "full")
            .select("order_id", "order_customer_id", "customer_id", "customer_name"))


def customer_order_counts_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with its order count (0 without orders). Orders are counted per customer
    before the join, so a customer with a quarter of all orders is summed map-side."""
    per_customer = (_t(spark, tables_dir, "shop_orders").filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))
    return (_t(spark, tables_dir, "shop_customers").select("customer_id", "customer_name")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_name", F.coalesce("orders", F.lit(0)).alias("orders")))


def orders_per_customer_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer country via a left join; unknown or null customers form a null group.
    Orders are pre-counted per customer id, so the join carries one row per customer."""
    per_customer = _t(spark, tables_dir, "shop_orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    customers = _t(spark, tables_dir, "shop_customers").select("customer_id", "country")
    return (per_customer.join(customers, "customer_id", "left")
            .groupBy("country").agg(F.sum("n").alias("orders")))


def suppliers_with_cheap_products(spark: SparkSession, tables_dir: str, limit: float = 20) -> DataFrame:
    cheap = _t(spark, tables_dir, "products").filter(F.col("price") < F.lit(limit).cast("decimal(18,2)")).select("supplier_id")
    return (_t(spark, tables_dir, "shop_suppliers").join(cheap, "supplier_id", "left_semi")
            .select("supplier_id", "supplier_name"))


def products_in_large_orders(spark: SparkSession, tables_dir: str, min_quantity: int = 100) -> DataFrame:
    large = _t(spark, tables_dir, "order_details").filter(F.col("quantity") >= min_quantity).select("product_id")
    return (_t(spark, tables_dir, "products").join(large, "product_id", "left_semi")
            .select("product_id", "product_name"))


def products_matching_all_lines(spark: SparkSession, tables_dir: str, q: int = 10) -> DataFrame:
    """product_id = ALL (ids of lines with quantity q): the set is reduced to its count, min and
    max once (scalar subqueries), so no product is compared with every line."""
    s = (_t(spark, tables_dir, "order_details").filter(F.col("quantity") == q)
         .agg(F.count("product_id").alias("c"), F.min("product_id").alias("lo"), F.max("product_id").alias("hi")))
    c, lo, hi = s.select("c").scalar(), s.select("lo").scalar(), s.select("hi").scalar()
    keep = (c == 0) | ((F.col("product_id") == lo) & (lo == hi))
    return _t(spark, tables_dir, "products").filter(keep).select("product_id", "product_name")


def contact_cities_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _t(spark, tables_dir, "shop_customers").select("city", "country")
    suppliers = _t(spark, tables_dir, "shop_suppliers").select("city", "country")
    return customers.union(suppliers).distinct()


# ---------------------------------------------------------------------------------------------
# Table maintenance
# ---------------------------------------------------------------------------------------------

def insert_rows(table: DataFrame, rows: DataFrame, key: str = "customer_id", order_col: str = "_ord") -> DataFrame:
    """Append rows, giving each the next key after the highest issued, in ``order_col`` order.

    ``rows`` is a batch with a 1-based ``order_col``; the highest key enters as a scalar subquery.
    """
    top = F.coalesce(table.agg(F.max(key)).scalar(), F.lit(0))
    new = rows.withColumn(key, (top + F.col(order_col)).cast("bigint")).drop(order_col)
    return table.unionByName(new, allowMissingColumns=True)


DEFAULT_NEW_CUSTOMERS = [
    # Made-up customers used as the default batch.
    ("Nordwind Handel", "Ines Paulsen", "Hafenstr. 5", "Kiel", "24103", "Andor"),
    ("Ålborg Trading", None, "Kajen 2", None, "9000", "Belcal"),
    ("ostwind foods ", "Per Lund", None, "Anan", "", None),
]


def shop_customer_insert(spark: SparkSession, tables_dir: str,
                         new_rows: Sequence[tuple] = DEFAULT_NEW_CUSTOMERS) -> DataFrame:
    customers = _t(spark, tables_dir, "shop_customers")
    batch = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(new_rows)],
                                  "_ord int, " + CUSTOMER_SCHEMA.split(", ", 1)[1])
    return publish_version(spark, insert_rows(customers, batch).select(*CUSTOMER_COLUMNS),
                           "tessera_shop_customers", _tables_root(spark))


def customers_from_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT ... SELECT: suppliers appended as customers (unlisted columns null), ids after the
    highest in supplier_id order. Returns only the appended rows; the new table is published."""
    customers = _t(spark, tables_dir, "shop_customers")
    suppliers = _t(spark, tables_dir, "shop_suppliers")
    numbered = global_row_index(suppliers.select("supplier_id", F.col("supplier_name").alias("customer_name"),
                                                 "city", "country"),
                                [F.col("supplier_id").asc()], index_col="_ord")
    table = insert_rows(customers, numbered.drop("supplier_id")).select(*CUSTOMER_COLUMNS)
    published = publish_version(spark, table, "tessera_shop_customers", _tables_root(spark))
    return published.join(customers.select("customer_id"), "customer_id", "left_anti").select(*CUSTOMER_COLUMNS)


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set several columns on rows where ``cond`` is true; others (null condition too) unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a row whose condition is null stays."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def shop_customer_update(spark: SparkSession, tables_dir: str, country: str = "Andor",
                         contact_name: str = "Ines Paulsen", city: str = "Anan") -> DataFrame:
    customers = _t(spark, tables_dir, "shop_customers")
    updated = update_where(customers, F.col("country") == country,
                           {"contact_name": F.lit(contact_name), "city": F.lit(city)})
    return publish_version(spark, updated, "tessera_shop_customers", _tables_root(spark))


def shop_order_delete(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2022, 7, 1)) -> DataFrame:
    orders = _t(spark, tables_dir, "shop_orders")
    kept = delete_where(orders, F.col("order_date") < ntz_literal(cutoff))
    return publish_version(spark, kept, "tessera_shop_orders", _tables_root(spark))


def shop_order_copy(spark: SparkSession, tables_dir: str, year: int = 2023, table: str | None = None) -> DataFrame:
    """CREATE TABLE AS SELECT of one year's orders into ``table`` (by default a new name); fails if it exists."""
    name = table or f"tessera_orders_{year}_{uuid.uuid4().hex[:12]}"
    _t(spark, tables_dir, "shop_orders").createOrReplaceTempView("_tessera_orders_src")
    location = new_work_dir(spark, "shop_order_copy")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}' AS "
              "SELECT * FROM _tessera_orders_src WHERE order_date >= CAST(:start AS TIMESTAMP_NTZ) "
              "AND order_date < CAST(:stop AS TIMESTAMP_NTZ)",
              args={"start": f"{year:04d}-01-01 00:00:00", "stop": f"{year + 1:04d}-01-01 00:00:00"})
    return spark.table(name)


def shop_filtered_view(spark: SparkSession, tables_dir: str, country: str = "Andor") -> DataFrame:
    """A named view over the customers of one country, read back like a table; it is defined on
    the table, so later changes show through without recreating it."""
    stored = f"{tables_dir.rstrip('/')}/shop_customers.parquet".replace("`", "``")
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW tessera_customers_of_country AS "
              f"SELECT customer_id, customer_name, city, country FROM parquet.`{stored}` "
              f"WHERE country = '{country.replace(chr(39), chr(39) * 2)}'")
    return spark.table("tessera_customers_of_country")


BUSY_CUSTOMERS_REPORT = """
-- Customers with at least :min_orders orders in [:start, :stop).
WITH windowed AS (
  SELECT customer_id FROM tessera_shop_orders_src
  WHERE order_date >= CAST(:start AS TIMESTAMP_NTZ) AND order_date < CAST(:stop AS TIMESTAMP_NTZ)
    AND customer_id IS NOT NULL
), counted AS (
  SELECT customer_id, count(*) AS orders FROM windowed GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, k.orders
FROM tessera_shop_customers_src c JOIN counted k ON c.customer_id = k.customer_id
WHERE k.orders >= :min_orders
"""


def shop_parameterized_report(spark: SparkSession, tables_dir: str,
                              start: dt.datetime = dt.datetime(2023, 1, 1),
                              stop: dt.datetime = dt.datetime(2024, 1, 1), min_orders: int = 3) -> DataFrame:
    """A SQL report with a CTE whose values are bound as parameters, never pasted into the text."""
    _t(spark, tables_dir, "shop_orders").createOrReplaceTempView("tessera_shop_orders_src")
    _t(spark, tables_dir, "shop_customers").createOrReplaceTempView("tessera_shop_customers_src")
    return spark.sql(BUSY_CUSTOMERS_REPORT, args={"start": start.isoformat(sep=" "), "stop": stop.isoformat(sep=" "),
                                                  "min_orders": min_orders})


SHOP_DDL = {
    "customers": "customer_id BIGINT NOT NULL, customer_name STRING NOT NULL, contact_name STRING, "
                 "address STRING, city STRING, postal_code STRING, country STRING",
    "suppliers": "supplier_id BIGINT NOT NULL, supplier_name STRING NOT NULL, contact_name STRING, "
                 "address STRING, city STRING, postal_code STRING, country STRING, phone STRING",
    "products": "product_id BIGINT NOT NULL, product_name STRING NOT NULL, supplier_id BIGINT, "
                "category_id BIGINT, unit STRING, price DECIMAL(18,2) DEFAULT 0",
    "orders": "order_id BIGINT NOT NULL, customer_id BIGINT, employee_id BIGINT, "
              "order_date TIMESTAMP_NTZ, shipper_id BIGINT",
    "order_details": "order_detail_id BIGINT NOT NULL, order_id BIGINT, product_id BIGINT, quantity INT DEFAULT 1",
}
SHOP_SOURCES = {"customers": "shop_customers", "suppliers": "shop_suppliers", "products": "products",
                "orders": "shop_orders", "order_details": "order_details"}


def create_tables(spark: SparkSession, root: str, schema: str, replace: bool = False) -> None:
    """CREATE TABLE IF NOT EXISTS for every table of the order database (Parquet, with column
    defaults), optionally dropping first."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name, columns in SHOP_DDL.items():
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({columns}) USING parquet "
                  f"LOCATION '{root}/{name}'")


def shop_tables_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the order database's tables, seed them from the given tables with INSERT ... SELECT
    (columns by name), and report each table's columns with their types, defaults and row counts."""
    schema = "tessera_shop"
    create_tables(spark, new_work_dir(spark, "shop_db"), schema, replace=True)
    for name, source in SHOP_SOURCES.items():
        cols = [f.name for f in spark.table(f"{schema}.{name}").schema.fields]
        _t(spark, tables_dir, source).select(*cols).createOrReplaceTempView(f"_tessera_seed_{name}")
        spark.sql(f"INSERT INTO {schema}.{name} SELECT * FROM _tessera_seed_{name}")
    reports = []
    for name in SHOP_DDL:
        described = spark.sql(f"DESCRIBE TABLE {schema}.{name}").filter(~F.col("col_name").startswith("#"))
        rows = spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("rows"))
        reports.append(described.select(F.lit(name).alias("table_name"), F.col("col_name").alias("column_name"),
                                        F.col("data_type")).join(rows))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def customers_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customers as CSV with a header (RFC 4180 quoting, spaces kept) and read them back by
    header name with the declared types; nulls stay null and empty strings stay empty."""
    path = new_work_dir(spark, "customers_csv")
    (_t(spark, tables_dir, "shop_customers").write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("nullValue", None).csv(path))
    # An empty string is written quoted and a null unquoted; reading with a null marker that never
    # occurs ("\u0000") keeps the two apart.
    back = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("inferSchema", "false").option("nullValue", "\u0000").csv(path))
    types = dict(f.split(" ") for f in CUSTOMER_SCHEMA.split(", "))
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in CUSTOMER_COLUMNS])


#: Key, required columns, and references (column to table and its key) of each table.
CONSTRAINTS = {
    "shop_customers": ("customer_id", [], {}),
    "shop_suppliers": ("supplier_id", [], {}),
    "products": ("product_id", ["price"], {"supplier_id": ("shop_suppliers", "supplier_id")}),
    "shop_orders": ("order_id", ["customer_id", "order_date"], {"customer_id": ("shop_customers", "customer_id")}),
    "order_details": ("order_detail_id", ["quantity"], {"order_id": ("shop_orders", "order_id"), "product_id": ("products", "product_id")}),
}


def row_violations(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Missing required values and missing references of one table, all from a single pass over it in
    which left joins mark the references that exist."""
    key, required, references = CONSTRAINTS[name]
    rows = tables[name]
    for column, (other, other_key) in references.items():
        rows = rows.join(tables[other].select(F.col(other_key).alias(column), F.lit(True).alias(f"_{column}_known")).distinct(), column, "left")

    def found(condition: Column, rule: str, column: str, value: Column) -> Column:
        return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), value.cast("string").alias("bad_value")))

    checks = ([found(F.col(c).isNull(), "null_required", c, F.lit(None)) for c in required]
              + [found(F.col(c).isNotNull() & F.col(f"_{c}_known").isNull(), "missing_reference", c, F.col(c)) for c in references])
    return rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.inline(F.array_compact(F.array(*checks))))


def repeated_keys(tables: dict[str, DataFrame], name: str) -> DataFrame:
    key = CONSTRAINTS[name][0]
    return tables[name].groupBy(key).count().filter("count > 1").select(
        F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name"),
        F.col(key).cast("string").alias("bad_value"))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the declared primary keys, required columns and foreign keys, one row each."""
    tables = {name: _t(spark, tables_dir, name) for name in CONSTRAINTS}
    parts = ([repeated_keys(tables, name) for name in CONSTRAINTS]
             + [row_violations(tables, name) for name, (_, required, references) in CONSTRAINTS.items() if required or references])
    return reduce(DataFrame.unionByName, parts).select("table_name", "rule", "column_name", "row_id", "bad_value")


def shop_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraint_violations(spark, tables_dir)


def violation_counts(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def shop_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constraint check's report: violations per table and rule."""
    return violation_counts(constraint_violations(spark, tables_dir))


def city_customer_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city (exact text, null cities left out): customers and the number of ordered pairs of
    different customers there, n * (n - 1) -- the size of the same-city pairing without forming
    the pairs."""
    per_city = (_t(spark, tables_dir, "shop_customers").filter(F.col("city").isNotNull())
                .groupBy("city").agg(F.count(F.lit(1)).alias("customers")))
    return per_city.withColumn("ordered_pairs", F.col("customers") * (F.col("customers") - 1))


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over the raw tables
# ---------------------------------------------------------------------------------------------

CUSTOMERS_MISSING_POSTAL_SQL = """
SELECT customer_id, customer_name, country FROM shop_customers WHERE postal_code IS NULL
"""

CUSTOMER_NAME_LIKE_SQL = """
SELECT customer_id, customer_name FROM shop_customers
WHERE translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'a%'
"""

CUSTOMERS_BOOLEAN_FILTER_SQL = """
SELECT customer_id, customer_name, city, postal_code, country FROM shop_customers
WHERE country IN ('Andor', 'Belkaix', 'Belcal') AND (city = 'Anan' OR postal_code LIKE '0%')
  AND NOT (customer_name = 'Quipomardor Trading')
"""

PRODUCT_PRICE_BETWEEN_SQL = """
SELECT product_id, product_name, price FROM products WHERE price BETWEEN 10 AND 20
"""

CUSTOMER_CONTACT_LABEL_SQL = """
SELECT customer_id, customer_name, address || ', ' || postal_code || ' ' || city || ', ' || country AS label
FROM shop_customers
"""

PRODUCT_ID_BITWISE_SQL = """
SELECT product_id, product_id & 6 AS id_and, product_id | 6 AS id_or, xor(product_id, 6) AS id_xor FROM products
"""

ORDER_QUANTITY_LABELS_SQL = """
SELECT order_detail_id, quantity,
       CASE WHEN quantity > 30 THEN 'The quantity is greater than 30'
            WHEN quantity = 30 THEN 'The quantity is 30'
            ELSE 'The quantity is under 30' END AS label
FROM order_details
"""

CUSTOMERS_BY_CITY_FALLBACK_SQL = """
SELECT row_number() OVER (ORDER BY coalesce(city, country) NULLS FIRST, customer_id) AS position,
       customer_id, city, country
FROM shop_customers
"""

PRODUCT_PRICE_STATS_SQL = """
SELECT count(*)::BIGINT AS products, count(price)::BIGINT AS priced,
       min(price) AS min_price, max(price) AS max_price, sum(price)::DECIMAL(28,2) AS sum_price,
       CASE WHEN count(price) > 0 THEN
         ((((sum(price * 100)::HUGEINT * 20000 + count(price)) // (2 * count(price)))::DECIMAL(22,0))
          * 0.000001::DECIMAL(7,6))::DECIMAL(22,6) END AS avg_price
FROM products
"""

CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, count(customer_id)::BIGINT AS customers,
       (row_number() OVER (ORDER BY count(customer_id) DESC, country NULLS FIRST))::INTEGER AS position
FROM shop_customers GROUP BY country
"""

COUNTRIES_WITH_MANY_CUSTOMERS_SQL = """
SELECT country, count(customer_id)::BIGINT AS customers FROM shop_customers
GROUP BY country HAVING count(customer_id) > 5
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT d.order_detail_id, d.order_id, o.order_date, o.customer_id, c.customer_name, d.product_id,
       p.product_name, d.quantity, p.price, (p.price * d.quantity)::DECIMAL(29,2) AS line_amount
FROM order_details d
JOIN shop_orders o ON d.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN products p ON d.product_id = p.product_id
"""

ORDER_LINE_VALUE_NULLSAFE_SQL = """
SELECT d.order_detail_id, (coalesce(p.price, 0) * coalesce(d.quantity, 0))::DECIMAL(29,2) AS line_value
FROM order_details d LEFT JOIN products p ON d.product_id = p.product_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_name FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

ORDER_CUSTOMER_FULL_JOIN_SQL = """
SELECT o.order_id, o.customer_id AS order_customer_id, c.customer_id, c.customer_name
FROM shop_orders o FULL OUTER JOIN shop_customers c ON o.customer_id = c.customer_id
"""

CUSTOMER_ORDER_COUNTS_LEFT_SQL = """
SELECT c.customer_id, c.customer_name, count(o.order_id)::BIGINT AS orders
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.customer_name
"""

ORDERS_PER_CUSTOMER_COUNTRY_SQL = """
SELECT c.country, count(*)::BIGINT AS orders
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.country
"""

SUPPLIERS_WITH_CHEAP_PRODUCTS_SQL = """
SELECT supplier_id, supplier_name FROM shop_suppliers s
WHERE EXISTS (SELECT 1 FROM products p WHERE p.supplier_id = s.supplier_id AND p.price < 20)
"""

PRODUCTS_IN_LARGE_ORDERS_SQL = """
SELECT product_id, product_name FROM products
WHERE product_id IN (SELECT product_id FROM order_details WHERE quantity >= 100)
"""

PRODUCTS_MATCHING_ALL_LINES_SQL = """
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_details d
                  WHERE d.quantity = 10 AND d.product_id IS NOT NULL AND d.product_id <> p.product_id)
"""

CONTACT_CITIES_UNION_SQL = """
SELECT city, country FROM shop_customers UNION SELECT city, country FROM shop_suppliers
"""

SHOP_CUSTOMER_UPDATE_SQL = """
SELECT customer_id, customer_name,
       CASE WHEN country = 'Andor' THEN 'Ines Paulsen' ELSE contact_name END AS contact_name,
       address, CASE WHEN country = 'Andor' THEN 'Anan' ELSE city END AS city, postal_code, country
FROM shop_customers
"""

SHOP_ORDER_DELETE_SQL = """
SELECT * FROM shop_orders WHERE NOT coalesce(order_date < TIMESTAMP '2022-07-01 00:00:00', false)
"""

SHOP_ORDER_COPY_SQL = """
SELECT * FROM shop_orders
WHERE order_date >= TIMESTAMP '2023-01-01 00:00:00' AND order_date < TIMESTAMP '2024-01-01 00:00:00'
"""

SHOP_FILTERED_VIEW_SQL = """
SELECT customer_id, customer_name, city, country FROM shop_customers WHERE country = 'Andor'
"""

SHOP_PARAMETERIZED_REPORT_SQL = """
SELECT c.customer_id, c.customer_name, count(*)::BIGINT AS orders
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date >= TIMESTAMP '2023-01-01 00:00:00' AND o.order_date < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY c.customer_id, c.customer_name HAVING count(*) >= 3
"""

SHOP_CUSTOMER_INSERT_SQL = """
WITH m AS (SELECT coalesce(max(customer_id), 0) AS m FROM shop_customers)
SELECT * FROM shop_customers
UNION ALL
SELECT (m.m + v.i)::BIGINT, v.customer_name, v.contact_name, v.address, v.city, v.postal_code, v.country
FROM m, (VALUES (1, 'Nordwind Handel', 'Ines Paulsen', 'Hafenstr. 5', 'Kiel', '24103', 'Andor'),
                (2, 'Ålborg Trading', NULL, 'Kajen 2', NULL, '9000', 'Belcal'),
                (3, 'ostwind foods ', 'Per Lund', NULL, 'Anan', '', NULL))
     v(i, customer_name, contact_name, address, city, postal_code, country)
"""

CUSTOMERS_FROM_SUPPLIERS_SQL = """
WITH m AS (SELECT coalesce(max(customer_id), 0) AS m FROM shop_customers)
SELECT (m.m + row_number() OVER (ORDER BY s.supplier_id))::BIGINT AS customer_id,
       s.supplier_name AS customer_name, NULL::VARCHAR AS contact_name, NULL::VARCHAR AS address,
       s.city, NULL::VARCHAR AS postal_code, s.country
FROM shop_suppliers s, m
"""

CUSTOMERS_CSV_ROUNDTRIP_SQL = """
SELECT customer_id, customer_name, contact_name, address, city, postal_code, country FROM shop_customers
"""

SHOP_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'shop_customers' AS table_name, 'duplicate_key' AS rule, 'customer_id' AS column_name,
       customer_id AS row_id, customer_id::VARCHAR AS bad_value
FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'shop_suppliers', 'duplicate_key', 'supplier_id', supplier_id, supplier_id::VARCHAR
FROM shop_suppliers GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'products', 'duplicate_key', 'product_id', product_id, product_id::VARCHAR
FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'duplicate_key', 'order_id', order_id, order_id::VARCHAR
FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_details', 'duplicate_key', 'order_detail_id', order_detail_id, order_detail_id::VARCHAR
FROM order_details GROUP BY order_detail_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'null_required', 'customer_id', order_id, NULL FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT 'shop_orders', 'null_required', 'order_date', order_id, NULL FROM shop_orders WHERE order_date IS NULL
UNION ALL SELECT 'order_details', 'null_required', 'quantity', order_detail_id, NULL FROM order_details WHERE quantity IS NULL
UNION ALL SELECT 'products', 'null_required', 'price', product_id, NULL FROM products WHERE price IS NULL
UNION ALL SELECT 'shop_orders', 'missing_reference', 'customer_id', order_id, customer_id::VARCHAR FROM shop_orders o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'order_details', 'missing_reference', 'order_id', order_detail_id, order_id::VARCHAR FROM order_details d
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d.order_id)
UNION ALL SELECT 'order_details', 'missing_reference', 'product_id', order_detail_id, product_id::VARCHAR FROM order_details d
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
UNION ALL SELECT 'products', 'missing_reference', 'supplier_id', product_id, supplier_id::VARCHAR FROM products p
  WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_suppliers s WHERE s.supplier_id = p.supplier_id)
"""

SHOP_VIOLATION_COUNTS_SQL = f"""
SELECT table_name, rule, count(*)::BIGINT AS violations FROM ({SHOP_CONSTRAINT_VIOLATIONS_SQL}) v
GROUP BY table_name, rule
"""

CITY_CUSTOMER_PAIR_COUNTS_SQL = """
SELECT city, count(*)::BIGINT AS customers, (count(*) * (count(*) - 1))::BIGINT AS ordered_pairs
FROM shop_customers WHERE city IS NOT NULL GROUP BY city
"""
