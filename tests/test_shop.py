import uuid

import pytest
from pyspark.errors import AnalysisException

from oracle import assert_same_rows
from tessera.plans import shop as S

CASES = [
    (S.customers_missing_postal, S.CUSTOMERS_MISSING_POSTAL_SQL),
    (S.customer_name_like, S.CUSTOMER_NAME_LIKE_SQL),
    (S.customers_boolean_filter, S.CUSTOMERS_BOOLEAN_FILTER_SQL),
    (S.product_price_between, S.PRODUCT_PRICE_BETWEEN_SQL),
    (S.customer_contact_label, S.CUSTOMER_CONTACT_LABEL_SQL),
    (S.product_id_bitwise, S.PRODUCT_ID_BITWISE_SQL),
    (S.order_quantity_labels, S.ORDER_QUANTITY_LABELS_SQL),
    (S.customers_by_city_fallback, S.CUSTOMERS_BY_CITY_FALLBACK_SQL),
    (S.product_price_stats, S.PRODUCT_PRICE_STATS_SQL),
    (S.customers_per_country, S.CUSTOMERS_PER_COUNTRY_SQL),
    (S.countries_with_many_customers, S.COUNTRIES_WITH_MANY_CUSTOMERS_SQL),
    (S.order_lines_enriched, S.ORDER_LINES_ENRICHED_SQL),
    (S.order_line_value_nullsafe, S.ORDER_LINE_VALUE_NULLSAFE_SQL),
    (S.customers_without_orders, S.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (S.order_customer_full_join, S.ORDER_CUSTOMER_FULL_JOIN_SQL),
    (S.customer_order_counts_left, S.CUSTOMER_ORDER_COUNTS_LEFT_SQL),
    (S.orders_per_customer_country, S.ORDERS_PER_CUSTOMER_COUNTRY_SQL),
    (S.suppliers_with_cheap_products, S.SUPPLIERS_WITH_CHEAP_PRODUCTS_SQL),
    (S.products_in_large_orders, S.PRODUCTS_IN_LARGE_ORDERS_SQL),
    (S.products_matching_all_lines, S.PRODUCTS_MATCHING_ALL_LINES_SQL),
    (S.contact_cities_union, S.CONTACT_CITIES_UNION_SQL),
    (S.shop_customer_update, S.SHOP_CUSTOMER_UPDATE_SQL),
    (S.shop_order_delete, S.SHOP_ORDER_DELETE_SQL),
    (S.shop_order_copy, S.SHOP_ORDER_COPY_SQL),
    (S.shop_filtered_view, S.SHOP_FILTERED_VIEW_SQL),
    (S.shop_parameterized_report, S.SHOP_PARAMETERIZED_REPORT_SQL),
    (S.shop_customer_insert, S.SHOP_CUSTOMER_INSERT_SQL),
    (S.customers_from_suppliers, S.CUSTOMERS_FROM_SUPPLIERS_SQL),
    (S.customers_csv_roundtrip, S.CUSTOMERS_CSV_ROUNDTRIP_SQL),
    (S.shop_constraint_violations, S.SHOP_CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_queries_match_sql(spark, request, data, query, sql):
    d = request.getfixturevalue(data)
    assert_same_rows(query(spark, d), d, sql)


def test_collated_names_sort_accents_with_base_letter(spark, sf001):
    import unicodedata

    def primary(name):
        return "".join(ch for ch in unicodedata.normalize("NFD", name) if not unicodedata.combining(ch)).lower()

    rows = S.customer_names_collated(spark, sf001).orderBy("position").collect()
    names = [r.customer_name for r in rows]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert len(names) == len(set(names))
    assert any(primary(n) != n.lower() for n in names)
    assert all(primary(a) <= primary(b) for a, b in zip(names, names[1:]))


def test_tables_created_with_defaults(spark, sf001):
    report = S.shop_tables_create(spark, sf001).collect()
    tables = {r.table_name for r in report}
    assert tables == {"customers", "suppliers", "products", "orders", "order_details"}
    rows = {r.table_name: r.rows for r in report}
    assert rows["customers"] == spark.read.parquet(f"{sf001}/shop_customers.parquet").count()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_report_queries_match_sql(spark, request, data):
    from tessera.plans import runlog, trips
    d = request.getfixturevalue(data)
    assert_same_rows(S.shop_violation_counts(spark, d), d, S.SHOP_VIOLATION_COUNTS_SQL)
    assert_same_rows(S.city_customer_pair_counts(spark, d), d, S.CITY_CUSTOMER_PAIR_COUNTS_SQL)
    assert_same_rows(trips.taxi_quarantine_counts(spark, d), d, trips.QUARANTINE_COUNTS_SQL)
    assert_same_rows(runlog.etl_log_rejects(spark, d), d, runlog.LOG_REJECTS_SQL)


def test_orders_are_not_copied_over_an_existing_table(spark, sf001):
    name = f"orders_copy_{uuid.uuid4().hex}"
    copied = S.shop_order_copy(spark, sf001, 2022, name).count()
    with pytest.raises(AnalysisException):
        S.shop_order_copy(spark, sf001, 2023, name)
    assert spark.table(name).count() == copied > 0
