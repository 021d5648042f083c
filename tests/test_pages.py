"""Landed pages that are close to, but not, what the jobs look for. All pages are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.html import first_table_with_class
from tessera.operators.profile import crosstab
from tessera.operators.sequence import last_value_in_order, next_in_order
from tessera.plans import reviews as V
from tessera.plans import shop as S


@pytest.mark.parametrize("html, expected", [
    ('<table class="wikitable-nav">a</table><table class="big wikitable x">b</table>', "b"),
    ("<table id=t class='wikitable'>c</table>", "c"),
    ("<TABLE class=wikitable>d</TABLE>", "d"),
    ('<table class="wikitable">open<table class="other">e</table>', ""),
    ('<table class="wikitable">open', ""),
    ('<table class="wikitable"><tr><td>f<table><tr><td>g</td></tr></table>h</td></tr></table><table>i</table>', "<tr><td>fgh</td></tr>"),
    ('<table class="wikitable">j<table>k<table>l</table></table>', ""),
])
def test_table_is_chosen_by_whole_class_and_closes_itself(spark, html, expected):
    assert spark.createDataFrame([(html,)], "h string").select(first_table_with_class(F.col("h"), "wikitable")).first()[0] == expected


def test_only_complete_json_arrays_are_review_pages(spark):
    good = '[{"reviewId": "r1", "content": "fine", "score": 5}]'
    bodies = [good, "[]", '{"error": 1}', good + " junk", good[:-5], None, "", good + "} junk", good + ', "x": 1', good + "] junk", good + ", []", f" {good}\n"]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string").withColumn("app_id", F.lit("a.fine.b"))
    assert [(r.page_id, r.review_id) for r in V.review_rows(pages).collect()] == [(0, "r1"), (11, "r1")]
    assert sorted(r.page_id for r in V.unparsable_pages(pages).collect()) == [*range(2, 11)]


def test_large_ids_survive_ordered_operators(spark):
    rows = [(1, i, (1 << 60) + i if i % 2 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    assert {r.t: r.next_v for r in next_in_order(df, ["k"], ["t"], ["v"]).collect()} == {t: rows[t + 1][2] if t < 19 else None for _, t, _ in rows}
    assert {r.t: r.w for r in last_value_in_order(df, ["k"], ["t"], "v", "w").collect()} == {t: (1 << 60) + t - (1 - t % 2) if t else None for _, t, _ in rows}


def test_crosstab_has_no_limit_on_values(spark):
    df = spark.range(12_000).select(F.lit("a").alias("r"), F.col("id").alias("c"))
    assert crosstab(df, "r", "c").agg(F.count("*"), F.sum("count")).first()[:] == (12_000, 12_000)


def test_view_shows_later_rows(spark, tmp_path):
    row = spark.createDataFrame([(1, "n", "x", "Andor")], "customer_id long, customer_name string, city string, country string")
    row.write.parquet(f"{tmp_path}/shop_customers.parquet")
    assert S.shop_filtered_view(spark, str(tmp_path)).count() == 1
    row.write.mode("append").parquet(f"{tmp_path}/shop_customers.parquet")
    assert spark.table("tessera_customers_of_country").count() == 2
