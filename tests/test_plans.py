"""Plan shape: native expressions only, no pairwise joins, top-n limited before the shuffle."""

import pytest

from tessera.plans import (history, indicators, posts, reviews, runlog, shop, trips, tripstats,
                           wordcount)

PLANNED = [
    indicators.region_top5_average, indicators.region_top5_members, indicators.gdp_over_threshold,
    indicators.indicator_api_values, history.gdp_history_wide, history.gdp_history_lookup_period,
    history.gdp_history_available_periods, runlog.etl_freshness,
    trips.taxi_trip_totals, trips.taxi_zone_daily, trips.taxi_monthly_partial_totals,
    tripstats.trip_histograms, tripstats.trip_crosstab, tripstats.trip_head_tail,
    posts.post_top_terms, posts.post_term_gaps, posts.post_exclusive_top_terms, posts.post_distinct_users_approx,
    reviews.review_top_terms, reviews.review_version_scores, wordcount.top_words, wordcount.sum_keyed_counts,
    shop.order_lines_enriched, shop.customers_without_orders, shop.products_matching_all_lines,
    shop.customer_order_counts_left, shop.shop_constraint_violations, shop.contact_cities_union,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_python_and_no_pairwise_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


@pytest.mark.parametrize("job", [posts.post_top_terms, reviews.review_top_terms],
                         ids=lambda j: j.__name__)
def test_top_n_is_limited_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_regional_top_five_shuffles_only_the_latest_pages(spark, sf001):
    plan = _plan(indicators.region_top5_average(spark, sf001))
    assert "WindowGroupLimit" in plan
    # One shuffle per kind of page, each after a partial aggregate that keeps one page per pipeline.
    assert plan.count("Exchange hashpartitioning") == plan.count("partial_max_by") == plan.count("FileScan") == 2


def test_top_words_is_a_top_k_not_a_sort(spark, sf001):
    plan = _plan(wordcount.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan
