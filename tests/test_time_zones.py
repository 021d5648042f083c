"""Zone-less timestamps give the same answers whatever the session time zone."""

import pytest

from oracle import assert_same_rows
from tessera.plans import reviews, runlog, shop, trips

CASES = [
    (trips.taxi_trip_totals, trips.TRIP_TOTALS_SQL),
    (trips.taxi_year_report, trips.DAILY_METRICS_SQL),
    (trips.taxi_trip_quarantine, trips.QUARANTINE_SQL),
    (runlog.etl_log_parse, runlog.PARSED_LOG_SQL),
    (runlog.etl_freshness, runlog.FRESHNESS_SQL),
    (runlog.etl_task_durations, runlog.TASK_DURATIONS_SQL),
    (shop.shop_order_copy, shop.SHOP_ORDER_COPY_SQL),
    (shop.shop_order_delete, shop.SHOP_ORDER_DELETE_SQL),
    (shop.shop_parameterized_report, shop.SHOP_PARAMETERIZED_REPORT_SQL),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Seoul"])
def test_time_bounded_queries_ignore_session_zone(spark, odd, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for job, sql in CASES:
            assert_same_rows(job(spark, odd), odd, sql)
        times = {(r.page_id, r.position): r.at for r in reviews.review_records(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert times == {(r.page_id, r.position): r.at for r in reviews.review_records(spark, odd).collect()}
