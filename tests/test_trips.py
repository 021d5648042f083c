import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.plans import trips as T


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_trip_queries_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same_rows(T.taxi_trip_totals(spark, d), d, T.TRIP_TOTALS_SQL)
    assert_same_rows(T.taxi_year_report(spark, d), d, T.DAILY_METRICS_SQL)
    assert_same_rows(T.taxi_zone_daily(spark, d), d, T.ZONE_DAILY_SQL)
    assert_same_rows(T.taxi_monthly_partial_totals(spark, d), d, T.MONTHLY_PARTIAL_TOTALS_SQL)
    assert_same_rows(T.taxi_trip_quarantine(spark, d), d, T.QUARANTINE_SQL)
    assert_same_rows(T.taxi_daily_parquet_write(spark, d), d, T.DAILY_PARTITION_COUNTS_SQL)
    assert_same_rows(T.taxi_hourly_profile(spark, d), d, T.HOURLY_PROFILE_SQL)


def _trips(spark, rows):
    cols = "tpep_pickup_datetime timestamp_ntz, fare_amount double, trip_distance double, source_file string"
    return spark.createDataFrame(rows, cols)


def test_totals_edge_cases(spark):
    t24 = dt.datetime(2024, 3, 1, 12)
    rows = [(t24, 10.0, 2.0, "a"), (t24, 20.0, 4.0, "a"), (t24, 0.0, 9.0, "a"), (t24, -5.0, 1.0, "b"),
            (t24, None, 3.0, "b"), (dt.datetime(2023, 5, 1), 7.0, 7.0, "b"), (None, 3.0, 1.0, "b")]
    got = T.trip_totals(T.valid_trips(_trips(spark, rows))).collect()[0]
    assert (got.total_trips, got.total_fare, got.avg_trip_distance) == (2, 30.0, 3.0)
    empty = T.trip_totals(T.valid_trips(_trips(spark, []))).collect()[0]
    assert (empty.total_trips, empty.total_fare, empty.avg_trip_distance) == (0, 0.0, 0.0)
    parts = {r.source_file: r for r in T.monthly_partial_totals(_trips(spark, rows)).collect()}
    assert parts["b"].trips == 0 and parts["b"].fare_sum == 0.0 and parts[None].trips == 2


def test_year_boundaries_are_half_open(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0), 1.0, 1.0, "a"), (dt.datetime(2025, 1, 1), 1.0, 1.0, "a"),
            (dt.datetime(2024, 12, 31, 23, 59, 59), 1.0, None, "a")]
    got = T.trip_totals(T.valid_trips(_trips(spark, rows))).collect()[0]
    assert got.total_trips == 2 and got.avg_trip_distance == 0.5


def test_fare_quantiles_within_rank_error(spark, sf001):
    valid = T.valid_trips(T.trips_table(spark, sf001))
    fares = sorted(r[0] for r in valid.select("fare_amount").collect())
    n = len(fares)
    for r in T.taxi_fare_quantiles_approx(spark, sf001).collect():
        positions = [i + 1 for i, f in enumerate(fares) if f == r.fare]
        assert any(abs(i - r.q * n) <= 0.001 * n + 1 for i in positions), (r, n)


def test_valid_filter_reaches_parquet_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    plan = T.valid_trips(T.trips_table(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(fare_amount,0.0)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_hourly_amounts_are_filtered_in_the_scan(spark, sf001):
    plan = T.taxi_hourly_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert all(f"GreaterThanOrEqual({c},0" in plan for c in T.AMOUNTS)


def test_reloading_a_file_replaces_its_share_only(spark, tmp_path):
    march, april, june = (dt.datetime(2024, m, 1, 12) for m in (3, 4, 6))
    landed = _trips(spark, [(march, 10.0, 1.0, "a"), (march, 10.0, 1.0, "a"), (june, 7.0, 1.0, "a"), (march, 5.0, 1.0, "b"), (april, 3.0, 1.0, "b")])
    place = str(tmp_path / "metrics")

    def stored():
        return {r.pickup_date.month: (r.trips, r.daily_fare) for r in T.stored_daily_metrics(spark, place).collect()}

    T.store_daily_metrics(landed, place)
    assert stored() == {3: (3, 25.0), 4: (1, 3.0), 6: (1, 7.0)}
    reader = T.stored_daily_metrics(spark, place)
    corrected = _trips(spark, [(march, 10.0, 1.0, "a"), (april, 1.0, 1.0, "a"), (april, -1.0, 1.0, "a")])
    for _ in range(2):
        T.reload_file(corrected, "a", place)
        assert stored() == {3: (2, 15.0), 4: (2, 4.0)}
    assert reader.count() == 3
    T.reload_file(corrected.limit(0), "b", place)
    assert stored() == {3: (1, 10.0), 4: (1, 1.0)}


def test_year_report_replaces_an_earlier_one(spark, sf001, tmp_path):
    for _ in range(2):
        days = T.taxi_year_report(spark, sf001, str(tmp_path)).count()
        assert spark.read.csv(f"{tmp_path}/daily").count() == days and spark.read.json(f"{tmp_path}/totals").count() == 1
