import datetime as dt
import random

import pytest

from oracle import assert_same_rows
from tessera.plans import fleet

SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
DAY = dt.datetime(2024, 3, 10)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_fleet_load_matches_sql(spark, request, data, zone):
    d = request.getfixturevalue(data)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(fleet.taxi_fleet_load(spark, d), d, fleet.FLEET_LOAD_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_trip_that_ends_as_another_begins_does_not_overlap_it(spark):
    at = [DAY + dt.timedelta(minutes=m) for m in (590, 610, 640)]
    got = fleet.fleet_load(spark.createDataFrame([(at[0], at[1]), (at[1], at[2]), (at[2], at[2]), (at[2], None)], SCHEMA)).collect()
    assert [(r.hour_start.hour, r.peak_trips, round(r.avg_trips, 9)) for r in sorted(got)] == [(9, 1, round(1 / 6, 9)), (10, 1, round(2 / 3, 9))]


def test_long_trips_count_in_every_hour(spark):
    rng = random.Random(3)
    minutes = [(a, a + rng.choice([1, 10, 60, 600, 5000])) for a in (rng.randrange(0, 3000, 5) for _ in range(200))]
    trips = [tuple(DAY + dt.timedelta(minutes=m) for m in trip) for trip in minutes]
    got = {int((r.hour_start - DAY).total_seconds()) // 3600: r for r in fleet.fleet_load(spark.createDataFrame(trips, SCHEMA)).collect()}
    level = [sum(a <= m < b for a, b in minutes) for m in range(8040)]
    for hour in range(134):
        own = level[60 * hour:60 * hour + 60]
        assert (got[hour].peak_trips, round(got[hour].avg_trips, 6)) == (max(own), round(sum(own) / 60, 6)) if any(own) else hour not in got
    # Time after the last hour is left out.
    late = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 30), dt.datetime(2025, 1, 2))], SCHEMA)
    assert [(r.peak_trips, r.avg_trips) for r in fleet.fleet_load(late).collect()] == [(1, 0.5)]
    assert fleet.fleet_load(late.limit(0)).count() == 0
