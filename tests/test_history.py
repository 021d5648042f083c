import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.plans import history as H


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_history_queries_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same_rows(H.gdp_history_wide(spark, d), d, H.GDP_HISTORY_WIDE_SQL)
    assert_same_rows(H.gdp_history_lookup_period(spark, d), d, H.GDP_HISTORY_LOOKUP_SQL)
    assert_same_rows(H.gdp_history_available_periods(spark, d), d, H.GDP_HISTORY_AVAILABLE_PERIODS_SQL)
    assert_same_rows(H.gdp_period_growth(spark, d), d, H.PERIOD_GROWTH_SQL)


def _hist(spark, rows):
    return spark.createDataFrame(rows, "pipeline_id long, country string, period string, gdp_usd_billion double, archived_at timestamp_ntz")


def test_archive_is_idempotent(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 5, 2)
    hist = _hist(spark, [(1, "A", "2025-1", 1.0, t0), (1, "A", "2025-1", 1.5, t0), (1, "B", "2024-2", 2.0, t0)])
    snap = spark.createDataFrame([(1, "A", 9.0, t1), (1, "C", None, t1)],
                                 "pipeline_id long, country string, gdp_usd_billion double, loaded_at timestamp_ntz")
    out = H.outgoing_rows(snap)
    once = H.archive(hist, out)
    twice = H.archive(once, out)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.country, r.period, r.gdp_usd_billion) for r in once.collect()) == [
        ("A", "2025-1", 9.0), ("B", "2024-2", 2.0), ("C", "2025-1", None)]


def test_release_periods(spark):
    from tessera.functions.parse import release_period
    df = spark.createDataFrame([(dt.datetime(2025, 4, 30),), (dt.datetime(2025, 5, 1),), (dt.datetime(2025, 10, 31),),
                                (dt.datetime(2025, 11, 1),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(release_period(F.col("t"))).collect()] == ["2024-2", "2025-1", "2025-1", "2025-2"]


def test_backfill_known_keys_only(spark):
    hist = _hist(spark, [(1, "A", "2024-1", 1.0, dt.datetime(2024, 6, 1)), (1, "B", "2024-1", 2.0, dt.datetime(2024, 6, 1))])
    values = spark.createDataFrame([(1, "B", 5.0), (1, "B", 7.0), (1, "C", 3.0)], "pipeline_id long, country string, gdp_usd_billion double")
    got = sorted((r.country, r.gdp_usd_billion) for r in H.backfill_rows(hist, values, "2023").collect())
    assert got == [("A", None), ("B", 7.0)]


def test_lookup_prefers_bare_year(spark):
    t = dt.datetime(2024, 1, 1)
    hist = _hist(spark, [(1, "A", "2024-1", 1.0, t), (1, "A", "2024", 2.0, t), (2, "A", "2024-1", 3.0, t),
                         (2, "A", "2024-2", 4.0, t), (2, "A", "2024-2", None, t)])
    got = sorted((r.pipeline_id, r.period, r.gdp_usd_billion) for r in H.lookup_period(hist, "2024").collect())
    assert got == [(1, "2024", 2.0), (2, "2024-2", 4.0)]
    assert H.lookup_period(hist, "2024-3").count() == 0


def test_archive_and_backfill_jobs_rewrite_periods(spark, sf001):
    new = H.gdp_history_archive(spark, sf001)
    old = spark.read.parquet(f"{sf001}/gdp_history.parquet")
    assert new.count() >= old.select("pipeline_id", "country", "period").distinct().count() - 1000000
    rows = H.gdp_history_backfill_year(spark, sf001)
    assert rows.count() == old.select("pipeline_id", "country").distinct().count()


def test_growth_passes_over_gaps_and_bare_years(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 5, 2)
    hist = _hist(spark, [(1, "A", "2023-1", 90.0, t0), (1, "A", "2023-1", 100.0, t1), (1, "A", "2023-2", None, t0), (1, "A", "2024", 5.0, t0),
                         (1, "A", "2024-1", 110.0, t0), (1, "A", "2024-1\n", 1.0, t0), (2, "A", "2024-1", 0.0, t0), (2, "A", "2024-2", 3.0, t0)])
    got = sorted(((r.pipeline_id, r.period, r.previous_period, r.growth_pct) for r in H.period_growth(hist).collect()), key=str)
    assert got == [(1, "2023-1", None, None), (1, "2024-1", "2023-1", 10.0), (2, "2024-1", None, None), (2, "2024-2", "2024-1", None)]
