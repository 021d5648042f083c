import math

import numpy as np
import pytest

from oracle import assert_same_rows
from tessera.plans import tripstats as TS


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_trip_profiles_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same_rows(TS.trip_describe(spark, d), d, TS.TRIP_DESCRIBE_SQL, rel=1e-7)
    assert_same_rows(TS.trip_histograms(spark, d), d, TS.TRIP_HISTOGRAMS_SQL)
    assert_same_rows(TS.trip_value_counts(spark, d), d, TS.TRIP_VALUE_COUNTS_SQL)
    assert_same_rows(TS.trip_crosstab(spark, d), d, TS.TRIP_CROSSTAB_SQL)
    assert_same_rows(TS.trip_distinct_values(spark, d), d, TS.TRIP_DISTINCT_VALUES_SQL)
    assert_same_rows(TS.trip_pair_counts(spark, d), d, TS.TRIP_PAIR_COUNTS_SQL)
    assert_same_rows(TS.trip_head_tail(spark, d), d, TS.TRIP_HEAD_TAIL_SQL)


def test_profile_counts(spark, sf001):
    df = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    rows = TS.trip_profile(spark, sf001).orderBy("ordinal").collect()
    n = df.count()
    assert [r.column_name for r in rows] == df.columns
    assert rows[0].data_type == "int" and rows[1].data_type == "timestamp_ntz"
    for r in rows:
        assert r.rows == n and r.non_null == df.filter(f"`{r.column_name}` IS NOT NULL").count()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_correlations_match_numpy(spark, request, data):
    odd = request.getfixturevalue(data)
    pdf = spark.read.parquet(f"{odd}/taxi_trips.parquet").select(*TS.NUMERIC_TRIP_COLUMNS).toPandas().astype(float)
    got = {(r.x, r.y): r.r for r in TS.trip_correlations(spark, odd).collect()}
    assert len(got) == len(TS.NUMERIC_TRIP_COLUMNS) ** 2
    for (x, y), r in got.items():
        both = pdf[[x, y]].dropna()
        a, b = both[x].to_numpy(), both[y].to_numpy()
        if len(a) < 2 or np.std(a) == 0 or np.std(b) == 0:
            assert r is None, (x, y, r)
        elif x == y:
            assert r == 1.0
        else:
            assert math.isclose(r, float(np.corrcoef(a, b)[0, 1]), rel_tol=1e-9, abs_tol=1e-12), (x, y)
        assert got[(y, x)] == r


def test_exact_quantiles_match_numpy_over_many_partitions(spark):
    from tessera.operators.profile import exact_quantiles
    rng = np.random.default_rng(7)
    n = 3000
    # Made-up columns: heavy repeats, a long-tailed column, nulls, a constant and an empty column.
    a = rng.integers(0, 5, n).astype(float)
    b = rng.lognormal(0, 2, n)
    rows = [(float(a[i]), None if i % 7 == 0 else float(b[i]), 4.5, None) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = {(r.column_name, r.q): r.value for r in exact_quantiles(df, ["a", "b", "c", "d"], qs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for name, values in [("a", a), ("b", np.array([v for i, v in enumerate(b) if i % 7])), ("c", np.full(n, 4.5))]:
        for q in qs:
            assert math.isclose(got[(name, q)], float(np.quantile(values, q)), rel_tol=1e-12), (name, q)
    assert not any(k[0] == "d" for k in got)
    assert len(got) == 3 * len(qs)
