import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera.plans import trips as T
from tessera.plans import wordcount as W

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# Alphabet of characters that the cleaning rules treat specially, plus letters and spaces.
TRICKY = list("aAbTxDoOpP8:;=-~^_<3()[]{}.,!?'\"@#*/&") + [" ", "\t", "\xa0", "\u200b", "\ufeff", "\u2014",
                                                         "\u2026", "\xe9", "\ud55c", "\x1c"]
TEXT = st.lists(st.one_of(st.sampled_from(TRICKY), st.sampled_from(["http", "www", "&amp", "&nbsp;", ":-)", "the", "The"])),
                max_size=30).map("".join)


#: What each token of a post becomes. Emoticons move to the end.
CLEANED = {"Fish": "Fish", "the": "", "The": "", "@bob_1": "", "http://x.io/a?b": "", "www.shop.example/a": "", "don't": "don t",
           "(nice)": "nice", "this&amp;": "this", "\u200bjoy\ufeff": "joy", "\ud55c\uae00!": "\ud55c\uae00"}


TRIP = st.tuples(st.datetimes(min_value=dt.datetime(2023, 12, 30), max_value=dt.datetime(2025, 1, 2)),
                 st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda v: round(v, 2))),
                 st.one_of(st.none(), st.floats(min_value=0, max_value=80, allow_nan=False).map(lambda v: round(v, 2))),
                 st.integers(min_value=1, max_value=4))


@SETTINGS
@given(rows=st.lists(TRIP, max_size=40), parts=st.integers(min_value=1, max_value=6))
def test_trip_totals_are_exact_and_partition_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, fare_amount double, trip_distance double, "
                                     "pu_location_id int")
    valid = T.valid_trips(df)
    one_pass = T.trip_totals(valid).collect()[0]
    rolled = T.totals_from_daily(T.daily_rollup(valid.repartition(parts))).collect()[0]
    assert tuple(one_pass) == tuple(rolled)
    zones = T.zone_daily(valid.repartition(parts)).groupBy("pickup_date").agg(F.sum("trips").alias("t")).collect()
    daily = {r.pickup_date: r.trips for r in T.daily_report(T.daily_rollup(valid)).collect()}
    assert {r.pickup_date: r.t for r in zones} == daily


# Every character Python treats as white space, plus near-misses that are not (zero-width, BOM).
SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["\u200b", "\ufeff", "\u180e"]
WORDY = st.lists(st.one_of(st.sampled_from(SPACES), st.sampled_from(list("ab,.Z\xe9\ud55c"))), max_size=25).map("".join)


@SETTINGS
@given(lines=st.lists(WORDY, max_size=10))
def test_tokens_match_python_split(spark, lines):
    from collections import Counter
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.word: r.n for r in W.word_counts(df).collect()}
    assert got == dict(Counter(t for x in lines for t in x.split()))
