"""Profiling reports over the raw trip table (all rows, valid or not)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile as P
from tessera.sources.tables import read_table

HEAD_TAIL_ORDER = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "vendor_id", "pu_location_id",
                   "do_location_id", "fare_amount", "trip_distance"]
LOW_CARDINALITY = ["vendor_id", "ratecode_id", "store_and_fwd_flag", "payment_type", "source_file"]


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile(_trips(spark, tables_dir)).withColumn("ordinal", F.col("ordinal").cast("int"))


def trip_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe(_trips(spark, tables_dir))


def trip_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.histograms(_trips(spark, tables_dir))


def trip_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.correlation_matrix(_trips(spark, tables_dir))


def trip_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_counts(_trips(spark, tables_dir), "passenger_count", "trips").select(
        "passenger_count", "trips", "position")


def trip_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.crosstab(_trips(spark, tables_dir), "vendor_id", "payment_type", count_col="trips")


def trip_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_values(_trips(spark, tables_dir), LOW_CARDINALITY)


def trip_head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.head_tail(_trips(spark, tables_dir), HEAD_TAIL_ORDER, 10)


def trip_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.pair_counts(_trips(spark, tables_dir), "pu_location_id", "do_location_id", "trips")


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect). Column lists are spelled out from the trip schema.
# ---------------------------------------------------------------------------------------------

NUMERIC_TRIP_COLUMNS = ["vendor_id", "passenger_count", "trip_distance", "ratecode_id", "pu_location_id",
                        "do_location_id", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                        "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
                        "airport_fee"]

TRIP_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS p50, quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max "
    f"FROM taxi_trips" for c in NUMERIC_TRIP_COLUMNS)

TRIP_HISTOGRAMS_SQL = "WITH b AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM taxi_trips"
    for c in NUMERIC_TRIP_COLUMNS) + """
), bb AS (
  SELECT column_name, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
         CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b WHERE lo IS NOT NULL
), w AS (SELECT *, (hi - lo) / 10 AS w FROM bb),
v AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM taxi_trips WHERE {c} IS NOT NULL"
    for c in NUMERIC_TRIP_COLUMNS) + """
), c AS (
  SELECT v.column_name, least(floor((v.value - w.lo) / w.w), 9)::INTEGER AS bin, count(*) AS n
  FROM v JOIN w ON v.column_name = w.column_name GROUP BY 1, 2
)
SELECT w.column_name, g.bin::INTEGER AS bin, w.lo + g.bin * w.w AS lower, w.lo + (g.bin + 1) * w.w AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM w, range(10) g(bin) LEFT JOIN c ON c.column_name = w.column_name AND c.bin = g.bin
"""

TRIP_VALUE_COUNTS_SQL = """
SELECT passenger_count, count(*)::BIGINT AS trips,
       (row_number() OVER (ORDER BY count(*) DESC, passenger_count))::INTEGER AS position
FROM taxi_trips WHERE passenger_count IS NOT NULL GROUP BY passenger_count
"""

TRIP_CROSSTAB_SQL = """
WITH v AS (SELECT DISTINCT vendor_id FROM taxi_trips WHERE vendor_id IS NOT NULL),
p AS (SELECT DISTINCT payment_type FROM taxi_trips WHERE payment_type IS NOT NULL),
c AS (SELECT vendor_id, payment_type, count(*) AS n FROM taxi_trips
      WHERE vendor_id IS NOT NULL AND payment_type IS NOT NULL GROUP BY 1, 2)
SELECT v.vendor_id, p.payment_type, coalesce(c.n, 0)::BIGINT AS trips
FROM v CROSS JOIN p LEFT JOIN c ON c.vendor_id = v.vendor_id AND c.payment_type = p.payment_type
"""

TRIP_DISTINCT_VALUES_SQL = "\nUNION\n".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value FROM taxi_trips" for c in LOW_CARDINALITY)

TRIP_PAIR_COUNTS_SQL = """
SELECT pu_location_id, do_location_id, count(*)::BIGINT AS trips FROM taxi_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2
"""

_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in HEAD_TAIL_ORDER)
_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in HEAD_TAIL_ORDER)
_COLS = ", ".join(HEAD_TAIL_ORDER)
TRIP_HEAD_TAIL_SQL = f"""
SELECT * FROM (SELECT 'head' AS "end", (row_number() OVER (ORDER BY {_ORDER_ASC}))::INTEGER AS position, {_COLS}
               FROM taxi_trips) WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'tail' AS "end", (row_number() OVER (ORDER BY {_ORDER_DESC}))::INTEGER AS position, {_COLS}
               FROM taxi_trips) WHERE position <= 10
"""
