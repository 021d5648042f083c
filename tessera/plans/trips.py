"""Taxi trip metrics: valid-trip totals, per-day and per-zone rollups, monthly partial totals,
quarantine of rejected rows, partitioned Parquet output and approximate fare quantiles.

A valid trip has a fare that is not null and above 0 and a pickup time in calendar year 2024,
tested as a half-open timestamp range so the predicate reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import ntz_literal
from tessera.session import materialize, new_work_dir
from tessera.sources.sinks import write_single_csv, write_summary_json
from tessera.sources.tables import read_table
from tessera.sources.versions import read_latest, write_version

PICKUP = "tpep_pickup_datetime"
YEAR_START = dt.datetime(2024, 1, 1)
YEAR_END = dt.datetime(2025, 1, 1)

TRIP_SCHEMA = (
    "vendor_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, ratecode_id bigint, store_and_fwd_flag string, "
    "pu_location_id int, do_location_id int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, source_file string")


def in_year(ts: Column, start: dt.datetime = YEAR_START, end: dt.datetime = YEAR_END) -> Column:
    """Half-open range test; a null time is not in the range."""
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def is_valid_trip(fare: str = "fare_amount", pickup: str = PICKUP) -> Column:
    return (F.col(fare) > 0) & in_year(F.col(pickup))


def valid_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(is_valid_trip())


EXACT = "decimal(38,10)"


def exact_sum(col: Column) -> Column:
    """Sum of doubles accumulated as decimals: exact and independent of row order and
    partitioning, so daily, zonal, monthly and streamed sums add up to the same totals."""
    return F.sum(col.cast(EXACT))


def as_double(col: Column) -> Column:
    return col.cast("double")


def trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


# ---------------------------------------------------------------------------------------------
# Rollups
# ---------------------------------------------------------------------------------------------

def trip_totals(valid: DataFrame) -> DataFrame:
    """One row: trip count, fare sum (0 when empty) and mean distance (nulls add 0; 0 when empty)."""
    return valid.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.coalesce(as_double(exact_sum(F.col("fare_amount"))), F.lit(0.0)).alias("total_fare"),
        F.coalesce(F.try_divide(as_double(exact_sum(F.coalesce("trip_distance", F.lit(0.0)))), F.count(F.lit(1))),
                   F.lit(0.0)).alias("avg_trip_distance"))


def daily_rollup(valid: DataFrame) -> DataFrame:
    """Per pickup date: trips and exact (decimal) fare and distance sums, so totals can be rolled
    up from the days without a second scan and without rounding drift."""
    return (valid.groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum(F.col("fare_amount")).alias("fare_exact"),
                 exact_sum(F.coalesce("trip_distance", F.lit(0.0))).alias("distance_exact")))


def daily_report(daily: DataFrame) -> DataFrame:
    return daily.select("pickup_date", "trips", as_double(F.col("fare_exact")).alias("daily_fare"))


def totals_from_daily(daily: DataFrame) -> DataFrame:
    """Year totals rolled up from the daily rows: equal to ``trip_totals`` without a second scan."""
    trips = F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint")
    return daily.agg(
        trips.alias("total_trips"),
        F.coalesce(as_double(F.sum("fare_exact")), F.lit(0.0)).alias("total_fare"),
        F.coalesce(F.try_divide(as_double(F.sum("distance_exact")), trips), F.lit(0.0)).alias("avg_trip_distance"))


def zone_daily(valid: DataFrame) -> DataFrame:
    """Trips, fare and distance per pickup zone and date. Partial aggregation before the shuffle
    keeps a zone holding a large share of trips from overloading one task."""
    return (valid.groupBy("pu_location_id", F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 as_double(exact_sum(F.col("fare_amount"))).alias("fare_sum"),
                 as_double(exact_sum(F.coalesce("trip_distance", F.lit(0.0)))).alias("distance_sum")))


def monthly_partial_totals(trips: DataFrame) -> DataFrame:
    """Each monthly file aggregated alone, then the partial counts and sums combined.

    The per-file aggregate is referenced twice in one plan; Spark reuses its shuffle, so the trip
    table is scanned once. Files without a valid trip keep a row of zeros.
    """
    valid = is_valid_trip()
    zero = F.lit(0).cast(EXACT)
    per_file = (trips.groupBy("source_file")
                .agg(F.count_if(valid).alias("trips"),
                     F.coalesce(exact_sum(F.when(valid, F.col("fare_amount"))), zero).alias("fare_sum"),
                     F.coalesce(exact_sum(F.when(valid, F.coalesce("trip_distance", F.lit(0.0)))), zero).alias("distance_sum")))
    combined = per_file.agg(F.lit(None).cast("string").alias("source_file"),
                            F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"),
                            F.coalesce(F.sum("fare_sum"), zero).cast(EXACT).alias("fare_sum"),
                            F.coalesce(F.sum("distance_sum"), zero).cast(EXACT).alias("distance_sum"))
    return (per_file.unionByName(combined)
            .select("source_file", "trips", as_double(F.col("fare_sum")).alias("fare_sum"),
                    as_double(F.col("distance_sum")).alias("distance_sum"),
                    F.coalesce(F.try_divide(as_double(F.col("distance_sum")), F.col("trips")), F.lit(0.0)).alias("avg_trip_distance")))


def file_shares(trips: DataFrame) -> DataFrame:
    """What each monthly file adds to each pickup date. Files may hold late trips of other months."""
    return (valid_trips(trips).groupBy("source_file", F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum(F.col("fare_amount")).alias("fare_exact")))


def store_daily_metrics(trips: DataFrame, destination: str) -> None:
    """Store the daily metrics of all trips at ``destination``, kept apart by file."""
    write_version(file_shares(trips), destination)


def reload_file(trips: DataFrame, file: str, destination: str) -> None:
    """Replace the share of one monthly file in the stored daily metrics by that of ``trips``, the rows
    of its new delivery. Other files' shares stay, so doing it again changes nothing, and readers find
    the earlier metrics until the new ones are complete."""
    others = read_latest(trips.sparkSession, destination).filter(F.col("source_file") != file)
    write_version(others.unionByName(file_shares(trips.withColumn("source_file", F.lit(file)))), destination)


def stored_daily_metrics(spark: SparkSession, destination: str) -> DataFrame:
    """Trips and fare per pickup date over all files stored at ``destination``."""
    return (read_latest(spark, destination).groupBy("pickup_date")
            .agg(F.sum("trips").alias("trips"), as_double(F.sum("fare_exact")).alias("daily_fare")))


AMOUNTS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and distance, and tips as a share of fares per weekday (1 is Monday) and hour of
    pickup, over trips that lie in the year and whose amounts are all present and at least 0."""
    kept = trips.filter(in_year(F.col(PICKUP)) & in_year(F.col("tpep_dropoff_datetime")))
    for amount in AMOUNTS:
        kept = kept.filter(F.col(amount) >= 0)
    fare, tips, distance = (exact_sum(F.col(c)) for c in ("fare_amount", "tip_amount", "trip_distance"))
    return (kept.groupBy((F.weekday(PICKUP) + 1).alias("weekday"), F.hour(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), (as_double(fare) / F.count(F.lit(1))).alias("avg_fare"),
                 (as_double(distance) / F.count(F.lit(1))).alias("avg_distance"), F.try_divide(as_double(tips), as_double(fare)).alias("tip_share")))


def reject_reason() -> Column:
    """The first failing validity check of a trip, in a fixed order; null for a valid trip."""
    return (F.when(F.col("fare_amount").isNull(), F.lit("fare_missing"))
            .when(F.col("fare_amount") <= 0, F.lit("fare_not_positive"))
            .when(F.col(PICKUP).isNull(), F.lit("pickup_missing"))
            .when(~in_year(F.col(PICKUP)), F.lit("pickup_outside_2024")))


def classify_trips(trips: DataFrame) -> DataFrame:
    """Every row with the first failing check as ``reason`` (null for valid rows)."""
    return trips.withColumn("reason", reject_reason())


# ---------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------

def taxi_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_totals(valid_trips(trips_table(spark, tables_dir)))


def taxi_year_report(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """The trip-metrics job: all monthly files as one dataset, valid 2024 trips, year totals
    written as one JSON object (``totals``) and per-day metrics as one date-sorted CSV file without
    header (``daily``) under ``destination``, replacing an earlier report there; by default in a new folder.

    One scan feeds both outputs: the daily rollup (at most a few hundred rows) is written first,
    the totals are rolled up from it.
    """
    root = destination or new_work_dir(spark, "taxi_year_report")
    daily = materialize(spark, daily_rollup(valid_trips(spark.read.schema(TRIP_SCHEMA).parquet(
        f"{tables_dir.rstrip('/')}/taxi_trips.parquet"))), "daily_rollup")
    write_summary_json(totals_from_daily(daily), f"{root}/totals")
    report = daily_report(daily)
    write_single_csv(report, f"{root}/daily", [F.col("pickup_date")])
    return report.orderBy("pickup_date")


def taxi_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand, fares and tips by weekday and hour."""
    return hourly_profile(trips_table(spark, tables_dir))


def taxi_zone_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_daily(valid_trips(trips_table(spark, tables_dir)))


def taxi_monthly_partial_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_partial_totals(trips_table(spark, tables_dir))


def taxi_trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split trips into valid and rejected in one pass: the classified rows are written once,
    partitioned by reason (valid rows under the null partition), so the clean table and the
    quarantine table are partition-pruned reads of the same output. Returns the rejected rows."""
    root = new_work_dir(spark, "taxi_trip_quarantine")
    classified = classify_trips(trips_table(spark, tables_dir))
    classified.write.partitionBy("reason").parquet(f"{root}/classified")
    stored = spark.read.parquet(f"{root}/classified")
    return stored.filter(F.col("reason").isNotNull()).select(*classified.columns)


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def taxi_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine job's report: rejected trip rows per reason."""
    return quarantine_counts(classify_trips(trips_table(spark, tables_dir)).filter(F.col("reason").isNotNull()))


def taxi_daily_parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips written as Parquet partitioned by pickup date, replacing earlier output.

    Rows are range-partitioned on (date, pickup time) first: each task writes a contiguous run of
    dates, a busy day is split over several tasks, and no task writes to every partition.
    Returns the row count of each partition as read back.
    """
    out = new_work_dir(spark, "taxi_daily_parquet")
    valid = valid_trips(trips_table(spark, tables_dir)).withColumn("pickup_date", F.to_date(PICKUP))
    (valid.repartitionByRange("pickup_date", PICKUP)
     .write.mode("overwrite").partitionBy("pickup_date").parquet(out))
    return (spark.read.parquet(out).groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips")))


FARE_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def fare_quantiles(valid: DataFrame, qs: list[float] = FARE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most 1/accuracy of the row count (Greenwald-Khanna
    sketches merged across tasks). No rows when there is no input."""
    approx = valid.agg(F.percentile_approx("fare_amount", qs, accuracy).alias("v"))
    return (approx.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("fare"))))
            .filter(F.col("fare").isNotNull()))


def taxi_fare_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_quantiles(valid_trips(trips_table(spark, tables_dir)))


TRIP_TOTALS_SQL = """
SELECT count(*)::BIGINT AS total_trips,
       coalesce(sum(fare_amount::DECIMAL(38,10)), 0)::DOUBLE AS total_fare,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE sum(coalesce(trip_distance, 0)::DECIMAL(38,10))::DOUBLE / count(*) END AS avg_trip_distance
FROM taxi_trips
WHERE fare_amount > 0
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
"""

DAILY_METRICS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       count(*)::BIGINT AS trips,
       sum(fare_amount::DECIMAL(38,10))::DOUBLE AS daily_fare
FROM taxi_trips
WHERE fare_amount > 0
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
"""

ZONE_DAILY_SQL = """
SELECT pu_location_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       count(*)::BIGINT AS trips,
       sum(fare_amount::DECIMAL(38,10))::DOUBLE AS fare_sum,
       sum(coalesce(trip_distance, 0)::DECIMAL(38,10))::DOUBLE AS distance_sum
FROM taxi_trips
WHERE fare_amount > 0
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2
"""

MONTHLY_PARTIAL_TOTALS_SQL = """
WITH f AS (
  SELECT source_file,
         count(*) FILTER (WHERE v)::BIGINT AS trips,
         coalesce(sum(fare_amount::DECIMAL(38,10)) FILTER (WHERE v), 0) AS fare_sum,
         coalesce(sum(coalesce(trip_distance, 0)::DECIMAL(38,10)) FILTER (WHERE v), 0) AS distance_sum
  FROM (SELECT *, coalesce(fare_amount > 0
                  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
                  AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00', false) AS v
        FROM taxi_trips) t
  GROUP BY source_file
), u AS (
  SELECT * FROM f
  UNION ALL
  SELECT NULL, coalesce(sum(trips), 0)::BIGINT, coalesce(sum(fare_sum), 0),
         coalesce(sum(distance_sum), 0) FROM f
)
SELECT source_file, trips, fare_sum::DOUBLE AS fare_sum, distance_sum::DOUBLE AS distance_sum,
       CASE WHEN trips = 0 THEN 0.0 ELSE distance_sum::DOUBLE / trips END AS avg_trip_distance
FROM u
"""

QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN fare_amount IS NULL THEN 'fare_missing'
                 WHEN fare_amount <= 0 THEN 'fare_not_positive'
                 WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing'
                 WHEN tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
                   OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' THEN 'pickup_outside_2024'
            END AS reason
  FROM taxi_trips) t
WHERE reason IS NOT NULL
"""

HOURLY_PROFILE_SQL = """
SELECT isodow(tpep_pickup_datetime)::INTEGER AS weekday, hour(tpep_pickup_datetime)::INTEGER AS hour, count(*) AS trips,
       sum(fare_amount::DECIMAL(38,10))::DOUBLE / count(*) AS avg_fare, sum(trip_distance::DECIMAL(38,10))::DOUBLE / count(*) AS avg_distance,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount::DECIMAL(38,10))::DOUBLE / sum(fare_amount::DECIMAL(38,10))::DOUBLE END AS tip_share
FROM taxi_trips
WHERE least(passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount) >= 0
  AND passenger_count + trip_distance + fare_amount + tip_amount + tolls_amount + total_amount IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
  AND tpep_dropoff_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2
"""

DAILY_PARTITION_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*)::BIGINT AS trips
FROM taxi_trips
WHERE fare_amount > 0
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
"""

QUARANTINE_COUNTS_SQL = f"""
SELECT reason, count(*)::BIGINT AS rows FROM ({QUARANTINE_SQL}) q GROUP BY reason
"""
