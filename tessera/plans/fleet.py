"""How many taxis are on the road at once, hour by hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parse import ntz_literal
from tessera.plans.trips import PICKUP, YEAR_END, YEAR_START, in_year, trips_table, valid_trips

DROPOFF = "tpep_dropoff_datetime"


def fleet_load(trips: DataFrame, start: dt.datetime = YEAR_START, end: dt.datetime = YEAR_END) -> DataFrame:
    """Peak and average number of trips in progress, for every clock hour in which there is one.

    A trip is in progress from its pickup up to, but not at, its dropoff, and none begins before
    ``start``. Trips become changes of the level, added up per moment before they are shuffled. Each
    hour then follows its own level from 0, and one pass over the hours adds what they begin with. So
    no task sees more than an hour's moments, however many trips there are or however long they take.
    """
    changes = (trips.filter(F.col(DROPOFF) > F.col(PICKUP))
               .select(F.inline(F.array(F.struct(F.col(PICKUP).alias("moment"), F.lit(1).alias("change")),
                                        F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("change")))))
               .filter(in_year(F.col("moment"), start, end))
               .groupBy("moment").agg(F.sum("change").alias("change")))
    first_day = ntz_literal(start).cast("date")
    second = F.minute("moment") * 60 + F.date_part(F.lit("SECOND"), "moment")
    within = changes.select((F.date_diff(F.col("moment").cast("date"), first_day) * 24 + F.hour("moment")).cast("long").alias("id"),
                            second.alias("second"), "change")
    level = F.sum("change").over(Window.partitionBy("id").orderBy("second"))
    hours = (within.withColumn("level", level).groupBy("id")
             .agg(F.sum("change").alias("change"), F.max("level").alias("top"), F.min("second").alias("first"),
                  F.sum(F.col("change") * (3600 - F.col("second")).cast("double")).alias("seconds")))
    before = F.coalesce(F.sum("change").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Until its first change an hour keeps the level that it begins with.
    top = F.coalesce(F.greatest("top", F.when(F.col("first") > 0, 0)), F.lit(0))
    all_hours = trips.sparkSession.range(int((end - start).total_seconds()) // 3600)
    return (all_hours.join(hours, "id", "left").withColumn("before", before)
            .select((ntz_literal(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start"),
                    (F.col("before") + top).alias("peak_trips"),
                    (F.col("before") + F.coalesce("seconds", F.lit(0.0)) / 3600).alias("avg_trips"))
            .filter("peak_trips > 0"))


def taxi_fleet_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips in progress in every hour of 2024."""
    return fleet_load(valid_trips(trips_table(spark, tables_dir)))


FLEET_LOAD_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM taxi_trips
  WHERE fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
), h AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
), m AS (
  SELECT hour_start, hour_start AS moment FROM h UNION SELECT date_trunc('hour', p), p FROM t
), levels AS (
  SELECT hour_start, moment, count(*) AS n FROM m JOIN t ON p <= moment AND d > moment GROUP BY ALL
), a AS (
  SELECT hour_start, sum(epoch_us(least(d, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(p, hour_start))) / 3.6e9 AS avg_trips
  FROM h JOIN t ON p < hour_start + INTERVAL 1 HOUR AND d > hour_start GROUP BY 1
)
SELECT hour_start, max(n)::BIGINT AS peak_trips, any_value(avg_trips)::DOUBLE AS avg_trips
FROM levels JOIN a USING (hour_start) GROUP BY 1
"""
