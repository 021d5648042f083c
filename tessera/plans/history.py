"""Half-year history of indicator snapshots, kept long as (pipeline_id, country, period, value,
archived_at) and stored partitioned by period.

Changes never rewrite the whole history: the new rows of the affected periods are staged, then
written with dynamic partition overwrite, so untouched periods keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parse import release_period
from tessera.plans.indicators import current_snapshots, indicator_value_rows
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

HISTORY_COLUMNS = ["pipeline_id", "country", "period", "gdp_usd_billion", "archived_at"]
HISTORY_SCHEMA = "pipeline_id bigint, country string, gdp_usd_billion double, archived_at timestamp_ntz, period string"
DEFAULT_WIDE_PERIODS = ["2023-1", "2023-2", "2024-1", "2024-2"]
DEFAULT_WANTED_PERIODS = ["2022-2", "2023-1", "2023-2", "2024-1", "2024-2", "2025-1"]


def latest_value(period: str | None = None) -> Column:
    """Value of the latest archived row (ties: greatest value, nulls lowest), optionally of one
    period, as an aggregate: ``max`` of (archived_at, value) structs."""
    snap = F.struct("archived_at", "gdp_usd_billion")
    if period is not None:
        snap = F.when(F.col("period") == period, snap)
    return F.max(snap)["gdp_usd_billion"]


def history_wide(history: DataFrame, periods: Sequence[str] = DEFAULT_WIDE_PERIODS) -> DataFrame:
    """One row per (pipeline, country), one column per requested period, in a single aggregation."""
    return history.groupBy("pipeline_id", "country").agg(
        *[latest_value(p).alias("gdp_" + p.replace("-", "_")) for p in periods])


def lookup_period(history: DataFrame, request: str = "2024") -> DataFrame:
    """The requested half-year period, or for a bare year the year's snapshot ('yyyy', else
    'yyyy-2', else 'yyyy-1', per pipeline). Other requests give no rows."""
    import re
    if re.fullmatch(r"\d{4}-[12]", request):
        candidates = [request]
    elif re.fullmatch(r"\d{4}", request):
        candidates = [f"{request}-1", f"{request}-2", request]
    else:
        return history.limit(0).select("pipeline_id", "country", "period", "gdp_usd_billion")
    priority = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("period"))
    chosen = (history.filter(F.col("period").isin(candidates))
              .groupBy("pipeline_id").agg(F.max(priority).alias("_pr"))
              .select("pipeline_id", F.element_at(F.array(*[F.lit(c) for c in candidates]), F.col("_pr").cast("int")).alias("period")))
    return (history.join(chosen, ["pipeline_id", "period"], "left_semi")
            .groupBy("pipeline_id", "country", "period").agg(latest_value().alias("gdp_usd_billion")))


def available_periods(history: DataFrame, wanted: Sequence[str] = DEFAULT_WANTED_PERIODS) -> DataFrame:
    """Per pipeline, every wanted or stored period with its distinct countries."""
    stored = history.groupBy("pipeline_id", "period").agg(F.count_distinct("country").alias("countries"))
    grid = (history.select("pipeline_id").distinct()
            .withColumn("period", F.explode(F.array(*[F.lit(w) for w in wanted]))))
    return (grid.join(stored, ["pipeline_id", "period"], "full")
            .select("pipeline_id", "period", F.coalesce("countries", F.lit(0)).alias("countries"),
                    (F.coalesce("countries", F.lit(0)) > 0).alias("stored"),
                    F.col("period").isin(list(wanted)).alias("is_wanted")))


def period_growth(history: DataFrame) -> DataFrame:
    """Each archived half-year value beside the one before it that the history stores, and its growth
    in percent. Bare years, missing values and gaps are passed over; growth from 0 is null."""
    half_years = history.filter(F.col("period").rlike(r"^[0-9]{4}-[12]\z"))
    values = (half_years.groupBy("pipeline_id", "country", "period").agg(latest_value().alias("gdp_usd_billion"))
              .filter("gdp_usd_billion IS NOT NULL"))
    in_order = Window.partitionBy("pipeline_id", "country").orderBy("period")
    before = F.col("previous_gdp")
    return (values.withColumn("previous_period", F.lag("period").over(in_order))
            .withColumn("previous_gdp", F.lag("gdp_usd_billion").over(in_order))
            .withColumn("growth_pct", F.try_divide(100 * (F.col("gdp_usd_billion") - before), before)))


def known_keys(history: DataFrame) -> DataFrame:
    return history.select("pipeline_id", "country").distinct()


def register_keys(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Known keys (is_new false) plus snapshot keys never seen before (is_new true); exact text."""
    known = known_keys(history)
    new = snapshot.select("pipeline_id", "country").distinct().join(known, ["pipeline_id", "country"], "left_anti")
    return known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def outgoing_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows labelled with the release period of their load time, archived at that time."""
    return snapshot.select("pipeline_id", "country", release_period(F.col("loaded_at")).alias("period"),
                           "gdp_usd_billion", F.col("loaded_at").alias("archived_at"))


def archive(history: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Upsert: history rows matching an outgoing (pipeline, country, period) are replaced by the
    outgoing rows; everything else, repeats included, stays. Archiving twice equals once."""
    keys = ["pipeline_id", "country", "period"]
    kept = history.join(outgoing.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(outgoing.select(*HISTORY_COLUMNS))


def backfill_rows(history: DataFrame, values: DataFrame, year: str) -> DataFrame:
    """Period ``year`` for every known key: its value, or null; unknown countries are not added.
    A label given twice keeps the greater value."""
    per_key = values.groupBy("pipeline_id", "country").agg(F.max("gdp_usd_billion").alias("gdp_usd_billion"))
    return (known_keys(history).join(per_key, ["pipeline_id", "country"], "left")
            .select("pipeline_id", "country", F.lit(year).alias("period"), "gdp_usd_billion"))


def latest_year_values(responses: DataFrame, year: str) -> DataFrame:
    """Values of each pipeline's latest indicator response for ``year`` that yields rows."""
    rows = indicator_value_rows(responses).filter(F.col("year") == year)
    latest = (rows.groupBy("pipeline_id").agg(F.max(F.struct("requested_at", "response_id")).alias("m"))
              .select(F.col("m.response_id").alias("response_id")))
    return rows.join(latest, "response_id", "left_semi")


# ---------------------------------------------------------------------------------------------
# Storage: history partitioned by period, rewritten one period at a time
# ---------------------------------------------------------------------------------------------

def store_history(history: DataFrame, path: str) -> None:
    """Initial write of a history table partitioned by period."""
    history.select(*HISTORY_COLUMNS).write.mode("errorifexists").partitionBy("period").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def rewrite_periods(spark: SparkSession, new_history: DataFrame, periods: DataFrame, path: str,
                    table_name: str | None = None) -> DataFrame:
    """Replace only the given periods of the stored history with their rows in ``new_history``.

    The affected rows are staged first (the new version is read from the old one), then written
    with dynamic partition overwrite; the table name, if given, is pointed at the result.
    """
    staging = new_work_dir(spark, "history_staging")
    (new_history.join(periods.select("period").distinct(), "period", "left_semi")
     .select(*HISTORY_COLUMNS).write.partitionBy("period").parquet(staging))
    (read_history(spark, staging)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path))
    if table_name and not read_history(spark, path).isEmpty():
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(f"CREATE TABLE {table_name} USING parquet LOCATION '{path}'")
    return read_history(spark, path)


# ---------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gdp_history")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_responses")


def gdp_history_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_wide(_history(spark, tables_dir))


def gdp_history_lookup_period(spark: SparkSession, tables_dir: str, request: str = "2024") -> DataFrame:
    return lookup_period(_history(spark, tables_dir), request)


def gdp_history_available_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return available_periods(_history(spark, tables_dir))


def gdp_history_register_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_keys(_history(spark, tables_dir), current_snapshots(_responses(spark, tables_dir)))


def gdp_history_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive each pipeline's outgoing snapshot into a stored copy of the history, rewriting only
    the affected periods, and return the whole new history."""
    path = new_work_dir(spark, "gdp_history")
    store_history(_history(spark, tables_dir), path)
    outgoing = outgoing_rows(current_snapshots(_responses(spark, tables_dir)))
    new_history = archive(read_history(spark, path), outgoing)
    return rewrite_periods(spark, new_history, outgoing, path, "tessera_gdp_history")


def gdp_history_backfill_year(spark: SparkSession, tables_dir: str, year: str = "2023") -> DataFrame:
    """Backfill one past year for known countries; returns the period rows and replaces that
    period in a stored copy of the history."""
    history = _history(spark, tables_dir)
    values = latest_year_values(_responses(spark, tables_dir), year)
    rows = backfill_rows(history, values, year)
    fetched = values.groupBy("pipeline_id").agg(F.max("requested_at").alias("archived_at"))
    path = new_work_dir(spark, "gdp_history_backfill")
    store_history(history, path)
    stored = read_history(spark, path)
    new_history = stored.filter(F.col("period") != year).unionByName(
        rows.join(fetched, "pipeline_id", "left").select(*HISTORY_COLUMNS))
    rewrite_periods(spark, new_history, rows.select("period").limit(1), path)
    return rows


def gdp_period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each economy's GDP from one archived release to the next one stored."""
    return period_growth(read_table(spark, tables_dir, "gdp_history"))


PERIOD_GROWTH_SQL = """
WITH r AS (
  SELECT pipeline_id, country, period, gdp_usd_billion,
         row_number() OVER (PARTITION BY pipeline_id, country, period
                            ORDER BY archived_at DESC, gdp_usd_billion DESC NULLS LAST) AS rn
  FROM gdp_history WHERE regexp_full_match(period, '[0-9]{4}-[12]')
), v AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1 AND gdp_usd_billion IS NOT NULL)
SELECT v.*, b.period AS previous_period, b.gdp_usd_billion AS previous_gdp,
       100 * (v.gdp_usd_billion - b.gdp_usd_billion) / nullif(b.gdp_usd_billion, 0) AS growth_pct
FROM v LEFT JOIN v b ON b.pipeline_id = v.pipeline_id AND b.country = v.country
  AND b.period = (SELECT max(x.period) FROM v x WHERE x.pipeline_id = v.pipeline_id AND x.country = v.country AND x.period < v.period)
"""

GDP_HISTORY_WIDE_SQL = """
WITH r AS (
  SELECT pipeline_id, country, period, gdp_usd_billion,
         row_number() OVER (PARTITION BY pipeline_id, country, period
                            ORDER BY archived_at DESC, gdp_usd_billion DESC NULLS LAST) AS rn
  FROM gdp_history
)
SELECT pipeline_id, country,
       max(gdp_usd_billion) FILTER (WHERE period = '2023-1' AND rn = 1) AS gdp_2023_1,
       max(gdp_usd_billion) FILTER (WHERE period = '2023-2' AND rn = 1) AS gdp_2023_2,
       max(gdp_usd_billion) FILTER (WHERE period = '2024-1' AND rn = 1) AS gdp_2024_1,
       max(gdp_usd_billion) FILTER (WHERE period = '2024-2' AND rn = 1) AS gdp_2024_2
FROM r GROUP BY pipeline_id, country
"""

GDP_HISTORY_LOOKUP_SQL = """
WITH c AS (
  SELECT pipeline_id, max(CASE period WHEN '2024' THEN 3 WHEN '2024-2' THEN 2 WHEN '2024-1' THEN 1 END) AS pr
  FROM gdp_history WHERE period IN ('2024', '2024-2', '2024-1') GROUP BY pipeline_id
), ch AS (
  SELECT pipeline_id, CASE pr WHEN 3 THEN '2024' WHEN 2 THEN '2024-2' ELSE '2024-1' END AS period FROM c
), r AS (
  SELECT h.pipeline_id, h.country, h.period, h.gdp_usd_billion,
         row_number() OVER (PARTITION BY h.pipeline_id, h.country
                            ORDER BY h.archived_at DESC, h.gdp_usd_billion DESC NULLS LAST) AS rn
  FROM gdp_history h JOIN ch ON h.pipeline_id = ch.pipeline_id AND h.period = ch.period
)
SELECT pipeline_id, country, period, gdp_usd_billion FROM r WHERE rn = 1
"""

GDP_HISTORY_AVAILABLE_PERIODS_SQL = """
WITH w(period) AS (VALUES ('2022-2'), ('2023-1'), ('2023-2'), ('2024-1'), ('2024-2'), ('2025-1')),
s AS (SELECT pipeline_id, period, count(DISTINCT country) AS countries FROM gdp_history GROUP BY 1, 2),
g AS (SELECT p.pipeline_id, w.period FROM (SELECT DISTINCT pipeline_id FROM gdp_history) p, w
      UNION SELECT pipeline_id, period FROM s)
SELECT g.pipeline_id, g.period, coalesce(s.countries, 0)::BIGINT AS countries,
       coalesce(s.countries, 0) > 0 AS stored,
       g.period IN ('2022-2', '2023-1', '2023-2', '2024-1', '2024-2', '2025-1') AS is_wanted
FROM g LEFT JOIN s ON g.pipeline_id = s.pipeline_id AND g.period = s.period
"""
