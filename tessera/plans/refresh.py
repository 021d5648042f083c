"""The whole indicator ETL job: a freshness gate per pipeline, then extract, transform, archive,
replace, log and report for the stale ones.

Only the per-pipeline decisions are small; every step stays a Spark job over the landed
responses, the run log and the history, and pipelines are handled together, not in a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import format_log_stamp, month_distance, ntz_literal
from tessera.plans import history as H
from tessera.plans import indicators as I
from tessera.plans.runlog import DEFAULT_AS_OF, MAX_MONTHS, is_finished_load, parse_log
from tessera.session import new_work_dir
from tessera.sources.sinks import publish_version
from tessera.sources.tables import read_table

CURRENT_TABLE = "tessera_gdp_current"
LOG_STEPS = [("Started", "do_Extract"), ("Finished", "do_Extract"), ("Started", "do_Transform"),
             ("Finished", "do_Transform"), ("Started", "do_Load"), ("Finished", "do_Load")]


def pipeline_freshness(log: DataFrame, responses: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       max_months: int = MAX_MONTHS) -> DataFrame:
    """Every pipeline of the log or the responses with its last load at or before ``as_of`` and
    whether that load is fresh (at most ``max_months`` calendar months old)."""
    as_of_col = ntz_literal(as_of)
    loads = (parse_log(log).filter(is_finished_load() & (F.col("ts") <= as_of_col))
             .groupBy("pipeline_id").agg(F.max("ts").alias("last_load_at")))
    pipelines = log.select("pipeline_id").union(responses.select("pipeline_id")).distinct()
    return (pipelines.join(loads, "pipeline_id", "left")
            .withColumn("is_fresh", F.coalesce(month_distance(F.col("last_load_at"), as_of_col) <= max_months,
                                               F.lit(False))))


def log_lines(refreshed: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Started and Finished lines of extract, transform and load for each refreshed pipeline,
    numbered after the pipeline's last line and stamped with the run time."""
    last_line = log.groupBy("pipeline_id").agg(F.max("line_no").alias("last_line"))
    steps = F.array(*[F.struct(F.lit(i + 1).alias("k"), F.lit(s).alias("status"), F.lit(t).alias("task"))
                      for i, (s, t) in enumerate(LOG_STEPS)])
    stamp = format_log_stamp(ntz_literal(as_of))
    return (refreshed.select("pipeline_id").distinct().join(last_line, "pipeline_id", "left")
            .select("pipeline_id", "last_line", F.explode(steps).alias("s"))
            .select("pipeline_id", (F.coalesce("last_line", F.lit(0)) + F.col("s.k")).cast("bigint").alias("line_no"),
                    F.concat_ws(", ", stamp, F.col("s.status"), F.col("s.task")).alias("line")))


def refresh(spark: SparkSession, responses: DataFrame, log: DataFrame, history: DataFrame,
            as_of: dt.datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Run the refresh for every stale pipeline and return the new current tables."""
    root = root or new_work_dir(spark, "gdp_refresh")
    as_of_col = ntz_literal(as_of)
    gate = pipeline_freshness(log, responses, as_of)
    stale = gate.filter(~F.col("is_fresh"))
    stale_responses = responses.join(stale.select("pipeline_id"), "pipeline_id", "left_semi")

    # Extract: the chosen page of each stale pipeline, stored unchanged before any transform.
    # The archive, the new tables and the log all start from the stored rows.
    I.latest_extract(stale_responses, as_of_col).write.parquet(f"{root}/raw_extract")
    current = I.refine_gdp_rows(spark.read.parquet(f"{root}/raw_extract"))

    # Archive the outgoing snapshot (the one loaded at the previous load) under its release period.
    cutoff = stale.filter(F.col("last_load_at").isNotNull()).select("pipeline_id", "last_load_at")
    before = (stale_responses.join(cutoff, "pipeline_id")
              .filter(F.col("requested_at") <= F.col("last_load_at")).drop("last_load_at"))
    outgoing = (I.current_snapshots(before).join(cutoff, "pipeline_id")
                .withColumn("loaded_at", F.col("last_load_at")))
    outgoing = outgoing.join(current.select("pipeline_id").distinct(), "pipeline_id", "left_semi")
    history_path = f"{root}/gdp_history"
    H.store_history(history, history_path)
    out_rows = H.outgoing_rows(outgoing)
    H.rewrite_periods(spark, H.archive(H.read_history(spark, history_path), out_rows), out_rows, history_path,
                      "tessera_gdp_history")

    # Replace the current tables of these pipelines, sorted by value; those of others stay.
    new_current = current.select("pipeline_id", "country", "gdp_usd_billion", "row_ordinal")
    refreshed = current.select("pipeline_id").distinct()
    tables = new_current
    if spark.catalog.tableExists(CURRENT_TABLE):
        tables = tables.unionByName(spark.table(CURRENT_TABLE).join(refreshed, "pipeline_id", "left_anti"))
    published = publish_version(spark, tables, CURRENT_TABLE, f"{root}/tables",
                                sort_by=[F.col("pipeline_id"), F.col("gdp_usd_billion").desc_nulls_last()]
                                ).join(refreshed, "pipeline_id", "left_semi")

    # Append the run's lines to the log.
    log_path = f"{root}/etl_log"
    log.write.parquet(log_path)
    log_lines(published, log, as_of).write.mode("append").parquet(log_path)

    # Reports on the new current tables.
    snap = published.withColumn("loaded_at", as_of_col)
    I.over_threshold(snap).write.parquet(f"{root}/report_over_threshold")
    members = I.current_membership(responses.filter(F.col("requested_at") <= as_of_col)).select(
        "pipeline_id", "region", "country")
    I.top_n_average(I.rank_region_members(snap.join(members, ["pipeline_id", "country"]))).write.parquet(
        f"{root}/report_region_top5")
    return published.select("pipeline_id", "country", "gdp_usd_billion")


def gdp_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh(spark, read_table(spark, tables_dir, "web_responses"), read_table(spark, tables_dir, "etl_log"),
                   read_table(spark, tables_dir, "gdp_history"))
