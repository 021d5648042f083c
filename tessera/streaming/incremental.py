"""Incremental versions of the daily trip metrics, the last successful load per pipeline and the
per-class post term counts.

Each job reads files as they land in a folder, keeps its progress in a checkpoint folder and can
be stopped and restarted at any point without counting a file twice or skipping one:

* daily trip metrics and last loads keep their (small, bounded) aggregate state in Spark's state
  store and rewrite the complete result table after every micro-batch;
* post term counts have an unbounded key space, so they keep no state: every micro-batch writes
  its own partial counts under its batch id (a replayed batch overwrites its own folder), and the
  counts table is the sum of the partials, compacted on demand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_post, remove_stopwords, split_ws
from tessera.plans.posts import POST_FIELDS, labelled
from tessera.plans.runlog import is_finished_load, parse_log
from tessera.plans.trips import PICKUP, TRIP_SCHEMA, as_double, exact_sum, valid_trips

LOG_SCHEMA = "pipeline_id bigint, line_no bigint, line string"


def _overwrite(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(query_builder, checkpoint_dir: str, spark: SparkSession | None = None,
         state_partitions: int | None = None) -> None:
    """Run a stream until everything currently landed is processed, then stop.

    ``state_partitions`` sets the number of state-store partitions of a stateful query. Spark takes
    it from ``spark.sql.shuffle.partitions`` when the query first starts and keeps it in the
    checkpoint, so the setting is applied only while the query starts and then restored; a
    restarted query keeps the count it was created with.
    """
    conf_key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(conf_key) if spark is not None and state_partitions else None
    if previous is not None:
        spark.conf.set(conf_key, str(state_partitions))
    try:
        q = (query_builder.option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    finally:
        if previous is not None:
            spark.conf.set(conf_key, previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_stream(spark: SparkSession, schema: str, files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader


def daily_trip_metrics_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                              files_per_trigger: int | None = None, state_partitions: int = 16) -> DataFrame:
    """Valid trips and fare per pickup date over trip files landing in ``source_dir``.

    A late row (filed under a later month) updates its own pickup date. The state is one row per
    date; after every micro-batch the complete daily table is rewritten to ``output_dir``. The
    partial counts are combined per task before the state shuffle, so the state partitions see at
    most one row per date and task; ``files_per_trigger`` (default: everything landed) bounds a
    micro-batch when a backlog of files has to be worked off in steps.
    """
    trips = _read_stream(spark, TRIP_SCHEMA, files_per_trigger).parquet(source_dir)
    daily = (valid_trips(trips).groupBy(F.to_date(PICKUP).alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips"), exact_sum(F.col("fare_amount")).alias("fare_exact")))
    report = daily.select("pickup_date", "trips", as_double(F.col("fare_exact")).alias("daily_fare"))
    _run(report.writeStream.outputMode("complete").foreachBatch(_overwrite(output_dir)), checkpoint_dir,
         spark, state_partitions)
    return spark.read.parquet(output_dir)


def last_load_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                     files_per_trigger: int | None = None, state_partitions: int = 16) -> DataFrame:
    """Each pipeline's last finished load over run-log lines landing in any order, repeats
    included. State is one row per pipeline; the complete table is rewritten after every batch."""
    lines = _read_stream(spark, LOG_SCHEMA, files_per_trigger).parquet(source_dir)
    last = (parse_log(lines).filter(is_finished_load())
            .groupBy("pipeline_id").agg(F.max(F.struct("ts", "line_no")).alias("m"))
            .select("pipeline_id", F.col("m.ts").alias("last_load_at"), F.col("m.line_no").alias("line_no")))
    _run(last.writeStream.outputMode("complete").foreachBatch(_overwrite(output_dir)), checkpoint_dir,
         spark, state_partitions)
    return spark.read.parquet(output_dir)


def read_posts_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Headerless CSV post files with the six named fields, as they land."""
    return (_read_stream(spark, POST_FIELDS, files_per_trigger).option("header", "false")
            .option("escape", '"').option("multiLine", "true").option("nullValue", "\u0000")
            .csv(source_dir))


def term_counts_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                       stop_words: Sequence[str], files_per_trigger: int | None = None) -> DataFrame:
    """Per-class term counts of posts landing as CSV files. Each batch's partial counts go to
    ``output_dir/batch_id=N`` (overwritten if the batch is replayed after a stop)."""
    posts = read_posts_stream(spark, source_dir, files_per_trigger)
    cleaned = clean_post(remove_stopwords(F.col("text"), list(stop_words)))
    tokens = labelled(posts).select("class", F.explode(split_ws(F.lower(cleaned))).alias("term"))

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("class", "term").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}"))

    _run(tokens.writeStream.foreachBatch(write_partial), checkpoint_dir)
    return read_term_counts(spark, output_dir)


def read_term_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current counts: partial counts of all batches summed per (class, term)."""
    return (spark.read.parquet(output_dir).groupBy("class", "term")
            .agg(F.sum("n").alias("n")))


def compact_term_counts(spark: SparkSession, output_dir: str, table_dir: str) -> DataFrame:
    """Write the summed counts as one table (for readers that should not re-aggregate)."""
    read_term_counts(spark, output_dir).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)
