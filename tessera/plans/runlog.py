"""Run logs of the indicator pipelines: parsing, last successful load, freshness gate and task
durations.

A log line is ``yyyy-MMMM-dd-HH-mm-ss, Status, task``. Lines that do not parse are kept aside in
a rejects table, never silently dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import month_distance, ntz_literal, parse_log_stamp
from tessera.functions.text import trim_ws
from tessera.operators.sequence import last_value_in_order, next_in_order, number_runs
from tessera.session import materialize, new_work_dir
from tessera.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 7, 1)
MAX_MONTHS = 5


def split_log_lines(log: DataFrame) -> DataFrame:
    """Every line with its parse: ts, status and task, or null ts when the line is not good.

    Good means exactly three comma-separated fields whose first field (trimmed) is a stamp with a
    capitalised English month name; status and task are trimmed, otherwise kept as written.
    """
    fields = F.split(F.col("line"), ",", -1)
    good = (F.size(fields) == 3)
    return log.select("pipeline_id", "line_no", "line",
                      F.when(good, parse_log_stamp(F.get(fields, 0))).alias("ts"),
                      trim_ws(F.get(fields, 1)).alias("status"),
                      trim_ws(F.get(fields, 2)).alias("task"))


def parse_log(log: DataFrame) -> DataFrame:
    """Good lines as (pipeline_id, line_no, ts, status, task); repeated lines stay repeated."""
    return (split_log_lines(log).filter(F.col("ts").isNotNull())
            .select("pipeline_id", "line_no", "ts", "status", "task"))


def rejected_lines(log: DataFrame) -> DataFrame:
    return split_log_lines(log).filter(F.col("ts").isNull()).select("pipeline_id", "line_no", "line")


def is_finished_load() -> Column:
    return (F.col("status") == "Finished") & (F.col("task") == "do_Load")


def last_loads(parsed: DataFrame) -> DataFrame:
    """Latest finished do_Load per pipeline (ties: highest line number), pipelines with one only.

    A partial ``max`` of (ts, line_no): each task forwards one row per pipeline.
    """
    return (parsed.filter(is_finished_load())
            .groupBy("pipeline_id").agg(F.max(F.struct("ts", "line_no")).alias("m"))
            .select("pipeline_id", F.col("m.ts").alias("last_load_at"), F.col("m.line_no").alias("line_no")))


def last_successful_load(log: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One row per pipeline of the log; load time and line null when it never finished a load."""
    parsed = parse_log(log)
    if as_of is not None:
        parsed = parsed.filter(F.col("ts") <= as_of)
    pipelines = log.select("pipeline_id").distinct()
    return pipelines.join(last_loads(parsed), "pipeline_id", "left")


def freshness(log: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_months: int = MAX_MONTHS) -> DataFrame:
    """Fresh when a load exists at or before ``as_of`` and is at most ``max_months`` calendar
    months old (days ignored); no load means stale."""
    as_of_col = ntz_literal(as_of)
    last = last_successful_load(log, as_of_col)
    months = month_distance(F.col("last_load_at"), as_of_col)
    return last.select("pipeline_id", "last_load_at", months.alias("months_since"),
                       F.coalesce(months <= max_months, F.lit(False)).alias("is_fresh"))


def task_durations(parsed: DataFrame) -> DataFrame:
    """Each Started line with its finish: the next line of the same pipeline and task text, in
    (ts, line_no) order, when that line is a Finished one; a Started line in between means none.

    The next line comes from ``next_in_order`` over Started/Finished lines, which splits a
    pipeline with a very long log over several tasks instead of one window partition.
    """
    marked = next_in_order(parsed.filter(F.col("status").isin("Started", "Finished")),
                           ["pipeline_id", "task"], ["ts", "line_no"], ["status", "ts"])
    finished = F.when(F.col("next_status") == "Finished", F.col("next_ts"))
    return (marked.filter(F.col("status") == "Started")
            .select("pipeline_id", "line_no", "task", F.col("ts").alias("started_at"),
                    finished.alias("finished_at"),
                    F.timestamp_diff("SECOND", F.col("ts"), finished).alias("seconds")))


def log_runs(parsed: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Log lines assembled into runs: first and last time, and whether a load finished. A line more than
    ``gap_seconds`` after the one before it in its pipeline starts a new run; repeated lines change nothing."""
    moments = parsed.groupBy("pipeline_id", "ts").agg(F.bool_or(is_finished_load()).alias("loaded"))
    return (number_runs(moments, ["pipeline_id"], "ts", gap_seconds).groupBy("pipeline_id", "run_no")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.bool_or("loaded").alias("completed")))


def responses_of_runs(runs: DataFrame, responses: DataFrame, margin_seconds: int = 60) -> DataFrame:
    """Runs with the number of their pipeline's responses from ``margin_seconds`` before the start to as
    long after the end, and of those the failed ones (status other than 200).

    Runs lie further apart than two margins, so a response can only belong to the last run that began
    before it. That run is filled forward over both in order of time, without forming pairs.
    """
    around = [F.timestamp_add("SECOND", F.lit(sign * margin_seconds), F.col(c)) for sign, c in ((-1, "started_at"), (1, "ended_at"))]
    starts = runs.select("pipeline_id", around[0].alias("t"), F.lit(0).alias("kind"), F.struct("run_no", around[1].alias("until")).alias("run"),
                         F.lit(None).cast("boolean").alias("failed"))
    landed = responses.select("pipeline_id", F.col("requested_at").alias("t"), F.lit(1).alias("kind"),
                              F.lit(None).cast(starts.schema["run"].dataType).alias("run"), (F.col("status") != 200).alias("failed"))
    counts = (last_value_in_order(starts.unionByName(landed), ["pipeline_id"], ["t", "kind"], "run", "own")
              .filter((F.col("kind") == 1) & (F.col("t") <= F.col("own.until"))).groupBy("pipeline_id", "own.run_no")
              .agg(F.count(F.lit(1)).alias("responses"), F.count_if("failed").alias("failed_responses")))
    return (runs.join(counts, ["pipeline_id", "run_no"], "left")
            .select(*runs.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("responses", "failed_responses")]))


# ---------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "etl_log")


def etl_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed good lines; the rejected lines are written with their pipeline and line number."""
    log = _log(spark, tables_dir)
    rejected_lines(log).write.parquet(new_work_dir(spark, "etl_log_rejects"))
    return parse_log(log)


def etl_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log lines that do not parse, with their pipeline and line number."""
    return rejected_lines(_log(spark, tables_dir))


def etl_last_successful_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_successful_load(_log(spark, tables_dir))


def etl_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness(_log(spark, tables_dir))


def etl_task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_durations(parse_log(_log(spark, tables_dir)))


def etl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of every pipeline beside the responses landed during it, to explain failed loads."""
    runs = materialize(spark, log_runs(parse_log(_log(spark, tables_dir))), "log_runs")
    return responses_of_runs(runs, read_table(spark, tables_dir, "web_responses"))


# Month names in order for the SQL below.
_MONTH_CASE = " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(
        ["January", "February", "March", "April", "May", "June", "July", "August",
         "September", "October", "November", "December"], start=1))

_WS_RE2 = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STAMP_RE2 = (r"^(\d{4})-(January|February|March|April|May|June|July|August|September|October|November|December)"
              r"-(\d{2})-(\d{2})-(\d{2})-(\d{2})$")

PARSED_LOG_SQL = f"""
WITH f AS (
  SELECT pipeline_id, line_no, string_split(line, ',') AS parts FROM etl_log
), g AS (
  SELECT pipeline_id, line_no,
         regexp_replace(parts[1], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS stamp,
         regexp_replace(parts[2], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS status,
         regexp_replace(parts[3], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS task
  FROM f WHERE len(parts) = 3
), h AS (
  SELECT *, TRY_CAST(printf('%s-%02d-%s %s:%s:%s',
           regexp_extract(stamp, '{_STAMP_RE2}', 1),
           CASE regexp_extract(stamp, '{_STAMP_RE2}', 2) {_MONTH_CASE} END,
           regexp_extract(stamp, '{_STAMP_RE2}', 3), regexp_extract(stamp, '{_STAMP_RE2}', 4),
           regexp_extract(stamp, '{_STAMP_RE2}', 5), regexp_extract(stamp, '{_STAMP_RE2}', 6)) AS TIMESTAMP) AS ts
  FROM g WHERE regexp_matches(stamp, '{_STAMP_RE2}')
)
SELECT pipeline_id, line_no, ts, status, task FROM h WHERE ts IS NOT NULL
"""

LAST_LOAD_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
l AS (
  SELECT pipeline_id, ts, line_no,
         row_number() OVER (PARTITION BY pipeline_id ORDER BY ts DESC, line_no DESC) AS rn
  FROM p WHERE status = 'Finished' AND task = 'do_Load'
)
SELECT d.pipeline_id, l.ts AS last_load_at, l.line_no
FROM (SELECT DISTINCT pipeline_id FROM etl_log) d LEFT JOIN l ON d.pipeline_id = l.pipeline_id AND l.rn = 1
"""

LOADED_PIPELINES_SQL = f"""
SELECT * FROM ({LAST_LOAD_SQL}) t WHERE last_load_at IS NOT NULL
"""

FRESHNESS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
l AS (
  SELECT pipeline_id, ts, line_no,
         row_number() OVER (PARTITION BY pipeline_id ORDER BY ts DESC, line_no DESC) AS rn
  FROM p WHERE status = 'Finished' AND task = 'do_Load' AND ts <= TIMESTAMP '2025-07-01 00:00:00'
), j AS (
  SELECT d.pipeline_id, l.ts AS last_load_at,
         (2025 * 12 + 7 - (year(l.ts) * 12 + month(l.ts)))::INTEGER AS months_since
  FROM (SELECT DISTINCT pipeline_id FROM etl_log) d LEFT JOIN l ON d.pipeline_id = l.pipeline_id AND l.rn = 1
)
SELECT pipeline_id, last_load_at, months_since, coalesce(months_since <= 5, false) AS is_fresh FROM j
"""

TASK_DURATIONS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
m AS (
  SELECT *, lead(status) OVER w AS next_status, lead(ts) OVER w AS next_ts
  FROM p WHERE status IN ('Started', 'Finished')
  WINDOW w AS (PARTITION BY pipeline_id, task ORDER BY ts, line_no)
)
SELECT pipeline_id, line_no, task, ts AS started_at,
       CASE WHEN next_status = 'Finished' THEN next_ts END AS finished_at,
       CASE WHEN next_status = 'Finished' THEN (epoch(next_ts) - epoch(ts))::BIGINT END AS seconds
FROM m WHERE status = 'Started'
"""

LOG_REJECTS_SQL = f"""
SELECT l.pipeline_id, l.line_no, l.line FROM etl_log l
WHERE NOT EXISTS (SELECT 1 FROM ({PARSED_LOG_SQL}) p WHERE p.pipeline_id = l.pipeline_id AND p.line_no = l.line_no)
"""

RUN_REPORT_SQL = f"""
WITH b AS (
  SELECT *, lag(ts) OVER (PARTITION BY pipeline_id ORDER BY ts) AS before FROM ({PARSED_LOG_SQL}) p
), n AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY pipeline_id ORDER BY ts) AS run_no FROM b
), r AS (
  SELECT pipeline_id, run_no::INTEGER AS run_no, min(ts) AS started_at, max(ts) AS ended_at,
         bool_or(status = 'Finished' AND task = 'do_Load') AS completed FROM n GROUP BY 1, 2
)
SELECT r.*, count(w.response_id) AS responses, count(w.response_id) FILTER (WHERE w.status <> 200) AS failed_responses
FROM r LEFT JOIN web_responses w ON w.pipeline_id = r.pipeline_id
  AND w.requested_at BETWEEN started_at - INTERVAL 60 SECOND AND ended_at + INTERVAL 60 SECOND
GROUP BY ALL
"""
