import datetime as dt

import pytest

from oracle import assert_same_rows
from tessera.operators.sequence import number_runs
from tessera.plans import runlog as L


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_runlog_queries_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same_rows(L.etl_log_parse(spark, d), d, L.PARSED_LOG_SQL)
    assert_same_rows(L.etl_last_successful_load(spark, d), d, L.LAST_LOAD_SQL)
    assert_same_rows(L.etl_freshness(spark, d), d, L.FRESHNESS_SQL)
    assert_same_rows(L.etl_task_durations(spark, d), d, L.TASK_DURATIONS_SQL)
    assert_same_rows(L.etl_run_report(spark, d), d, L.RUN_REPORT_SQL)


def _log(spark, lines):
    return spark.createDataFrame([(1, i + 1, x) for i, x in enumerate(lines)], "pipeline_id long, line_no long, line string")


def test_parse_rules(spark):
    log = _log(spark, ["2025-January-09-16-30-00, Started, do_Loa", "2025-january-09-16-30-00, Started, x",
                       "2025-February-30-00-00-00, Finished, do_Load", "Traceback (most recent call last):",
                       "", "2025-March-01-00-00-00, Finished, do_Load, extra", " 2025-March-01-00-00-01 ,Finished,do_Load "])
    got = [(r.line_no, r.ts, r.status, r.task) for r in L.parse_log(log).orderBy("line_no").collect()]
    assert got == [(1, dt.datetime(2025, 1, 9, 16, 30), "Started", "do_Loa"),
                   (7, dt.datetime(2025, 3, 1, 0, 0, 1), "Finished", "do_Load")]
    assert L.rejected_lines(log).count() == 5


def test_freshness_boundaries(spark):
    log = _log(spark, ["2025-January-31-10-00-00, Finished, do_Load"])
    assert L.freshness(log, dt.datetime(2025, 6, 30)).collect()[0].is_fresh is True
    stale = L.freshness(log, dt.datetime(2025, 7, 1)).collect()[0]
    assert stale.is_fresh is False and stale.months_since == 6
    never = L.freshness(_log(spark, ["2025-January-31-10-00-00, Started, do_Load"])).collect()[0]
    assert never.is_fresh is False and never.last_load_at is None


def test_task_pairs(spark):
    log = _log(spark, ["2025-May-01-00-00-00, Started, do_Load", "2025-May-01-00-00-05, Started, do_Load",
                       "2025-May-01-00-00-09, Finished, do_Load", "2025-May-01-00-00-10, Finished, do_Load",
                       "2025-May-01-00-00-11, Started, do_Loa", "2025-May-01-00-00-12, Finished, do_Load"])
    got = [(r.line_no, r.seconds) for r in L.task_durations(L.parse_log(log)).orderBy("line_no").collect()]
    assert got == [(1, None), (2, 4), (5, None)]


def test_runs_and_their_responses(spark):
    log = _log(spark, ["2025-May-01-10-00-00, Started, do_Load", "2025-May-01-11-00-00, Finished, do_Loa", "2025-May-01-12-00-01, Finished, do_Load",
                       "2025-May-01-10-00-00, Started, do_Load"])
    runs = L.log_runs(L.parse_log(log))
    landed = [(1, dt.datetime(2025, 5, 1, h, m, s), status) for h, m, s, status in
              [(9, 58, 59, 200), (9, 59, 0, 500), (11, 1, 0, 200), (11, 1, 1, 404), (12, 1, 1, 200)]]
    responses = spark.createDataFrame(landed, "pipeline_id long, requested_at timestamp_ntz, status int")
    got = sorted(tuple(r) for r in L.responses_of_runs(runs, responses).collect())
    first, last = dt.datetime(2025, 5, 1, 10), dt.datetime(2025, 5, 1, 12, 0, 1)
    assert got == [(1, 1, first, dt.datetime(2025, 5, 1, 11), False, 2, 1), (1, 2, last, last, True, 1, 0)]


def test_runs_of_one_long_log_are_numbered_across_tasks(spark):
    start = dt.datetime(2025, 1, 1)
    # Made-up pipelines: one with 2,000 moments in runs of five, and three short ones.
    rows = [(7, start + dt.timedelta(minutes=10 * i + 200 * (i // 5))) for i in range(2000)] + [(k, start) for k in (1, 8, 9)]
    numbered = number_runs(spark.createDataFrame(rows, "k long, t timestamp_ntz"), ["k"], "t", 3600).collect()
    assert sorted((r.k, r.t, r.run_no) for r in numbered) == sorted((k, t, i // 5 + 1 if k == 7 else 1) for i, (k, t) in enumerate(rows))
