import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.parse import ntz_literal
from tessera.plans import indicators as I
from tessera.plans import refresh as R
from tessera.plans import runlog as L
from tessera.session import new_work_dir


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_refresh_replaces_stale_pipelines_only(spark, request, data):
    d = request.getfixturevalue(data)
    responses = spark.read.parquet(f"{d}/web_responses.parquet")
    log = spark.read.parquet(f"{d}/etl_log.parquet")
    history = spark.read.parquet(f"{d}/gdp_history.parquet")
    root = new_work_dir(spark, "refresh_test")
    got = R.refresh(spark, responses, log, history, root=root)
    fresh = {r.pipeline_id for r in L.freshness(log).filter("is_fresh").collect()}
    as_of = ntz_literal(R.DEFAULT_AS_OF)
    expected = (I.current_snapshots(responses, as_of).filter(~F.col("pipeline_id").isin(list(fresh) or [-1]))
                .select("pipeline_id", "country", "gdp_usd_billion"))
    assert sorted(got.collect()) == sorted(expected.collect())
    new_log = spark.read.parquet(f"{root}/etl_log")
    refreshed = {r.pipeline_id for r in got.select("pipeline_id").distinct().collect()}
    assert new_log.count() == log.count() + 6 * len(refreshed)
    appended = L.parse_log(new_log).filter(F.col("ts") == as_of)
    assert appended.filter(L.is_finished_load()).select("pipeline_id").distinct().count() == len(refreshed)


def test_refresh_keeps_the_tables_of_other_pipelines(spark, sf001):
    """Made-up pipelines: 1 was never loaded, 2 was loaded lately, 3 has no page."""
    pages = spark.read.parquet(f"{sf001}/web_responses.parquet")
    source = pages.select(F.min("pipeline_id")).first()[0]
    own = pages.filter(F.col("pipeline_id") == source)
    responses = (own.withColumn("pipeline_id", F.lit(1).cast("long")).unionByName(own.withColumn("pipeline_id", F.lit(2).cast("long")))
                 .unionByName(own.filter(~F.col("url").endswith(I.GDP_PAGE)).withColumn("pipeline_id", F.lit(3).cast("long"))))
    # Response ids stay unique.
    responses = responses.withColumn("response_id", F.col("response_id") * 10 + F.col("pipeline_id"))
    history = spark.read.parquet(f"{sf001}/gdp_history.parquet").limit(0)
    log = "pipeline_id long, line_no long, line string"
    first = R.refresh(spark, responses, spark.createDataFrame([], log), history)
    loaded = sorted(first.collect())
    assert {r.pipeline_id for r in loaded} == {1, 2}
    root = new_work_dir(spark, "refresh_test")
    lately = spark.createDataFrame([(2, 1, "2025-June-01-00-00-00, Finished, do_Load")], log)
    second = sorted(R.refresh(spark, responses, lately, history, root=root).collect())
    assert second == [r for r in loaded if r.pipeline_id == 1] and second
    kept = spark.table(R.CURRENT_TABLE).filter("pipeline_id IN (1, 2)").select("pipeline_id", "country", "gdp_usd_billion")
    assert sorted(kept.collect(), key=str) == sorted(loaded, key=str)
    assert spark.read.parquet(f"{root}/etl_log").filter("pipeline_id <> 1").count() == 1
    assert spark.read.parquet(f"{root}/raw_extract").count() > len(second)


def test_log_lines_format(spark):
    refreshed = spark.createDataFrame([(7,)], "pipeline_id long")
    log = spark.createDataFrame([(7, 3, "x")], "pipeline_id long, line_no long, line string")
    rows = R.log_lines(refreshed, log, dt.datetime(2025, 7, 1, 8, 5, 9)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [4, 5, 6, 7, 8, 9]
    assert rows[0].line == "2025-July-01-08-05-09, Started, do_Extract"
    assert rows[-1].line == "2025-July-01-08-05-09, Finished, do_Load"
