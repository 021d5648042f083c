import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException

from tessera.functions.parse import ntz_literal
from tessera.plans import gdp_pages as G
from tessera.plans import indicators

REFINED = "response_id long, pipeline_id long, requested_at timestamp_ntz, row_ordinal int, country string, gdp_usd_billion double"


def pages_of(rows):
    """Per pipeline the pages in order, as (time, {country: value}), worked out row by row."""
    pages = {}
    for r in sorted(rows, key=lambda r: (r.pipeline_id, r.requested_at, r.response_id, -r.row_ordinal)):
        page = pages.setdefault(r.pipeline_id, {}).setdefault(r.requested_at, {})
        page.setdefault(r.response_id, {})[r.country.replace("\u00a0", " ")] = r.gdp_usd_billion
    return {p: [(at, ids[max(ids)]) for at, ids in times.items()] for p, times in pages.items()}


def check_versions(refined, versions):
    expected = []
    for pipeline, pages in pages_of(refined).items():
        current = {}
        for at, values in pages:
            for country in [c for c, (value, _) in current.items() if c not in values or values[c] != value]:
                value, since = current.pop(country)
                expected.append((pipeline, country, value, since, at))
            for country, value in values.items():
                current.setdefault(country, (value, at))
        expected += [(pipeline, country, value, since, None) for country, (value, since) in current.items()]
    assert sorted(map(tuple, versions), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_versions_of_landed_pages(spark, request, tmp_path, data):
    d = request.getfixturevalue(data)
    place = str(tmp_path / "versions")
    versions = G.gdp_value_versions(spark, d, place)
    pages = indicators.landed(G.read_table(spark, d, "web_responses"), indicators.GDP_PAGE)
    check_versions(indicators.refine_gdp_rows(indicators.extract_gdp_rows(pages)).collect(), versions.collect())
    with pytest.raises(AnalysisException):
        G.gdp_value_versions(spark, d, place)


def test_versions_answer_for_any_time(spark):
    rng = random.Random(5)
    day = dt.datetime(2024, 1, 1)
    rows = [(page, page % 2, day + dt.timedelta(days=page // 3), i, rng.choice(["A", "B", "C D", "C\u00a0D"]), rng.choice([None, 1.0, 2.0]))
            for page in range(40) for i in range(3)]
    refined = spark.createDataFrame(rows, REFINED)
    versions = G.value_versions(refined)
    check_versions(refined.collect(), versions.collect())
    for days in (-1, 0, 5, 30):
        moment = day + dt.timedelta(days=days, hours=1)
        last = {p: [values for at, values in pages if at <= moment][-1:] for p, pages in pages_of(refined.collect()).items()}
        got = {(r.pipeline_id, r.country): r.gdp_usd_billion for r in G.values_at(versions, ntz_literal(moment)).collect()}
        assert got == {(p, country): value for p, found in last.items() for values in found for country, value in values.items()}


def test_sources_side_by_side(spark, sf001):
    cells = [(1, "World", "9", "2024", "9", "2024", "9", "2024"), (2, "Andor[n 1]", "2,000", "[n 2]2024", "1,000", " 2023 ", "—", "—"),
             (3, "Belcal", "5", "2024", "—", "20234", "x", ""), (4, "Ostia", "-10", "2024", "10", "2024", "10", "2024"), (5, "[a]", "1", "2024", "1", "2024", "1", "2024")]
    extract = spark.createDataFrame([(7, *c) for c in cells], "pipeline_id long, row_ordinal int, country string, "
                                    "imf_forecast string, imf_year string, wb_forecast string, wb_year string, un_forecast string, un_year string")
    assert [tuple(r)[1:] for r in G.compare_sources(extract).orderBy("row_ordinal").collect()] == [
        (2, "Andor", 2.0, 2024, 1.0, 2023, None, None, 100.0), (3, "Belcal", 0.01, 2024, None, None, None, None, None),
        (4, "Ostia", -0.01, 2024, 0.01, 2024, 0.01, 2024, None)]
    current = {(r.pipeline_id, r.row_ordinal): (r.country, r.gdp_usd_billion) for r in indicators.current_snapshots(G.read_table(spark, sf001, "web_responses")).collect()}
    assert {(r.pipeline_id, r.row_ordinal): (r.country, r.imf_gdp) for r in G.gdp_source_comparison(spark, sf001).collect()} == current
