"""Indicator ETL over landed HTTP responses: GDP table extraction and refinement, region
membership, the current snapshot of each pipeline, and the threshold and regional top-5 reports.

Every page is processed inside the JVM with regular expressions and higher-order array functions;
only small per-pipeline selections (which page is the latest) are aggregated and joined back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.html import (first_table_with_class, inner_text, open_tag, row_cells, table_rows,
                                    without_scripts)
from tessera.functions.parse import (clean_name, is_readable_grouped_int,
                                     parse_grouped_int, rescale_round, round_half_up, url_path,
                                     url_query_param)
from tessera.functions.text import trim_ws
from tessera.operators.ranking import top_n_per_group
from tessera.operators.sequence import last_value_in_order
from tessera.session import checkpoint_root, new_work_dir
from tessera.sources.columnar import column_schema, columns_of_rows, rows_of_columns
from tessera.sources.sinks import write_if_absent, write_json_lines, write_parquet
from tessera.sources.tables import read_table

GDP_PAGE = "/wiki/Economies_by_nominal_GDP"
REGION_PAGE = "/regions/list.html"
COUNTRY_API = "/api/v1/countries"
INDICATOR_API = "/api/v1/NGDPD"

# Columns of the extracted GDP table after the country cell: IMF, World Bank and United Nations
# value and year cells, in page order.
GDP_CELLS = ["imf_forecast", "imf_year", "wb_forecast", "wb_year", "un_forecast", "un_year"]
EXTRACT_COLUMNS = ["response_id", "pipeline_id", "row_ordinal", "country"] + GDP_CELLS

EXTRACT_SCHEMA = ("response_id bigint, pipeline_id bigint, row_ordinal int, country string, "
                  + ", ".join(f"{c} string" for c in GDP_CELLS))


# ---------------------------------------------------------------------------------------------
# Landed responses
# ---------------------------------------------------------------------------------------------

def landed(responses: DataFrame, path_suffix: str) -> DataFrame:
    """Usable responses (status exactly 200) of one endpoint."""
    return responses.filter((F.col("status") == 200) & url_path(F.col("url")).endswith(path_suffix))


def response_status_report(responses: DataFrame) -> DataFrame:
    """Responses per endpoint and status, with empty bodies; only status 200 is usable."""
    return (responses.groupBy(url_path(F.col("url")).alias("endpoint"), F.col("status"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("body") == "").alias("empty_bodies"))
            .withColumn("usable", F.col("status") == 200))


# ---------------------------------------------------------------------------------------------
# GDP table
# ---------------------------------------------------------------------------------------------

def gdp_page_rows(body: Column) -> Column:
    """Rows of a page's first ``wikitable`` as an array of structs with raw cell text.

    Scripts and comments are removed first (they may hold decoy tables); the first two rows are
    headers; later rows with ``td`` cells are numbered from 1; a colspan cell fills each column it
    spans. A table that never closes yields nothing.
    """
    rows = F.slice(table_rows(first_table_with_class(without_scripts(body), "wikitable")), 3, 1 << 30)
    cells = F.transform(F.filter(rows, lambda r: r.rlike(r"(?i)<td\b")), lambda r: row_cells(r))
    return F.transform(cells, lambda c, i: F.struct(
        (i + 1).cast("int").alias("row_ordinal"), F.get(c, F.lit(0)).alias("country"),
        *[F.get(c, F.lit(k + 1)).alias(name) for k, name in enumerate(GDP_CELLS)]))


def extract_gdp_rows(pages: DataFrame) -> DataFrame:
    """``gdp_page_rows`` of each page as rows. ``requested_at`` is kept for page selection."""
    return (pages.select("response_id", "pipeline_id", "requested_at", F.explode(gdp_page_rows(F.col("body"))).alias("r"))
            .select("response_id", "pipeline_id", "requested_at", "r.*"))


def refine_gdp_rows(extract: DataFrame) -> DataFrame:
    """Transform stage: drop the world-total row, clean names, read values in millions and convert
    them to billions rounded half up to 2 places. Unreadable values become null; rows left
    without a name are dropped (``malformed_gdp_rows`` reports both)."""
    value = rescale_round(parse_grouped_int(F.col("imf_forecast"))).cast("double")
    return (extract.filter(F.col("row_ordinal") != 1)
            .withColumn("country", clean_name(F.col("country")))
            .filter(F.col("country") != "")
            .select("response_id", "pipeline_id", "requested_at", "row_ordinal", "country",
                    value.alias("gdp_usd_billion")))


def malformed_gdp_rows(extract: DataFrame) -> DataFrame:
    """Extract rows after the total row that lack a name or carry an unreadable value."""
    name = F.coalesce(clean_name(F.col("country")), F.lit(""))
    readable = F.coalesce(is_readable_grouped_int(F.col("imf_forecast")), F.lit(False))
    reason = (F.when(name == "", F.lit("missing_name"))
              .when(~readable, F.lit("unreadable_value")))
    return (extract.filter(F.col("row_ordinal") != 1)
            .select("response_id", "row_ordinal", "country", "imf_forecast", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def latest_per_pipeline(pages: DataFrame, parsed: Column, usable) -> DataFrame:
    """Each pipeline's latest page (requested_at, then response_id) whose parsed array has a
    ``usable`` element, with that array exploded into ``r``. Every page is parsed once, and each
    task forwards one page per pipeline."""
    read = pages.select("pipeline_id", "response_id", "requested_at", parsed.alias("parsed"))
    order = F.when(F.exists("parsed", usable), F.struct("requested_at", "response_id"))
    latest = read.groupBy("pipeline_id").agg(F.max_by(F.struct("response_id", "requested_at", "parsed"), order).alias("page"))
    return latest.select("page.response_id", "pipeline_id", "page.requested_at", F.explode("page.parsed").alias("r"))


def latest_extract(responses: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Raw rows of each pipeline's latest GDP page, requested by ``as_of``, that yields refined rows."""
    pages = landed(responses, GDP_PAGE)
    if as_of is not None:
        pages = pages.filter(F.col("requested_at") <= as_of)
    return latest_per_pipeline(pages, gdp_page_rows(F.col("body")),
                               lambda r: (r["row_ordinal"] != 1) & (clean_name(r["country"]) != "")
                               ).select("response_id", "pipeline_id", "requested_at", "r.*")


def current_snapshots(responses: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each pipeline's current snapshot: refined rows of its latest GDP page that yields rows.
    Adds ``loaded_at``, the chosen page's request time."""
    return refine_gdp_rows(latest_extract(responses, as_of)).withColumn("loaded_at", F.col("requested_at"))


# ---------------------------------------------------------------------------------------------
# Region membership
# ---------------------------------------------------------------------------------------------

def repair_member(line: Column) -> Column:
    """Repair one scraped member line (CR dropped, no-break spaces and dots between letters become
    spaces, other no-break spaces removed or turned into spaces, then trimmed)."""
    out = F.regexp_replace(line, "\r", "")
    out = F.regexp_replace(out, "(?<=[A-Za-z])\u00a0\u00a0(?=[A-Za-z])", " ")
    out = F.regexp_replace(out, r"(?<=[A-Za-z])\.(?=[A-Za-z])", " ")
    out = F.regexp_replace(out, "\u00a0\u00a0", "")
    out = F.regexp_replace(out, "\u00a0", " ")
    return trim_ws(out)


def page_regions(body: Column) -> Column:
    """(region, members) pairs of a region page.

    Inside the ``fancy`` div's table, the n-th heading row pairs with the n-th row of ``<p>``
    elements; unpaired rows drop out. A heading that repeats keeps its last list. All of it is
    array work within the page's row, so no shuffle is needed until the final distinct.
    """
    fancy = F.regexp_extract(without_scripts(body), rf"(?is){open_tag('div', 'fancy')}(.*)", 1)
    table = F.regexp_extract(fancy, r"(?is)<table\b[^>]*>(.*?)(?:</table\s*>|$)", 1)
    rows = table_rows(table)
    headings = F.transform(
        F.filter(rows, lambda r: r.rlike(r"(?i)<th\b")),
        lambda r: F.regexp_replace(inner_text(F.regexp_extract(r, r"(?is)<th\b[^>]*>(.*?)(?:</th\s*>|$)", 1)),
                                   "[\r\n\u00a0]", ""))
    member_rows = F.transform(
        F.filter(rows, lambda r: r.rlike(r"(?i)<p\b")),
        lambda r: F.filter(
            F.transform(
                F.flatten(F.transform(
                    F.regexp_extract_all(r, F.lit(r"(?is)<p\b[^>]*>(.*?)(?=</p\s*>|<p\b|</td\s*>|</tr\s*>|$)"), 1),
                    lambda p: F.split(inner_text(p), "\n"))),
                repair_member),
            lambda m: m != ""))
    pairs = F.filter(F.arrays_zip(headings.alias("region"), member_rows.alias("members")),
                     lambda p: p["region"].isNotNull() & p["members"].isNotNull())
    # The array of one element holds the pairs, so that they are computed once.
    return F.transform(F.array(pairs), lambda all_pairs: F.filter(all_pairs, lambda p, i: ~F.exists(
        F.slice(all_pairs, i + 2, 1 << 30), lambda q: q["region"] == p["region"])))[0]


def member_rows_of(pages: DataFrame) -> DataFrame:
    return pages.select("response_id", "pipeline_id", "requested_at", F.col("r.region").alias("region"),
                        F.explode(F.array_distinct("r.members")).alias("country"))


def extract_membership(pages: DataFrame) -> DataFrame:
    """(region, member) rows of each region page."""
    return member_rows_of(pages.select("response_id", "pipeline_id", "requested_at", F.explode(page_regions(F.col("body"))).alias("r")))


def current_membership(responses: DataFrame) -> DataFrame:
    """Membership rows of each pipeline's latest region page that yields rows."""
    return member_rows_of(latest_per_pipeline(landed(responses, REGION_PAGE), page_regions(F.col("body")), lambda r: F.size(r["members"]) > 0))


def regional_members(responses: DataFrame) -> DataFrame:
    """Current snapshot rows joined to current membership on exactly equal country text.

    Regions overlap, so a country can count in several; unmatched names drop out.
    """
    snap = current_snapshots(responses).select("pipeline_id", "row_ordinal", "country", "gdp_usd_billion")
    members = current_membership(responses).select("pipeline_id", "region", "country")
    return snap.join(members, ["pipeline_id", "country"])


def rank_region_members(joined: DataFrame, n: int = 5, zero_fill: bool = False) -> DataFrame:
    """Top-n members of each (pipeline, region) by value descending (nulls last, or nulls as 0),
    ties by country then page position."""
    if zero_fill:
        joined = joined.withColumn("gdp_usd_billion", F.coalesce(F.col("gdp_usd_billion"), F.lit(0.0)))
    order = [F.col("gdp_usd_billion").desc_nulls_last(), F.col("country").asc(), F.col("row_ordinal").asc()]
    return top_n_per_group(joined, ["pipeline_id", "region"], order, n)


def top_n_average(ranked: DataFrame) -> DataFrame:
    """Mean of the ranked values per group in decimal arithmetic, rounded half up to 2 places;
    nulls stay out of the mean, and an all-null group gives null."""
    return (ranked.groupBy("pipeline_id", "region")
            .agg(F.round(F.avg(F.col("gdp_usd_billion").cast("decimal(20,2)")), 2).cast("double").alias("top5_avg")))


# ---------------------------------------------------------------------------------------------
# Indicator API
# ---------------------------------------------------------------------------------------------

INDICATOR_JSON = "struct<values: map<string, map<string, map<string, double>>>>"
COUNTRY_JSON = "struct<countries: map<string, struct<label: string>>>"


def indicator_value_rows(responses: DataFrame, label_window_seconds: int = 60) -> DataFrame:
    """Flatten indicator API responses to (code, country label, year, value).

    Labels come from the same pipeline's latest parsable country-list response requested no
    later than ``label_window_seconds`` after the indicator response. That as-of match is a forward
    fill over response metadata sorted within each pipeline (no pairs are formed, and a pipeline
    with very many responses spans several tasks), then one equi-join brings in the chosen label
    map. Codes without a label (aggregates) drop out.
    """
    ind = (landed(responses, INDICATOR_API)
           .withColumn("year", url_query_param(F.col("url"), "periods"))
           .filter(F.col("year").rlike(r"^\d{4}$"))
           .withColumn("parsed", F.from_json("body", INDICATOR_JSON))
           .filter(F.col("parsed.values").isNotNull()))
    labels = (landed(responses, COUNTRY_API)
              .withColumn("parsed", F.from_json("body", COUNTRY_JSON))
              .filter(F.col("parsed.countries").isNotNull()))
    events = (ind.select("pipeline_id", "response_id", F.lit(None).cast("bigint").alias("label_id"),
                         F.col("requested_at").alias("t"), F.lit(1).alias("kind"))
              .unionByName(labels.select("pipeline_id", F.lit(None).cast("bigint").alias("response_id"),
                                         F.col("response_id").alias("label_id"),
                                         F.timestamp_add("SECOND", F.lit(-label_window_seconds), F.col("requested_at")).alias("t"),
                                         F.lit(0).alias("kind"))))
    matched = (last_value_in_order(events, ["pipeline_id"], ["t", "kind", "label_id", "response_id"],
                                   "label_id", "chosen_label")
               .filter((F.col("kind") == 1) & F.col("chosen_label").isNotNull())
               .select("response_id", F.col("chosen_label").alias("label_id")))
    label_maps = labels.select(F.col("response_id").alias("label_id"), F.col("parsed.countries").alias("labels"))
    per_response = (ind.join(matched, "response_id").join(label_maps, "label_id")
                    .select("response_id", "pipeline_id", "requested_at", "year", "labels",
                            F.explode(F.coalesce(F.col("parsed.values")["NGDPD"],
                                                 F.create_map().cast("map<string,map<string,double>>"))).alias("code", "years")))
    return (per_response
            .withColumn("country", F.col("labels")[F.col("code")]["label"])
            .filter(F.col("country").isNotNull())
            .select("response_id", "pipeline_id", "requested_at", "code", "country", "year",
                    round_half_up(F.col("years")[F.col("year")]).alias("gdp_usd_billion")))


def indicator_values(responses: DataFrame, label_window_seconds: int = 60) -> DataFrame:
    """(response_id, pipeline_id, code, country, year, gdp_usd_billion) of every indicator response."""
    return indicator_value_rows(responses, label_window_seconds).drop("requested_at")


# ---------------------------------------------------------------------------------------------
# Queries: (spark, tables_dir) -> DataFrame
# ---------------------------------------------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_responses")


def gdp_extract_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw GDP table rows of every landed page. The extract is stored unchanged as JSON lines
    (non-ASCII intact) so the transform can run on its own, and is returned as read back."""
    extract = extract_gdp_rows(landed(_responses(spark, tables_dir), GDP_PAGE)).select(*EXTRACT_COLUMNS)
    path = new_work_dir(spark, "gdp_raw_extract")
    write_json_lines(extract, path)
    return spark.read.schema(EXTRACT_SCHEMA).json(path)


def gdp_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined GDP rows of every landed page; also writes the refined table sorted by value
    (descending, nulls last) and the rejected rows beside it. The pages are parsed once: the raw
    rows are written and both outputs are derived from them."""
    root = new_work_dir(spark, "gdp_refine")
    extract = extract_gdp_rows(landed(_responses(spark, tables_dir), GDP_PAGE))
    write_parquet(extract, f"{root}/extract")
    extract = spark.read.parquet(f"{root}/extract")
    refined = refine_gdp_rows(extract).drop("requested_at")
    write_parquet(refined.orderBy(F.col("gdp_usd_billion").desc_nulls_last(), "response_id", "row_ordinal"),
                  f"{root}/refined")
    write_parquet(malformed_gdp_rows(extract), f"{root}/rejects")
    return spark.read.parquet(f"{root}/refined")


def store_gdp_extracts(responses: DataFrame, path: str) -> None:
    """Store the raw GDP table of every landed page column by column, one JSON record per page. Pages
    without rows leave no record. Fails if something is stored at ``path``."""
    pages = landed(responses, GDP_PAGE).select("response_id", "pipeline_id", "requested_at", gdp_page_rows(F.col("body")).alias("rows"))
    extracts = pages.filter(F.size("rows") > 0).withColumn("table", columns_of_rows(F.col("rows"), ["country", *GDP_CELLS]))
    write_json_lines(extracts.drop("rows"), path)


def transform_stored_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Refined GDP rows from the stored extracts alone."""
    names = ["country", *GDP_CELLS]
    stored = spark.read.schema(f"response_id bigint, pipeline_id bigint, requested_at timestamp_ntz, table {column_schema(names)}").json(path)
    rows = (stored.select("response_id", "pipeline_id", "requested_at", F.explode(rows_of_columns(F.col("table"), names)).alias("r"))
            .select("response_id", "pipeline_id", "requested_at", (F.col("r.row_index") + 1).alias("row_ordinal"), *[f"r.{n}" for n in names]))
    return refine_gdp_rows(rows).drop("requested_at")


def gdp_stored_transform(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Store the raw extract of every landed GDP page at ``destination`` (by default a new folder) and
    run the transform from there, so that it can be repeated without the pages."""
    path = destination or new_work_dir(spark, "gdp_stored_extracts")
    store_gdp_extracts(_responses(spark, tables_dir), path)
    return transform_stored_extracts(spark, path)


def gdp_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_gdp_rows(extract_gdp_rows(landed(_responses(spark, tables_dir), GDP_PAGE)))


def over_threshold(snapshot: DataFrame, threshold: float = 100.0, inclusive: bool = True) -> DataFrame:
    """Snapshot rows at (or strictly over) the threshold, positioned by value descending."""
    v = F.col("gdp_usd_billion")
    passed = snapshot.filter(v >= threshold if inclusive else v > threshold)
    order = [v.desc(), F.col("country").asc(), F.col("row_ordinal").asc()]
    return (passed.withColumn("position", F.row_number().over(Window.partitionBy("pipeline_id").orderBy(*order)))
            .select("pipeline_id", "position", "country", "gdp_usd_billion"))


def gdp_over_threshold(spark: SparkSession, tables_dir: str, threshold: float = 100.0,
                       inclusive: bool = True) -> DataFrame:
    return over_threshold(current_snapshots(_responses(spark, tables_dir)), threshold, inclusive)


def gdp_count_over_threshold(spark: SparkSession, tables_dir: str, threshold: float = 100.0) -> DataFrame:
    snap = current_snapshots(_responses(spark, tables_dir))
    return (snap.groupBy("pipeline_id")
            .agg(F.count_if(F.col("gdp_usd_billion") >= threshold).alias("economies"),
                 F.count(F.lit(1)).alias("snapshot_rows")))


def region_membership_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region, member) rows of every landed region page. The membership is also kept as a bridge
    table, written only when none is stored yet for this input."""
    rows = (extract_membership(landed(_responses(spark, tables_dir), REGION_PAGE))
            .select("response_id", "pipeline_id", "region", "country").distinct())
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:16]
    write_if_absent(rows, f"{checkpoint_root(spark)}/tessera/tables/region_membership/{key}")
    return rows


def region_top5_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GDP of each region's five largest economies per pipeline, nulls left out of the mean."""
    return top_n_average(rank_region_members(regional_members(_responses(spark, tables_dir))))


def region_top5_average_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As region_top5_average, but a missing value counts as zero and lowers small groups' means."""
    return top_n_average(rank_region_members(regional_members(_responses(spark, tables_dir)), zero_fill=True))


def region_top5_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = rank_region_members(regional_members(_responses(spark, tables_dir)))
    return ranked.select("pipeline_id", "region", F.col("rank").cast("int"), "country", "gdp_usd_billion")


def region_member_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted (country, value) list per region; a region lists at most the economies of one page."""
    joined = regional_members(_responses(spark, tables_dir))
    return (joined.groupBy("pipeline_id", "region")
            .agg(F.sort_array(F.collect_list(F.struct("country", "gdp_usd_billion"))).alias("members"),
                 F.count(F.lit(1)).alias("member_count")))


def indicator_api_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_values(_responses(spark, tables_dir))


def response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_status_report(_responses(spark, tables_dir))



RESPONSE_STATUS_SQL = """
SELECT regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)?([^?#]*)', 1) AS endpoint, status,
       count(*)::BIGINT AS responses, count(*) FILTER (WHERE body = '')::BIGINT AS empty_bodies,
       status = 200 AS usable
FROM web_responses GROUP BY 1, 2
"""
