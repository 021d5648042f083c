"""What the landed GDP pages say beyond one current figure: other sources' values, and past versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parse import clean_name, parse_grouped_int, rescale_round, strip_footnotes
from tessera.functions.text import trim_ws
from tessera.plans.indicators import GDP_PAGE, extract_gdp_rows, landed, latest_extract, refine_gdp_rows
from tessera.session import materialize, new_work_dir
from tessera.sources.tables import read_table

SOURCES = ["imf", "wb", "un"]


def _year(cell: Column) -> Column:
    text = trim_ws(strip_footnotes(cell))
    return F.when(text.rlike(r"^[0-9]{4}\z"), text).cast("int")


def compare_sources(extract: DataFrame) -> DataFrame:
    """Each economy's value and year by source, in billions, and by how many percent the largest value
    exceeds the smallest. The spread is null with fewer than two values or a smallest one not above 0."""
    figures = [column for s in SOURCES for column in (
        rescale_round(parse_grouped_int(F.col(f"{s}_forecast"))).cast("double").alias(f"{s}_gdp"), _year(F.col(f"{s}_year")).alias(f"{s}_year"))]
    values = [F.col(f"{s}_gdp") for s in SOURCES]
    low, high = F.least(*values), F.greatest(*values)
    several = sum((v.isNotNull().cast("int") for v in values), F.lit(0)) > 1
    return (extract.filter(F.col("row_ordinal") != 1).withColumn("country", clean_name(F.col("country"))).filter("country <> ''")
            .select("pipeline_id", "row_ordinal", "country", *figures)
            .withColumn("spread_pct", F.when(several & (low > 0), 100 * (high - low) / low)))


def value_versions(refined: DataFrame) -> DataFrame:
    """Every value of a country with the time from which and up to which the pages showed it.

    A version is a longest run of a pipeline's consecutive pages that list the country with the same
    value, a missing value being one of its own. ``valid_to`` is the time of the page after the run,
    null while the version is current. Of pages requested at one instant the highest id counts, and of
    a country's rows on a page the first.
    """
    page_key = ["pipeline_id", "requested_at", "response_id"]
    in_time = Window.partitionBy("pipeline_id").orderBy("requested_at")
    pages = (refined.groupBy("pipeline_id", "requested_at").agg(F.max("response_id").alias("response_id"))
             .select(*page_key, F.row_number().over(in_time).alias("page"), F.lead("requested_at").over(in_time).alias("next_at")))
    listed = (refined.groupBy(*page_key, F.translate("country", "\u00a0", " ").alias("country"))
              .agg(F.min_by("gdp_usd_billion", "row_ordinal").alias("gdp_usd_billion")).join(pages, page_key))
    by_page = Window.partitionBy("pipeline_id", "country").orderBy("page")
    continues = ((F.lag("page").over(by_page) == F.col("page") - 1)
                 & F.lag("gdp_usd_billion").over(by_page).eqNullSafe(F.col("gdp_usd_billion")))
    return (listed.withColumn("starts", F.when(continues, 0).otherwise(1))
            .withColumn("version", F.sum("starts").over(by_page))
            .groupBy("pipeline_id", "country", "version")
            .agg(F.max("gdp_usd_billion").alias("gdp_usd_billion"), F.min("requested_at").alias("valid_from"),
                 F.max_by("next_at", "page").alias("valid_to"))
            .drop("version"))


def values_at(versions: DataFrame, moment: Column) -> DataFrame:
    """The countries and values of each pipeline's last page requested at or before ``moment``."""
    return versions.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def gdp_source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMF, World Bank and United Nations figures of each pipeline's current GDP page, side by side."""
    return compare_sources(latest_extract(read_table(spark, tables_dir, "web_responses")))


def gdp_value_versions(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """The versioned GDP table of all landed pages, written to ``destination`` (by default a new
    folder), failing if it exists; returned as written. Each page is parsed once."""
    pages = landed(read_table(spark, tables_dir, "web_responses"), GDP_PAGE)
    refined = materialize(spark, refine_gdp_rows(extract_gdp_rows(pages)), "gdp_pages")
    out = destination or new_work_dir(spark, "gdp_value_versions")
    value_versions(refined).write.parquet(out)
    return spark.read.parquet(out)
