"""App-store reviews: landed JSON pages flattened to records, keyword extraction, per-class top
keywords and the terms that positive and negative reviews share too evenly.

Pages are parsed with ``from_json`` inside the JVM; pages whose body does not parse are
quarantined instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parse import iso_ntz
from tessera.functions.text import letter_runs
from tessera.operators.udf import count_terms
from tessera.plans.posts import excluded_terms, gap_threshold, top_terms
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

REVIEW_JSON = ("array<struct<reviewId: string, userName: string, content: string, score: int, "
               "thumbsUpCount: bigint, reviewCreatedVersion: string, at: string, replyContent: string>>")
REVIEW_CLASSES = ("positive", "neutral", "negative")


def rating_class(score: Column) -> Column:
    """5 is positive, 3-4 neutral, 1-2 negative, anything else null."""
    return (F.when(score == 5, F.lit("positive"))
            .when(score.isin(3, 4), F.lit("neutral"))
            .when(score.isin(1, 2), F.lit("negative")))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their ``reviews``, null unless the whole body is one JSON array.

    Parsers stop at the end of the first value. Read as an object's field, only a closing brace or a
    further field can follow the array unnoticed, and neither can as an array's single element.
    """
    body = F.col("body")
    wrapped = F.from_json(F.concat(F.lit('{"reviews":'), body, F.lit("}")), f"struct<reviews: {REVIEW_JSON}>")["reviews"]
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return pages.withColumn("reviews", F.when(alone, wrapped))


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON array of reviews (for example truncated)."""
    return parsed_pages(pages).filter(F.col("reviews").isNull()).drop("reviews")


def review_rows(pages: DataFrame) -> DataFrame:
    """One row per array element of every parsable page, with its 1-based position."""
    return (parsed_pages(pages).filter(F.col("reviews").isNotNull())
            .select("page_id", "app_id", F.posexplode("reviews").alias("pos", "r"))
            .select("page_id", "app_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("r.reviewId").alias("review_id"), F.col("r.content").alias("content"),
                    F.col("r.score").alias("score"), F.col("r.reviewCreatedVersion").alias("app_version"),
                    iso_ntz(F.col("r.at")).alias("at"), rating_class(F.col("r.score")).alias("polarity")))


def product_name(app_id: Column) -> Column:
    """NAME of an app id shaped a.NAME.b; '' otherwise."""
    return F.regexp_extract(app_id, r"^[^.]+\.([^.]+)\.[^.]+$", 1)


def product_names(apps: DataFrame) -> DataFrame:
    """The distinct product names among the app ids."""
    return apps.select(product_name(F.col("app_id")).alias("name")).filter("name <> ''").distinct()


def review_tokens(records: DataFrame, stop_words: Sequence[str], tokenize: Callable[[Column], Column] = letter_runs) -> DataFrame:
    """Tokens of each review minus exact stop words. ``tokenize`` turns the content into an array."""
    tokens = tokenize(F.col("content"))
    kept = F.filter(tokens, lambda t: ~t.isin(sorted(set(stop_words)))) if stop_words else tokens
    return records.select("page_id", "position", "polarity", F.md5("content").alias("content_key"), kept.alias("keywords"))


def review_keyword_lists(records: DataFrame, stop_words: Sequence[str], names: DataFrame | None = None,
                         tokenize: Callable[[Column], Column] = letter_runs) -> DataFrame:
    """Tokens of each review minus exact stop words and product names, by default those of the
    records' apps. Names are looked up with a join, so there may be any number of them."""
    tokens = review_tokens(records, stop_words, tokenize)
    named = (tokens.select("content_key", F.explode(F.array_distinct("keywords")).alias("name"))
             .join(names or product_names(records), "name", "left_semi")
             .groupBy("content_key").agg(F.collect_set("name").alias("named")))
    return (tokens.join(named, "content_key", "left")
            .select("page_id", "position", "polarity", F.when(F.col("named").isNull(), F.col("keywords")).otherwise(
                F.filter("keywords", lambda t: ~F.array_contains("named", t))).alias("keywords")))


def keyword_counts(keywords: DataFrame) -> DataFrame:
    """(class, term, n) over reviews with a polarity; repeated reviews count each time."""
    return (keywords.filter(F.col("polarity").isNotNull())
            .select(F.col("polarity").alias("class"), F.explode("keywords").alias("term"))
            .groupBy("class", "term").agg(F.count(F.lit(1)).alias("n")))


def particle_free_words(text: str) -> list[str]:
    """Runs of letters; a run of two or more loses a final Korean particle or polite ending."""
    return [w[:-1] if len(w) > 1 and w[-1] in "은는이가을를요" else w for w in regex.findall(r"\p{L}+", text)]


def vocabulary_counts(records: DataFrame, tokenize: Callable[[str], Iterable[str]], stop_list: DataFrame) -> DataFrame:
    """(class, term, n, reviews): occurrences of each term in each polarity class, and the reviews that
    hold it, without the terms equal to a ``word`` of ``stop_list``.

    Terms are counted first and looked up in the stop list once each, so the list may be of any size.
    """
    counted = count_terms(records.filter(F.col("polarity").isNotNull()).select("polarity", "content"), "content", tokenize, "terms")
    return (counted.select(F.col("polarity").alias("class"), F.explode("terms").alias("term", "times"))
            .groupBy("class", "term").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("reviews"))
            .join(stop_list.select(F.col("word").alias("term")), "term", "left_anti").select("class", "term", "n", "reviews"))


def distinctive_review_terms(top: DataFrame, k: float = 1.0) -> DataFrame:
    """Each class's top terms minus the positive/negative shared terms whose weight gap is at or
    below mean + k population deviations (applied to all three classes)."""
    pos = top.filter(F.col("class") == "positive").select("term", F.col("weight").alias("wp"))
    neg = top.filter(F.col("class") == "negative").select("term", F.col("weight").alias("wn"))
    gaps = pos.join(neg, "term").select("term", F.abs(F.col("wp") - F.col("wn")).alias("gap"))
    excluded = excluded_terms(gaps, gap_threshold(gaps, k, "gap"), "gap")
    return top.join(excluded, "term", "left_anti").select("class", "term", "weight")


def each_review_once(records: DataFrame, *fields: str) -> DataFrame:
    """``fields`` of every review: a repeated review_id keeps its occurrence with the smallest
    (page_id, position), and reviews without an id are all kept."""
    own = [F.when(F.col("review_id").isNull(), F.col(c)).alias(f"own_{c}") for c in ("page_id", "position")]
    return (records.groupBy("review_id", *own).agg(F.min_by(F.struct(*fields), F.struct("page_id", "position")).alias("r"))
            .select("r.*"))


def complaint_trend(records: DataFrame, weeks: int = 4) -> DataFrame:
    """Per app and week (from Monday) with a review: its reviews, the negative ones and their share, and
    the share over the last ``weeks`` calendar weeks. Weeks without reviews add nothing to that share,
    and older ones do not take their place."""
    weekly = (each_review_once(records, "app_id", "at", "polarity").filter("at IS NOT NULL AND polarity IS NOT NULL")
              .groupBy("app_id", F.date_trunc("week", "at").cast("date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("polarity") == "negative").alias("negative_reviews")))
    trailing = Window.partitionBy("app_id").orderBy(F.unix_date("week_start")).rangeBetween(-7 * (weeks - 1), Window.currentRow)
    return weekly.select("*", (F.col("negative_reviews") / F.col("reviews")).alias("negative_share"),
                         (F.sum("negative_reviews").over(trailing) / F.sum("reviews").over(trailing)).alias("trailing_share"))


def version_scores(records: DataFrame) -> DataFrame:
    """Review count, mean score and first/last time per (app, version), each review once."""
    return (each_review_once(records, "app_id", "app_version", "score", "at").groupBy("app_id", "app_version")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"),
                 F.min("at").alias("first_at"), F.max("at").alias("last_at")))


# ---------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------

DEFAULT_STOP_WORDS: list[str] = []


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_rows(read_table(spark, tables_dir, "review_pages"))


def review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened reviews of every page; pages that do not parse are written to a quarantine folder."""
    pages = read_table(spark, tables_dir, "review_pages")
    unparsable_pages(pages).write.parquet(new_work_dir(spark, "review_page_quarantine"))
    return review_rows(pages)


def review_page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review pages whose body is not a JSON array of reviews (for example truncated)."""
    return unparsable_pages(read_table(spark, tables_dir, "review_pages")).select(
        "page_id", "app_id", "fetched_at", F.length("body").alias("body_length"))


def review_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of every review."""
    names = product_names(read_table(spark, tables_dir, "review_pages"))
    return review_keyword_lists(_records(spark, tables_dir), DEFAULT_STOP_WORDS, names)


def _class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword counts per class. Product names go after counting, when each term is one row."""
    names = product_names(read_table(spark, tables_dir, "review_pages")).withColumnRenamed("name", "term")
    return keyword_counts(review_tokens(_records(spark, tables_dir), DEFAULT_STOP_WORDS)).join(names, "term", "left_anti")


def review_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most frequent keywords of each class with their weights."""
    return top_terms(_class_counts(spark, tables_dir), 200)


def review_distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole review job, written per class and returned as written."""
    result = distinctive_review_terms(top_terms(_class_counts(spark, tables_dir), 200))
    out = new_work_dir(spark, "review_distinctive_terms")
    result.write.partitionBy("class").parquet(out)
    return spark.read.parquet(out).select("class", "term", "weight")


def review_vocabulary(spark: SparkSession, tables_dir: str, tokenize: Callable[[str], Iterable[str]] = particle_free_words,
                      destination: str | None = None) -> DataFrame:
    """The review vocabulary job: reviews split by a caller's tokenizer, without the entries of the
    stop-word file and the product names, counted per class and written to ``destination`` (by
    default a new folder; an earlier table there is replaced). Returns the table as written."""
    names = product_names(read_table(spark, tables_dir, "review_pages")).withColumnRenamed("name", "word")
    stop_list = read_table(spark, tables_dir, "stop_words").select("word").unionByName(names)
    path = destination or new_work_dir(spark, "review_vocabulary")
    vocabulary_counts(_records(spark, tables_dir), tokenize, stop_list).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_complaint_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and trailing four-week share of negative reviews per app."""
    return complaint_trend(_records(spark, tables_dir))


def review_version_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_scores(_records(spark, tables_dir))
