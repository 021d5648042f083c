"""Sentiment vocabulary of labelled posts: cleaning, per-class term counts, top terms behind a
word cloud, and the terms that separate positive from negative posts.

One scan labels both classes; cleaning is one composed native expression; counting is one
shuffle on (class, term) with partial aggregation. The vocabulary table is written once and read
back by the gap, threshold and filter steps, which all stay distributed; single numbers such as a
class's largest count or the gap threshold enter other steps as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_post, extract_emoticons, remove_stopwords, split_ws
from tessera.operators.ranking import top_n_per_group
from tessera.operators.udf import map_chunks, map_column
from tessera.session import materialize, new_work_dir
from tessera.sources.tables import read_table

POST_FIELDS = "target int, ids bigint, date string, flag string, user string, text string"
CLASSES = ("positive", "negative")


def default_stop_words() -> list[str]:
    """Spark ML's English stop-word list (lower case)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Posts from a headerless CSV whose six fields are named by position."""
    return spark.read.schema(POST_FIELDS).option("header", "false").option("escape", '"').csv(path)


def polarity_class(target: Column) -> Column:
    """'positive' for target 4, 'negative' for target 0, null otherwise."""
    return F.when(target == 4, F.lit("positive")).when(target == 0, F.lit("negative"))


def labelled(posts: DataFrame) -> DataFrame:
    return posts.withColumn("class", polarity_class(F.col("target"))).filter(F.col("class").isNotNull())


def clean_posts(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Stop words removed first (so a stop word with punctuation attached survives), then cleaned."""
    return posts.select("ids", "target", clean_post(remove_stopwords(F.col("text"), list(stop_words))).alias("clean_text"))


def class_term_counts(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """(class, term, n): lower-cased tokens of the cleaned posts, appended emoticons included."""
    cleaned = clean_post(remove_stopwords(F.col("text"), list(stop_words)))
    return (labelled(posts)
            .select("class", F.explode(split_ws(F.lower(cleaned))).alias("term"))
            .groupBy("class", "term").agg(F.count(F.lit(1)).alias("n")))


def class_max(counts: DataFrame, cls: str) -> Column:
    """The largest count of one class, as a scalar subquery."""
    return counts.filter(F.col("class") == cls).agg(F.max("n")).scalar()


def top_terms(counts: DataFrame, n_top: int = 200, classes: Sequence[str] | None = None) -> DataFrame:
    """Top terms per class by count (ties by term), weighted against the class's largest count.

    The rank filter sits next to the window, so each task forwards at most ``n_top`` rows per
    class before the shuffle, although there are only two or three classes.
    """
    ranked = top_n_per_group(counts, ["class"], [F.col("n").desc(), F.col("term").asc()], n_top)
    if classes is not None:
        ranked = ranked.filter(F.col("class").isin(list(classes)))
    return ranked.select("class", F.col("rank").cast("int"), "term", "n",
                         (F.col("n") / F.max("n").over(Window.partitionBy("class"))).alias("weight"))


def term_gaps(counts: DataFrame) -> DataFrame:
    """Shared terms with counts p and n, |p - n| and |p / maxP - n / maxN|."""
    per_term = (counts.groupBy("term")
                .agg(F.sum(F.when(F.col("class") == "positive", F.col("n"))).alias("p"),
                     F.sum(F.when(F.col("class") == "negative", F.col("n"))).alias("n"))
                .filter(F.col("p").isNotNull() & F.col("n").isNotNull()))
    max_p, max_n = class_max(counts, "positive"), class_max(counts, "negative")
    return per_term.select("term", "p", "n", F.abs(F.col("p") - F.col("n")).alias("raw_gap"),
                           F.abs(F.col("p") / max_p - F.col("n") / max_n).alias("ratio_gap"))


def gap_threshold(gaps: DataFrame, k: float = 2.0, gap_col: str = "ratio_gap") -> DataFrame:
    """One row: shared terms, mean gap, population deviation, mean + k * deviation."""
    g = F.col(gap_col)
    return gaps.agg(F.count(F.lit(1)).alias("shared_terms"), F.avg(g).alias("mean_gap"),
                    F.stddev_pop(g).alias("sd_gap")).withColumn(
        "threshold", F.col("mean_gap") + F.lit(k) * F.col("sd_gap"))


def excluded_terms(gaps: DataFrame, threshold: DataFrame, gap_col: str = "ratio_gap") -> DataFrame:
    """Shared terms whose gap, rounded to 12 places, is at or below the rounded threshold.
    With no shared terms the threshold is null and nothing is excluded."""
    t = threshold.select(F.round("threshold", 12)).scalar()
    return gaps.filter(F.round(F.col(gap_col), 12) <= t).select("term")


def distinctive_terms(counts: DataFrame, k: float = 2.0) -> DataFrame:
    """Every term of each class except evenly shared ones and one-character terms; raw counts."""
    gaps = term_gaps(counts)
    excluded = excluded_terms(gaps, gap_threshold(gaps, k))
    return (counts.join(excluded, "term", "left_anti")
            .filter(F.length("term") > 1)
            .select("class", "term", "n"))


def shared_top_terms(top: DataFrame) -> DataFrame:
    pos = top.filter(F.col("class") == "positive").select("term", F.col("weight").alias("positive_weight"))
    neg = top.filter(F.col("class") == "negative").select("term", F.col("weight").alias("negative_weight"))
    return pos.join(neg, "term")


def exclusive_top_terms(top: DataFrame) -> DataFrame:
    """Terms in one class's top list and absent from the other's, both directions."""
    a, b = top.alias("a"), top.alias("b")
    return (a.join(b, (F.col("a.term") == F.col("b.term")) & (F.col("a.class") != F.col("b.class")), "left_anti")
            .select("class", "term", "n", "weight"))


def term_lookup(counts: DataFrame, terms: Sequence[str], classes: Sequence[str] = CLASSES) -> DataFrame:
    """Count and weight of chosen terms in each class; an absent term counts 0."""
    wanted = sorted({t.strip().lower() for t in terms})
    grid = (counts.sparkSession.createDataFrame([(c, t) for c in classes for t in wanted], "class string, term string"))
    maxima = counts.groupBy("class").agg(F.max("n").alias("max_n"))
    return (grid.join(counts, ["class", "term"], "left").join(F.broadcast(maxima), "class", "left")
            .select("class", "term", F.coalesce("n", F.lit(0)).alias("n"),
                     F.coalesce(F.col("n") / F.col("max_n"), F.lit(0.0)).alias("weight")))


def emoticon_counts(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Occurrences of each emoticon per class, from the text after stop-word removal."""
    return (labelled(posts)
            .select("class", F.explode(extract_emoticons(remove_stopwords(F.col("text"), list(stop_words)))).alias("emoticon"))
            .groupBy("class", "emoticon").agg(F.count(F.lit(1)).alias("n")))


def distinct_users(posts: DataFrame, log2_entries: int = 16) -> DataFrame:
    """Distinct users per class and overall, from one theta sketch per class: exact while a sketch
    holds every user, within 2% beyond that."""
    rows = (posts.select(polarity_class(F.col("target")).alias("class"), "user")
            .select(F.explode(F.array_compact(F.array(F.col("class"), F.lit("all")))).alias("class"), "user"))
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user", log2_entries))
    return rows.groupBy("class").agg(users.alias("users_approx"))


def reverse_lower() -> Callable[[str], str]:
    """The default per-value function: code points of the lower-cased text, reversed."""
    return lambda s: s.lower()[::-1]


# ---------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------

def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_posts")


def vocabulary(spark: SparkSession, tables_dir: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """The per-class term counts, written once and read back for the several steps that use it."""
    words = default_stop_words() if stop_words is None else stop_words
    return materialize(spark, class_term_counts(_posts(spark, tables_dir), words), "post_vocabulary")


def post_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_posts(_posts(spark, tables_dir), default_stop_words())


def post_class_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary(spark, tables_dir)


def post_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms(vocabulary(spark, tables_dir))


def post_term_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_gaps(vocabulary(spark, tables_dir))


def post_gap_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_threshold(term_gaps(vocabulary(spark, tables_dir)))


def post_distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary job: labelled posts to each class's distinctive terms, written per
    class and returned as written."""
    result = distinctive_terms(vocabulary(spark, tables_dir))
    out = new_work_dir(spark, "post_distinctive_terms")
    result.write.partitionBy("class").parquet(out)
    return spark.read.parquet(out).select("class", "term", "n")


def post_shared_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_top_terms(top_terms(vocabulary(spark, tables_dir)))


def post_exclusive_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exclusive_top_terms(top_terms(vocabulary(spark, tables_dir)))


DEFAULT_LOOKUP_TERMS = ["good", "bad", "love", "sad", "miss"]


def post_term_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_lookup(vocabulary(spark, tables_dir), DEFAULT_LOOKUP_TERMS)


def post_emoticon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emoticon_counts(_posts(spark, tables_dir), default_stop_words())


def post_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users(_posts(spark, tables_dir))


def post_text_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir).select("ids", "target", "text")
    return map_column(posts, "text", reverse_lower, "mapped")


def find_mentions(posts: pd.DataFrame) -> pd.DataFrame:
    """One row per mention in a chunk of posts: an @ directly followed by ASCII letters, digits or
    underscores, numbered from 1 within its text, in lower case."""
    found = posts.assign(mentioned=posts["text"].str.findall(r"@([A-Za-z0-9_]+)")).explode("mentioned").dropna(subset="mentioned")
    return found.assign(position=found.groupby(level=0).cumcount() + 1, mentioned=found["mentioned"].str.lower())[["ids", "user", "position", "mentioned"]]


def post_mentions(spark: SparkSession, tables_dir: str, find: Callable[[pd.DataFrame], pd.DataFrame] = find_mentions) -> DataFrame:
    """Who mentions whom: a caller's function applied to chunks of posts, each post giving any number of rows."""
    posts = _posts(spark, tables_dir).select("ids", "user", "text")
    return map_chunks(posts, find, "ids bigint, user string, position int, mentioned string")


POST_MENTIONS_SQL = """
SELECT ids, "user", generate_subscripts(found, 1)::INTEGER AS position, lower(unnest(found)) AS mentioned
FROM (SELECT ids, "user", regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1) AS found FROM sentiment_posts) t
"""
