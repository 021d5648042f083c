"""Word count over a folder of text files, and the sum of earlier ``word<TAB>count`` outputs.

Tokens are white-space separated and keep case and attached punctuation. Counting is one
``groupBy`` with partial aggregation, so very frequent words are combined inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import split_ws, trim_ws
from tessera.session import new_work_dir
from tessera.sources.sinks import write_sorted_lines
from tessera.sources.tables import read_table

BOOKS_PREFIX = "/data/books/"
COUNTS_PREFIX = "/data/wc/"


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.filter(F.col("path").startswith(prefix))


def word_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """(word, n) for every white-space token; empty and blank lines add nothing."""
    return (lines.select(F.explode(split_ws(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def keyed_count_sums(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Sum ``key<TAB>count`` lines by key. A line splits at its first tab; lines without a tab or
    whose trimmed count is not a signed ASCII integer are skipped, nothing else is lost."""
    line = F.col(text_col)
    tab = F.instr(line, "\t")
    rest = trim_ws(F.substring(line, tab + 1, 1 << 30))
    parsed = (lines.filter(tab > 0)
              .select(F.substring(line, F.lit(1), tab - 1).alias("word"),
                      F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("bigint")).alias("count"))
              .filter(F.col("count").isNotNull()))
    return parsed.groupBy("word").agg(F.sum("count").alias("n"))


def top_n_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent words (ties by word in code point order), ranked from 1.

    ``limit`` after ``orderBy`` plans a per-task top-n and a final merge; the rank window then runs
    over at most n rows.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).alias("rank"),
                      "word", "n")


def keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each path that best set it apart: occurrences times
    ln(1 + paths / paths that hold the word), to 6 decimals; ties by word in code point order."""
    counts = (lines.select("path", F.explode(split_ws(F.col("line"))).alias("word"))
              .groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    total = counts.agg(F.count_distinct("path")).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log1p(total / F.col("books")), 6))
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.col("score").desc(), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= n).select("path", "rank", "word", "n", "books", "score")


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each book apart from the others."""
    return keywords(lines_under(read_table(spark, tables_dir, "text_lines"), BOOKS_PREFIX))


def word_count(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """The word-count job over the books folder: counts written as ``word<TAB>n`` lines sorted by
    word to ``destination`` (by default a new folder), failing if it exists; returns them as written."""
    counts = word_counts(lines_under(read_table(spark, tables_dir, "text_lines"), BOOKS_PREFIX))
    out = destination or new_work_dir(spark, "word_count")
    write_sorted_lines(counts.select("word", F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value")),
                       out, [F.col("word")])
    return spark.read.text(out).select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"))


def sum_keyed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_count_sums(lines_under(read_table(spark, tables_dir, "text_lines"), COUNTS_PREFIX))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_n_words(word_counts(lines_under(read_table(spark, tables_dir, "text_lines"), BOOKS_PREFIX)))


# White space as RE2 (DuckDB) spells it: Unicode White_Space plus U+001C..U+001F.
_WS_RE2 = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(line, '{_WS_RE2}+')) AS word
      FROM text_lines WHERE starts_with(path, '{BOOKS_PREFIX}')) t
WHERE word <> ''
GROUP BY word
"""

BOOK_KEYWORDS_SQL = f"""
WITH w AS (
  SELECT path, word, count(*) AS n
  FROM (SELECT path, unnest(regexp_split_to_array(line, '{_WS_RE2}+')) AS word
        FROM text_lines WHERE starts_with(path, '{BOOKS_PREFIX}')) t
  WHERE word <> '' GROUP BY ALL
), s AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS books FROM w
), r AS (
  SELECT *, round(n * ln(1 + (SELECT count(DISTINCT path) FROM w) / books), 6) AS score FROM s
)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY score DESC, word))::INTEGER AS rank, word, n, books, score
FROM r QUALIFY rank <= 10
"""

SUM_KEYED_COUNTS_SQL = f"""
WITH t AS (
  SELECT line, instr(line, chr(9)) AS p FROM text_lines WHERE starts_with(path, '{COUNTS_PREFIX}')
), k AS (
  SELECT substr(line, 1, p - 1) AS word,
         regexp_replace(substr(line, p + 1), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS rest
  FROM t WHERE p > 0
)
SELECT word, sum(TRY_CAST(rest AS BIGINT))::BIGINT AS n
FROM k
WHERE regexp_full_match(rest, '[+-]?[0-9]+') AND TRY_CAST(rest AS BIGINT) IS NOT NULL
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM ({WORD_COUNT_SQL}) c
ORDER BY n DESC, word
LIMIT 100
"""
