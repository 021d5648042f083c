"""Quality rules: a threshold table compiled into one projection over whole texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch and Polish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "it",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "est", "pour",
    "el", "los", "las", "en", "y", "del", "se", "por", "con", "una", "su", "para",
    "il", "di", "che", "per", "non", "sono", "gli", "della", "os", "do", "da", "em", "um", "uma", "não", "com",
    "het", "een", "van", "niet", "op", "dat", "w", "na", "nie", "z", "jest", "się",
)


class Rule(NamedTuple):
    """A text passes if ``metric``, an SQL expression over the measured columns, lies in the range."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


#: Bounds outside which a text is no ordinary prose.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 12),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.1),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.6),
    Rule("repeated_words", "n_repeat_words / n_words", most=0.2),
    # A short text may lack function words by chance, and other scripts have none in the list.
    Rule("stop_words", "if(n_words < 30 or not latin, 1, n_stop_words / n_words)", least=0.02),
)


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """Names for columns of passing use that ``docs`` does not have."""
    prefix = "_"
    while any(c.startswith(prefix) for c in docs.columns):
        prefix += "_"
    return [prefix + name for name in names]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, n: int = WINDOW) -> Column:
    """Words lying in an ``n``-word window that occurs at least twice in the array, the first
    occurrence included. Windows are compared by 64-bit hashes of their words' hashes."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - n),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        places = _let(placed, lambda s: F.filter(F.transform(s, lambda x, i: F.when(
            (x["key"] == F.get(s, i - 1)["key"]) | (x["key"] == F.get(s, i + 1)["key"]), x["at"])), lambda at: at.isNotNull()))
        start = F.struct(F.lit(-n).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(F.sort_array(places), start, lambda acc, at: F.struct(
            at.alias("last"), (acc["total"] + F.least(F.lit(n), at - acc["last"])).alias("total")), lambda acc: acc["total"])

    count = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows),
                 lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys)))
    return F.when(F.size(words) > n, count).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of counts over each whole text, which replaces a
    column of that name.

    Words are runs without ASCII white space; a null text has none. All counts are bigint. ``latin``
    is false if under half of the letters are Latin ones; it is only looked up for texts that have
    hardly any stop words, and true for others.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words_name, lines_name = free_names(docs, "words", "lines")
    split = docs.withColumn(words_name, F.filter(F.split(whole, SPACE + "+"), lambda w: w != "")) \
        .withColumn(lines_name, F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    words, lines = F.col(words_name), F.col(lines_name)
    stop_words = F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))
    latin = _let(stop_words, lambda n: F.when(n * 50 < F.size(words), 2 * F.regexp_count(whole, F.lit(r"\p{IsLatin}")) >= F.regexp_count(whole, F.lit(r"\p{L}"))).otherwise(True))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_window_words(words),
        "n_stop_words": stop_words,
    }
    return (split.withColumn("measures", F.struct(*[c.cast("long").alias(k) for k, c in counts.items()], latin.alias("latin")))
            .drop(words_name, lines_name))


def judge(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``measured`` with the fields of ``measures`` as columns, ``base_failed``, ``failed_rules`` (names in
    table order) and ``kept``. A column that has the name of a field is kept as ``_own_<name>``.

    ``base_failed`` holds for texts of under 10 words or with more than a fifth of their words in
    repeated windows; the rule table is not consulted for them beyond naming what fails.
    """
    def fails(rule: Rule) -> Column:
        value = F.expr(rule.metric)
        bounds = [value < rule.least] if rule.least is not None else []
        bounds += [value > rule.most] if rule.most is not None else []
        out = bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1]
        return F.when(out, F.lit(rule.name))

    names = [f.name for f in measured.schema["measures"].dataType.fields]
    clash = [c for c in measured.columns if c in names]
    # A generator's output is computed once; plain fields would be measured anew by each rule of a filter.
    flat = measured.select(*[F.col(c).alias(f"_own_{c}") if c in clash else F.col(c) for c in measured.columns], F.inline(F.array("measures")))
    judged = (flat.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
              .withColumn("failed_rules", F.when(F.col("n_words") > 0, F.array_compact(F.array(*map(fails, rules)))).otherwise(F.array().cast("array<string>")))
              .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
    return judged


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, unchanged. Empty and null texts go."""
    boxed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return judge(measure(boxed), rules).filter("kept").select("row.*")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge(measure(docs)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed", "kept", "failed_rules")
