import pytest
from pyspark.errors import AnalysisException

from oracle import assert_same_rows
from tessera.plans import wordcount as W


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_word_queries_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same_rows(W.word_count(spark, d), d, W.WORD_COUNT_SQL)
    assert_same_rows(W.sum_keyed_counts(spark, d), d, W.SUM_KEYED_COUNTS_SQL)
    assert_same_rows(W.top_words(spark, d), d, W.TOP_WORDS_SQL)
    assert_same_rows(W.book_keywords(spark, d), d, W.BOOK_KEYWORDS_SQL)


def test_tokens_keep_case_and_punctuation(spark):
    lines = spark.createDataFrame([("Sun sun sun,  sun",), ("",), ("  \t ",), ("a b\u200bc\x1cd",)], "line string")
    got = {r.word: r.n for r in W.word_counts(lines).collect()}
    assert got == {"Sun": 1, "sun": 2, "sun,": 1, "a": 1, "b\u200bc": 1, "d": 1}


def test_keyed_counts_skip_bad_lines(spark):
    lines = spark.createDataFrame([("a\t2",), ("a\tx",), ("a\t3",), ("no tab",), ("b c\t+4\t",),
                                   ("b c\t 1 ",), ("d\t1.5",), ("e\t",)], "line string")
    got = {r.word: r.n for r in W.keyed_count_sums(lines).collect()}
    assert got == {"a": 5, "b c": 5}
    assert W.keyed_count_sums(lines.limit(0)).count() == 0


def test_an_earlier_result_is_never_replaced(spark, sf001, tmp_path):
    place = str(tmp_path / "counts")
    words = W.word_count(spark, sf001, place).count()
    with pytest.raises(AnalysisException):
        W.word_count(spark, sf001, place)
    assert spark.read.text(place).count() == words


def test_words_of_few_books_weigh_more(spark):
    lines = spark.createDataFrame([("x", "a a b"), ("y", "b"), ("z", " "), ("z", None)], "path string, line string")
    got = sorted((r.path, r["rank"], r.word, r.n, r.books, r.score) for r in W.keywords(lines).collect())
    assert got == [("x", 1, "a", 2, 1, 2.197225), ("x", 2, "b", 1, 2, 0.693147), ("y", 1, "b", 1, 2, 0.693147)]
    assert W.keywords(lines.limit(0)).count() == 0
