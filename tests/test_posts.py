from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.plans import posts as P

EXAMPLES = {
    "Hi @sam! see http://x.io/a :) &amp; bye...": "Hi see bye :)",
    "don't wait until 8pm": "don t wait until m 8p",
    "a&nbsp;b": "a&nbsp b",
    ":)": ":)",
    "": "",
    "aw so\u200bcute ^^ T_T": "aw socute ^^ T_T",
    "www takes one character more": "one character more",
    "awww :) thanks mate": "awww thanks mate :)",
}


def term_counts(spark, tables_dir):
    """Terms per class, counted in Python from the cleaned posts."""
    counts = Counter()
    for r in P.post_clean_text(spark, tables_dir).collect():
        if r.target in (0, 4):
            counts.update(("positive" if r.target else "negative", t) for t in (r.clean_text or "").lower().split())
    return counts


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_vocabulary_counts_cleaned_posts(spark, request, data):
    d = request.getfixturevalue(data)
    assert {(r["class"], r.term): r.n for r in P.post_class_term_counts(spark, d).collect()} == term_counts(spark, d)


def test_distinctive_terms_example(spark):
    counts = spark.createDataFrame(
        [("positive", "aa", 4), ("positive", "bb", 2), ("positive", "cc", 1),
         ("negative", "aa", 4), ("negative", "bb", 1), ("negative", "dd", 2), ("negative", "x", 9)],
        "class string, term string, n long")
    counts = counts.filter(F.col("term") != "x")
    th = P.gap_threshold(P.term_gaps(counts)).collect()[0]
    assert th.shared_terms == 2 and abs(th.threshold - 0.375) < 1e-12
    assert sorted((r["class"], r.term) for r in P.distinctive_terms(counts).collect()) == [
        ("negative", "dd"), ("positive", "cc")]


def test_no_shared_terms_excludes_nothing(spark):
    counts = spark.createDataFrame([("positive", "aa", 3), ("negative", "bb", 1), ("negative", "c", 1)],
                                   "class string, term string, n long")
    th = P.gap_threshold(P.term_gaps(counts)).collect()[0]
    assert th.shared_terms == 0 and th.threshold is None
    assert sorted(r.term for r in P.distinctive_terms(counts).collect()) == ["aa", "bb"]


def test_top_terms_and_lookup(spark, sf001):
    voc = P.vocabulary(spark, sf001)
    top = P.top_terms(voc, 3).collect()
    for cls in ("positive", "negative"):
        rows = sorted((r for r in top if r["class"] == cls), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3] and rows[0].weight == 1.0
    look = {(r["class"], r.term): (r.n, r.weight) for r in P.term_lookup(voc, [" Good", "zzzz", "good"]).collect()}
    assert look[("positive", "zzzz")] == (0, 0.0) and len(look) == 4


def test_distinct_users_within_bound(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/sentiment_posts.parquet")
    exact = {"all": posts.select("user").distinct().count(),
             "positive": posts.filter("target = 4").select("user").distinct().count(),
             "negative": posts.filter("target = 0").select("user").distinct().count()}
    for r in P.post_distinct_users_approx(spark, sf001).collect():
        e = exact[r["class"]]
        assert r.users_approx == e if e < 1000 else abs(r.users_approx - e) <= 0.02 * e


def test_user_function_keeps_rows(spark, sf001):
    rows = P.post_text_user_function(spark, sf001).collect()
    assert all(r.mapped == (None if r.text is None else r.text.lower()[::-1]) for r in rows)


def test_vocabulary_reports_match_python(spark, sf001):
    counts = term_counts(spark, sf001)
    by_class = {c: {t: n for (k, t), n in counts.items() if k == c} for c in ("positive", "negative")}
    mx = {c: max(v.values()) for c, v in by_class.items()}
    top = {c: sorted(v.items(), key=lambda x: (-x[1], x[0]))[:200] for c, v in by_class.items()}
    got_top = P.post_top_terms(spark, sf001).collect()
    for c in top:
        mine = sorted((r for r in got_top if r["class"] == c), key=lambda r: r["rank"])
        assert [(r.term, r.n) for r in mine] == top[c]
        assert all(abs(r.weight - r.n / mx[c]) < 1e-15 for r in mine)
    shared = set(by_class["positive"]) & set(by_class["negative"])
    gaps = {t: abs(by_class["positive"][t] / mx["positive"] - by_class["negative"][t] / mx["negative"]) for t in shared}
    got_gaps = {r.term: (r.p, r.n, r.raw_gap, r.ratio_gap) for r in P.post_term_gaps(spark, sf001).collect()}
    assert set(got_gaps) == shared
    for t in shared:
        p, n = by_class["positive"][t], by_class["negative"][t]
        assert got_gaps[t][:3] == (p, n, abs(p - n)) and abs(got_gaps[t][3] - gaps[t]) < 1e-12
    mean = sum(gaps.values()) / len(gaps)
    sd = (sum((g - mean) ** 2 for g in gaps.values()) / len(gaps)) ** 0.5
    th = P.post_gap_threshold(spark, sf001).collect()[0]
    assert th.shared_terms == len(gaps) and abs(th.threshold - (mean + 2 * sd)) < 1e-12
    excluded = {t for t, g in gaps.items() if round(g, 12) <= round(mean + 2 * sd, 12)}
    expected = {(c, t, n) for (c, t), n in counts.items() if t not in excluded and len(t) > 1}
    assert {(r["class"], r.term, r.n) for r in P.post_distinctive_terms(spark, sf001).collect()} == expected
    top_terms = {c: {t for t, _ in v} for c, v in top.items()}
    assert {r.term for r in P.post_shared_terms(spark, sf001).collect()} == top_terms["positive"] & top_terms["negative"]
    excl = {(r["class"], r.term) for r in P.post_exclusive_top_terms(spark, sf001).collect()}
    assert excl == {("positive", t) for t in top_terms["positive"] - top_terms["negative"]} | {
        ("negative", t) for t in top_terms["negative"] - top_terms["positive"]}
    look = {(r["class"], r.term): r.n for r in P.post_term_lookup(spark, sf001).collect()}
    assert look == {(c, t): by_class[c].get(t, 0) for c in by_class for t in P.DEFAULT_LOOKUP_TERMS}


def test_emoticons_count_after_stop_words_go(spark):
    posts = spark.createDataFrame([(4, "so :) good :)"), (4, "xD ^^^"), (0, "T_T :-/ :-o"), (2, "<3"), (0, None)], "target int, text string")
    got = {(r["class"], r.emoticon): r.n for r in P.emoticon_counts(posts, ["so", "xd"]).collect()}
    assert got == {("positive", ":)"): 2, ("positive", "^^^"): 1, ("negative", "T_T"): 1, ("negative", ":-o"): 1}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_mentions_match_sql_for_any_chunks(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same_rows(P.post_mentions(spark, d), d, P.POST_MENTIONS_SQL)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        assert_same_rows(P.post_mentions(spark, d), d, P.POST_MENTIONS_SQL)
    finally:
        spark.conf.set(setting, before)


def test_mentions_of_a_chunk():
    # Made-up posts.
    posts = pd.DataFrame({"ids": [1, 2, 3], "user": ["u", "v", "w"], "text": ["hi @Sam and a@b_1! @", "none", "@@x@y é@é"]}, index=[5, 5, 6])
    found = P.find_mentions(posts.reset_index(drop=True))
    assert found.values.tolist() == [[1, "u", 1, "sam"], [1, "u", 2, "b_1"], [3, "w", 1, "x"], [3, "w", 2, "y"]]
