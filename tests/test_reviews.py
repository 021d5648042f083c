import datetime as dt
import json
import re
from collections import Counter

import pytest

from tessera.plans import reviews as R


def _py_records(rows):
    out = []
    for p in rows:
        try:
            arr = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for k, r in enumerate(arr, start=1):
            at = r.get("at")
            ts = dt.datetime.strptime(at, "%Y-%m-%dT%H:%M:%S") if isinstance(at, str) and re.fullmatch(
                r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", at) else None
            s = r.get("score")
            pol = "positive" if s == 5 else "neutral" if s in (3, 4) else "negative" if s in (1, 2) else None
            out.append((p.page_id, p.app_id, k, r.get("reviewId"), r.get("content"), s,
                        r.get("reviewCreatedVersion"), ts, pol))
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_records_keywords_and_scores_match_python(spark, request, data):
    d = request.getfixturevalue(data)
    pages = spark.read.parquet(f"{d}/review_pages.parquet").collect()
    expected = _py_records(pages)
    got = [tuple(r) for r in R.review_records(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    names = {m.group(1) for p in pages for m in [re.fullmatch(r"[^.]+\.([^.]+)\.[^.]+", p.app_id)] if m}
    kw = {(r.page_id, r.position): r.keywords for r in R.review_keywords(spark, d).collect()}
    for rec in expected:
        tokens = re.findall(r"[^\W\d_]+", rec[4] or "")
        assert kw[(rec[0], rec[2])] == [t for t in tokens if t not in names]
    counts = Counter()
    for rec in expected:
        if rec[8]:
            for t in kw[(rec[0], rec[2])]:
                counts[(rec[8], t)] += 1
    top = R.review_top_terms(spark, d).collect()
    for cls in ("positive", "neutral", "negative"):
        ranked = sorted(((t, n) for (c, t), n in counts.items() if c == cls), key=lambda x: (-x[1], x[0]))[:200]
        mine = sorted((r for r in top if r["class"] == cls), key=lambda r: r["rank"])
        assert [(r.term, r.n) for r in mine] == ranked
        if ranked:
            assert mine[0].weight == 1.0
    first = {}
    for rec in sorted(expected, key=lambda x: (x[0], x[2])):
        first.setdefault(rec[3], rec)
    groups = {}
    for rec in first.values():
        groups.setdefault((rec[1], rec[6]), []).append(rec)
    got_scores = {(r.app_id, r.app_version): (r.reviews, r.mean_score) for r in R.review_version_scores(spark, d).collect()}
    for key, recs in groups.items():
        scores = [x[5] for x in recs if x[5] is not None]
        assert got_scores[key][0] == len(recs)
        assert (got_scores[key][1] is None) == (not scores)
        if scores:
            assert abs(got_scores[key][1] - sum(scores) / len(scores)) < 1e-9


def test_truncated_pages_are_quarantined(spark):
    # Made-up pages: one well-formed, one truncated, one empty array.
    good = json.dumps([{"reviewId": "a", "content": "좋아요 app", "score": 5, "at": "2024-01-02T03:04:05"}])
    pages = spark.createDataFrame([(1, "a.shop.b", good), (2, "a.shop.b", good[:-5]), (3, "a.shop.b", "[]")],
                                  "page_id long, app_id string, body string")
    assert [r.page_id for r in R.unparsable_pages(pages).collect()] == [2]
    rows = R.review_rows(pages).collect()
    assert len(rows) == 1 and rows[0].polarity == "positive" and rows[0].at == dt.datetime(2024, 1, 2, 3, 4, 5)
    kw = R.review_keyword_lists(R.review_rows(pages), ["app"]).collect()
    assert kw[0].keywords == ["좋아요"]


def test_distinctive_review_terms_match_python(spark, sf001):
    top = R.review_top_terms(spark, sf001).collect()
    lists = {c: {r.term: r.weight for r in top if r["class"] == c} for c in ("positive", "neutral", "negative")}
    shared = set(lists["positive"]) & set(lists["negative"])
    gaps = {t: abs(lists["positive"][t] - lists["negative"][t]) for t in shared}
    excluded = set()
    if gaps:
        mean = sum(gaps.values()) / len(gaps)
        sd = (sum((g - mean) ** 2 for g in gaps.values()) / len(gaps)) ** 0.5
        excluded = {t for t, g in gaps.items() if round(g, 12) <= round(mean + sd, 12)}
    want = {(c, t, w) for c, terms in lists.items() for t, w in terms.items() if t not in excluded}
    got = {(r["class"], r.term, r.weight) for r in R.review_distinctive_terms(spark, sf001).collect()}
    assert got == want and excluded


@pytest.mark.parametrize("data", ["sf001", "odd", "sf01"])
def test_page_quarantine_matches_python(spark, request, data):
    import os
    d = request.getfixturevalue(data) if data != "sf01" else os.environ["TEST_DATA_DIR"] + "/sf0.1"
    bad = set()
    for p in spark.read.parquet(f"{d}/review_pages.parquet").collect():
        try:
            ok = isinstance(json.loads(p.body), list)
        except ValueError:
            ok = False
        if not ok:
            bad.add(p.page_id)
    assert {r.page_id for r in R.review_page_quarantine(spark, d).collect()} == bad


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_vocabulary_matches_python(spark, request, data):
    d = request.getfixturevalue(data)
    pages = spark.read.parquet(f"{d}/review_pages.parquet").collect()
    stop = {r.word for r in spark.read.parquet(f"{d}/stop_words.parquet").collect()}
    stop |= {m.group(1) for p in pages for m in [re.fullmatch(r"[^.]+\.([^.]+)\.[^.]+", p.app_id)] if m}
    n, held = Counter(), Counter()
    for rec in _py_records(pages):
        words = [w[:-1] if len(w) > 1 and w[-1] in "은는이가을를요" else w for w in re.findall(r"[^\W\d_]+", rec[4] or "")]
        kept = [(rec[8], w) for w in words if w not in stop] if rec[8] else []
        n.update(kept)
        held.update(set(kept))
    assert {tuple(r) for r in R.review_vocabulary(spark, d).collect()} == {(*key, n[key], held[key]) for key in n}


def test_vocabulary_takes_any_tokenizer_and_compares_stop_words_exactly(spark):
    # Made-up reviews.
    records = spark.createDataFrame([("positive", "a b a"), ("positive", "a B"), ("negative", None), ("negative", ""), (None, "a")], "polarity string, content string")
    stop = spark.createDataFrame([("b",), ("b",), ("a ",), ("a b",), ("",)], "word string")
    got = R.vocabulary_counts(records, lambda text: text.split(" "), stop).collect()
    assert {tuple(r) for r in got} == {("positive", "a", 3, 2), ("positive", "B", 1, 1)}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_complaint_trend_matches_python(spark, request, data):
    d = request.getfixturevalue(data)
    seen, weeks = set(), {}
    for rec in sorted(_py_records(spark.read.parquet(f"{d}/review_pages.parquet").collect()), key=lambda r: (r[0], r[2])):
        if rec[3] is not None and rec[3] in seen:
            continue
        seen.add(rec[3])
        if rec[7] and rec[8]:
            day = rec[7].date()
            counts = weeks.setdefault((rec[1], day - dt.timedelta(days=day.weekday())), [0, 0])
            counts[0] += 1
            counts[1] += rec[8] == "negative"
    got = {(r.app_id, r.week_start): (r.reviews, r.negative_reviews, r.negative_share, r.trailing_share) for r in R.review_complaint_trend(spark, d).collect()}
    assert set(got) == set(weeks)
    for (app, week), (reviews, negative) in weeks.items():
        last = [weeks.get((app, week - dt.timedelta(days=7 * k)), (0, 0)) for k in range(4)]
        assert got[app, week] == (reviews, negative, negative / reviews, sum(x[1] for x in last) / sum(x[0] for x in last))
