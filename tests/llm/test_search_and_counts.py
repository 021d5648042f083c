"""Token counts, ranked search and hard negatives against brute force. All rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, hard_negatives, ranked_search, token_counts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "a", "Don't I'LL 's 'start they're'sure", "x<|endoftext|>y <|startoftext|>", "́a é Ångström ΣΣ İ",
       "你好\U0001f600​ end", "12345 6,789 !!?!", "word " * 20_000, "veryunlikelywordindeed" * 30, "odd\x00bytes\x1cand\x85breaks"]


def frame(spark, texts):
    """With a repeated row, a row without an id, and extra columns named like internal ones."""
    rows = [*enumerate(texts)] + ([(0, texts[0]), (None, texts[-1])] if texts else [])
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("x")).withColumn("row", F.lit(1)).withColumn("key", F.lit(2))


@pytest.mark.parametrize("shared", [token_counts.SHARED_WORDS, 3])
def test_token_counts_equal_the_tokenizers_library(spark, monkeypatch, shared):
    monkeypatch.setattr(token_counts, "SHARED_WORDS", shared)
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["The", "cat's", "naïve", "end.", "(so)", "x1y2", "…"], k=40)) for _ in range(30)]
    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    library.no_truncation()
    docs = frame(spark, texts)
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    counted = token_counts.count_tokens(docs, vocabulary)
    assert counted.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert Counter(map(tuple, counted.collect())) == expected


def test_vocabularies_with_tokens_for_white_space_are_refused(spark):
    import os
    with pytest.raises(ValueError):
        token_counts.count_tokens(frame(spark, ["a"]), bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def ranked(docs, items, keep):
    """Every document's score for every item, by the formula."""
    counts = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    for item, text in items:
        scores = []
        for d, c in counts:
            spread = 50 + 50 * sum(c.values()) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * spread))
                        for w in set(TERM.findall((text or "").translate(LOWER))) if w in c)
            scores += [(-score, d is not None, d)] if score > 0 else []
        yield from ((item, rank, d, -score) for rank, (score, _, d) in enumerate(sorted(scores)[:keep], 1))


@pytest.mark.parametrize("keep", [1, 7, 500])
def test_ranked_search(spark, monkeypatch, keep):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 9)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    texts = ODD + [" ".join(rng.choices(words, weights, k=rng.choice([3, 30, 200]))).upper() for _ in range(300)]
    texts += texts[20:60]
    items = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 2, 15])))) for i in range(16)] + [(90, None), (91, ""), (92, "unheard"), (0, "w1 w1 w150"), (None, "w3")]
    docs = frame(spark, texts).repartition(3)
    got = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), keep)
    assert Counter(map(tuple, got.collect())) == Counter(ranked([(r.doc_id, r.text) for r in docs.collect()], items, keep))


def mined(rows, anchors, positives=5, negatives=3):
    """All scores of every anchor, sorted."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    for i, v, label in rows:
        if not anchors(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows)
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            near = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
            yield from ((i, p, rank, j, -s, -t) for rank, (t, j, _) in enumerate(near, 1))


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 7)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.7) for x in centres[i % 4]], (i + (i % 5 == 0)) % 4) for i in range(300)]
    rows += [(400, rows[3][1], 3), (401, rows[3][1], 2), (402, None, 1), (403, [1.0], None), (404, [math.nan] * 20, 1), (405, [None] * 20, 1),
             (410, [math.inf] + [0.0] * 19, 1), (420, [0.0] * 20, 0), (430, [2.0, -1.0], 1), (440, [], 2), (None, centres[0], 0), rows[10]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x")).withColumn("v", F.lit(1)).repartition(3)
    got = hard_negatives.hard_negatives(table, lambda key: F.col(key) % 10 == 0).collect()
    assert Counter(map(tuple, got)) == Counter(mined(rows, lambda i: i % 10 == 0)) and len(got) > 100


def test_empty_tables(spark):
    docs, items = frame(spark, []), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert token_counts.count_tokens(docs, bpe.read_vocabulary()).count() == 0
    assert ranked_search.best_documents(docs, items).count() == ranked_search.best_documents(frame(spark, ["some"]), items.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(vectors, lambda key: F.col(key) > 0).count() == 0
