"""Near duplicates and benchmark items against brute force. All texts are made up for the tests."""

import random

import pytest

from tessera.llm.decontamination import contaminated_documents, drop_contaminated
from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes

DOCS = "doc_id long, text string, _id string, text_key int"


def prose(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def copies():
    """Documents of three classes, single ones, and odd rows: null, empty, repeated, without an id."""
    rng = random.Random(3)
    rows, classes = [], {}
    for c in range(3):
        base = prose(rng, 400)
        for i in range(12):
            words = list(base)
            if i > 1:
                words[rng.randrange(400)] = f"changed{i}"
            classes[100 * c + i] = 100 * c
            rows.append((100 * c + i, " ".join(words).upper() if i % 2 else ", ".join(words)))
    for i in range(900, 930):
        rows.append((i, " ".join(prose(rng, rng.choice([1, 3, 50, 3000])))))
        classes[i] = i
    rows += [(950, None), (951, ""), (952, " ... "), rows[0]]
    classes |= {950: 950, 951: 950, 952: 950}
    return rows, classes


def frame(spark, rows):
    """With extra columns named like internal ones."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)


def test_near_duplicate_classes(spark, copies):
    rows, classes = copies
    got = near_duplicate_classes(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == classes


def test_one_document_of_each_class_stays(spark, copies):
    rows, classes = copies
    kept = drop_near_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "_id", "text_key"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))


def test_pairs_are_found_among_many_texts_that_share_a_passage(spark):
    """Only texts with short endings of their own reach the threshold, and only with each other."""
    rng = random.Random(5)
    passage, close = prose(rng, 604), [70, 130, 190, 260]
    rows = [(i, " ".join(passage + prose(rng, 9 if i in close else 18))) for i in range(300)]
    got = near_duplicate_classes(frame(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: close[0] if i in close else i for i in range(300)}


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(5)
    items = [(i, " ".join(prose(rng, rng.choice([8, 20, 45, 90])))) for i in range(20)]
    docs = []
    for i in range(40):
        words = prose(rng, rng.choice([0, 30, 5000]))
        item = items[i % 20][1].split()
        # Whole, cut to nine tenths, or cut to half.
        part = item[:max(5, len(item) * (10, 9, 5)[i % 3] // 10)] if i < 30 else []
        at = rng.randint(0, len(words))
        docs.append((i, " ".join(words[:at] + part + words[at:])))
    expected = {(d, i) for d, text in docs for i, item in items if len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    assert 10 <= len(expected) < 30
    items += [(98, None), (99, "")]
    docs += [(50, None), (51, ""), docs[0]]
    items, docs = spark.createDataFrame(items, "item_id long, text string"), frame(spark, docs)
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()} == expected
    clean = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert clean == ({*range(40), 50, 51} - {d for d, _ in expected})


def test_short_items_are_found_inside_documents(spark):
    texts = ["What is the capital of France?", "The capital. Of France", "capital-of FRANCE", "of France the capital", "Paris!", "Parish", "x " * 5000 + "paris", None,
             "capital", "the the the"]
    docs = frame(spark, [*enumerate(texts), (4, texts[4])])
    items = spark.createDataFrame([(1, "capital of France"), (2, "Paris"), (3, "one two three four"), (4, "the the"), (5, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.containment) for r in contaminated_documents(docs, items).collect()) == [
        (0, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0), (4, 2, 1.0), (6, 2, 1.0), (9, 4, 1.0)]


def test_empty_tables(spark):
    docs, items = frame(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_classes(docs).count() == drop_near_duplicates(docs).count() == contaminated_documents(docs, items).count() == 0
    assert drop_contaminated(frame(spark, [(1, "some words of a text")]), items).count() == 1
