"""Per-text operators against direct Python versions. All texts are made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, language_model, licenses, privacy, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "a", "one two three four five six seven eight nine ten eleven", "x y z x y z " * 40, "same line\nsame line\n\n \nother",
       "café 你好\U0001f600 # * $ | <b>", "MIT License, then GNU General\nPublic License; CC-BY 4.0 and (c) 'apache license'",
       "cc by cc by", "gnu general public", "word " * 30_000, "  odd\x00 bytes here <|im_end|>"]


def frame(spark, texts):
    """With a repeated row and extra columns named like results."""
    rows = [*enumerate(texts)] + ([(0, texts[0])] if texts else [])
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("x")).withColumn("n_words", F.lit("y")).withColumn("whole", F.lit(1))


def test_quality_counts(spark):
    docs = frame(spark, ODD)
    for r in quality.judge(quality.measure(docs.select("doc_id", "text"))).collect():
        text = ODD[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.kept and r.base_failed)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [4, 8]


def test_filter_measures_each_text_once(spark, capsys):
    quality.keep_good_documents(frame(spark, ODD)).explain()
    # One split into words and one into lines.
    assert capsys.readouterr().out.count("split(") == 2


def test_licence_phrases(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for r in licenses.scan_licenses(frame(spark, ODD)).select("doc_id", "licenses.*").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), ODD[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_shards_keep_copies_together_at_the_least_capacity(spark):
    rng = random.Random(1)
    texts = ODD + ["t" * rng.randint(0, 3000) for _ in range(200)]
    rows = sharding.assign_shards(frame(spark, texts), shards=4).collect()
    assert len(rows) == len(texts) + 1
    groups, slots, loads = {}, {}, Counter()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert groups.setdefault(data, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        loads[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [3, 9, 2, 7, 7, 1, 12, 4]
    cuts = sharding.shard_cuts(spark.createDataFrame(list(enumerate(sizes)), "grp int, size long"), 3)
    ends = [0, *cuts, len(sizes)]
    least = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(9) for b in range(a, 9))
    assert max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])) == least


def test_surrogates_keep_format_and_identity(spark):
    texts = ["Mail ann.lee@shop.example or +44 (020) 555-1234; Mr John Smith, 10.1.2.3", "Again ann.lee@shop.example, Mr Peter Smith, 4111 1111 1111 1111",
             None, "", "Nothing here in 2020, v1.2.3", "Mr John and Mr Peter and Mr Paul " * 500]
    docs = frame(spark, texts)
    made = privacy.replace_private_data(docs, key="k", report="found")
    assert made.columns == [*docs.columns, "found"]
    out = {r.doc_id: r for r in made.collect()}
    assert [out[i].text for i in (2, 3, 4)] == texts[2:5] and [out[i].found for i in range(6)] == [4, 3, 0, 0, 0, 1500]
    first, second = (re.search(r"\S+@\S+\.example", out[i].text)[0].split(" ")[0] for i in (0, 1))
    assert first == second != "ann.lee@shop.example"
    assert not re.search("Smith|555-1234|10\\.1\\.2\\.3|4111 1111", out[0].text + out[1].text)
    names = re.findall(r"Mr (\w+)", out[5].text)
    assert len(set(names)) == 3 and len(names) == 1500 and names[:3] == names[3:6]
    digits = [int(d) for d in re.sub(r"\D", "", re.search(r"(?:\d{4} ){3}\d{4}", out[1].text)[0])]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_every_mention_of_a_name_gets_the_same_surrogate(spark):
    texts = ["Dr Anna Schmidt spoke. Later Anna Schmidt left; Schmidt's friend Anna had gone, the Schmidts not.", "We met Peter Lindqvist. Lindqvist (Peter) waved."]
    titled, plain = (r.text for r in privacy.replace_private_data(frame(spark, texts), key="k").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    given, family = re.match(r"Dr (\w+) (\w+) spoke", titled).groups()
    assert given != "Anna" and family != "Schmidt"
    assert titled == f"Dr {given} {family} spoke. Later {given} {family} left; {family}'s friend {given} had gone, the Schmidts not."
    given, family = re.match(r"We met (\w+) (\w+)\.", plain).groups()
    assert given != "Peter" and family != "Lindqvist" and plain == f"We met {given} {family}. {family} ({given}) waved."


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def test_tokens_equal_the_tokenizers_library(spark, vocabulary):
    rng = random.Random(2)
    pieces = ["don't", "  ", "\n\n", "The", "tokenisation", "123456", "!?", "été", "你好", "\U0001f600", "<|endoftext|>", "\t", "Á", "=====", "xXx"]
    texts = ODD + ["".join(rng.choices(pieces, k=60)) for _ in range(60)]
    library = Tokenizer.from_str(vocabulary)
    library.no_padding()
    library.no_truncation()
    encoded = bpe.encode_texts(frame(spark, texts), vocabulary)
    rows = bpe.decode_tokens(encoded, vocabulary).select("doc_id", "tokens", "decoded").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.tokens, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_language_model_scores(spark):
    rng = random.Random(4)
    follows = {w: rng.sample([f"w{i}" for i in range(40)], 3) for w in (f"w{i}" for i in range(40))}

    def sentence():
        words = ["w0"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    texts = ODD[:9] + [sentence() for _ in range(300)]
    docs = frame(spark, texts)
    rows = language_model.score_texts(docs).collect()
    # With only the most frequent words and pairs in the trie, the others are counted where they meet.
    spread = {r.doc_id: r for r in language_model.score_texts(docs, frequent_share=0.02).collect()}
    assert len(rows) == len(texts) + 1
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(t for i in [*range(len(texts)), 0] if not held[i] for t in tokens[i])
    pairs = Counter(p for i in [*range(len(texts)), 0] if not held[i] for p in zip([None, *tokens[i]], tokens[i]))
    total = sum(counts.values())
    prior = language_model.PRIOR

    def log_probability(before, word):
        share = (counts[word] + 1) / (total + len(counts) + 1)
        return math.log10((pairs[before, word] + prior * share) / (counts[before] + prior))

    for r in rows:
        own = tokens[r.doc_id]
        score = sum(log_probability(*pair) for pair in zip([None, *own], own))
        assert math.isclose(r.score, score, rel_tol=0.01) and math.isclose(spread[r.doc_id].score, score, rel_tol=0.01)
        assert (spread[r.doc_id].n_known, spread[r.doc_id].train_tokens) == (r.n_known, total)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-6)
    unseen = [r for r in rows if r.held_out and r.doc_id >= 9]
    # Three words may follow each word, which counts of single words cannot know.
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)


def test_empty_tables(spark, vocabulary):
    docs = frame(spark, [])
    results = [quality.keep_good_documents(docs), licenses.scan_licenses(docs), sharding.assign_shards(docs), privacy.replace_private_data(docs, "k"),
               bpe.encode_texts(docs, vocabulary), language_model.score_texts(docs)]
    assert [r.count() for r in results] == [0] * 6


def test_other_columns_survive(spark):
    docs = spark.createDataFrame([("mit license", 1, 2, 3, 4, 5)], "text string, _words int, _lines int, _rare int, _base int, __more int")
    assert licenses.scan_licenses(docs).drop("licenses").collect() == quality.measure(docs).drop("measures").collect() == docs.collect()


def test_stop_words_are_known_in_capitals_and_not_asked_of_other_scripts(spark):
    english = " ".join(f"THE house{i} and garden{i} of" for i in range(12))
    russian = " ".join(f"дом{i} стоит рядом с садом{i}" for i in range(12))
    names = " ".join(f"alpha{i} beta{i} gamma{i}" for i in range(20))
    kept = quality.keep_good_documents(spark.createDataFrame([(1, english), (2, russian), (3, names)], "doc_id int, text string"))
    assert [r.doc_id for r in kept.collect()] == [1, 2]


def test_every_short_name_changes(spark):
    names = [a + b for a in "BCDFGHJKLMNPRSTVWZ" for b in "aeiou"]
    docs = spark.createDataFrame([(f"Mr {name} left",) for name in names], "text string")
    for key in ("corpus", "documents"):
        made = [r.text.split()[1] for r in privacy.replace_private_data(docs, key).collect()]
        assert not [name for name, new in zip(names, made) if name == new]
