"""Benchmark decontamination: find short test items inside long documents.

An item of a few dozen words makes up a tiny part of a long document, so their MinHash signatures
hardly ever agree. Items are therefore partitioned by size, and for each size class documents are
read as overlapping windows a little longer than the class's largest item. An item inside a
document lies in one window as a whole and makes up a third of it or more, so one of the window's
minima nearly surely equals the item's. Windows that share a minimum with an item are compared with
it by exact containment of its five-word shingles.

Items of one to four words are a single shorter shingle. They are looked up among all runs of as many
words in the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.filters import KeyFilter
from tessera.llm.words import SHINGLE_WORDS, Words, batches_of, chain, hash_shingles, hash_words, mix
from tessera.session import materialize, ship_package

CONTAINMENT = 0.8
HASHES = 32
_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(33))
_SLICE = 2 << 20


def _permuted(shingles: np.ndarray, seed: np.uint64) -> np.ndarray:
    x = ((shingles ^ seed) >> np.uint64(16)).astype(np.uint32) * np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    return x ^ x >> np.uint32(16)


def _keys(minima: np.ndarray, k: int, size_class) -> np.ndarray:
    """Key of a minimum: equal only for the same hash function and size class."""
    return mix(minima.astype(np.uint64) | np.uint64(k) << np.uint64(32) | np.uint64(size_class) << np.uint64(40))


def _index(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Per item: its distinct shingles, size class (power of two that holds them) and minima keys. An
    item too short for a whole shingle has its number of words, negative, as class and one key."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch, "text", _SLICE):
                words = hash_words(piece.column("text"))
                shingles = hash_shingles(words)
                sets, classes, keys = [], [], []
                for i in range(len(piece)):
                    own = shingles.hashes[shingles.first[i]:shingles.first[i + 1]]
                    if 0 < words.counts[i] < SHINGLE_WORDS:
                        classes.append(-int(words.counts[i]))
                        sets.append(own.view(np.int64))
                        keys.append(mix(own).view(np.int64))
                        continue
                    classes.append(max(len(own) - 1, 0).bit_length())
                    sets.append(np.unique(own).view(np.int64))
                    keys.append([] if not len(own) else np.concatenate(
                        [_keys(_permuted(own, s).min(keepdims=True), k, classes[-1]) for k, s in enumerate(_SEEDS)]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("item_id"), pa.array(classes, pa.int32()), pa.array(sets, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                    ["item_id", "size_class", "item_shingles", "keys"])

    rows = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    kind = rows.schema["item_id"].dataType.simpleString()
    read_items = rows.mapInArrow(read, f"item_id {kind}, size_class int, item_shingles array<bigint>, keys array<bigint>")
    return read_items.withColumn("item", F.monotonically_increasing_id())


def _short_runs(words: Words, n: int, known: KeyFilter) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) of all runs of ``n`` words that may be an item."""
    if len(words.hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = chain(words.hashes, n) ^ np.uint64(n)
    at = known.passes(mix(runs))
    owner = np.searchsorted(words.first, at, side="right") - 1
    inside = at + n <= words.first[owner + 1]
    found = np.unique(np.rec.fromarrays([owner[inside], runs[at[inside]]]))
    return found["f0"], found["f1"]


def _windows(docs: DataFrame, doc_id: str, text: str, classes: list[int], known) -> DataFrame:
    """Windows of documents that seem to share a minimum with an item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch, "text", _SLICE):
                words = hash_words(piece.column("text"))
                shingles = hash_shingles(words)
                if not len(shingles.hashes):
                    continue
                blocks = []
                for size_class in filter(lambda c: c >= 0, classes):
                    step = max(1, (1 << size_class) // 2)
                    per_text = -(-shingles.counts // step)
                    owner = np.repeat(np.arange(len(piece)), per_text)
                    begin = shingles.first[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
                    blocks.append((size_class, step, owner, begin))
                found: dict[tuple[int, int], list[np.ndarray]] = {}
                for k, seed in enumerate(_SEEDS):
                    values = _permuted(shingles.hashes, seed)
                    for c, (size_class, _, owner, begin) in enumerate(blocks):
                        lows = np.minimum.reduceat(values, begin)
                        window = lows.copy()
                        for ahead in (1, 2):  # three blocks of half a class hold every item of the class
                            same = owner[ahead:] == owner[:-ahead]
                            np.minimum(window[:-ahead], lows[ahead:], out=window[:-ahead], where=same)
                        keys = _keys(window, k, size_class)
                        for i in known.value.passes(keys):
                            found.setdefault((c, int(i)), []).append(keys[i].astype(np.int64))
                texts, sets = [], []
                for c, i in found:
                    _, step, owner, begin = blocks[c]
                    texts.append(int(owner[i]))
                    sets.append(np.unique(shingles.hashes[begin[i]:min(begin[i] + 3 * step, shingles.first[owner[i] + 1])]).view(np.int64))
                keys = list(found.values())
                for size_class in filter(lambda c: c < 0, classes):
                    owners, runs = _short_runs(words, -size_class, known.value)
                    texts.extend(owners.tolist())
                    sets.extend(runs.view(np.int64)[:, None])
                    keys.extend(mix(runs).view(np.int64)[:, None])
                at = pa.array(texts, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(at), piece.column("text_key").take(at),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "keys", "window_shingles"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, text_key long, keys array<bigint>, window_shingles array<bigint>")


def contaminated_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and item it contains: ``doc_id``, ``text_key`` (hash of the text),
    ``item_id`` and ``containment``, the share of the item's shingles found in one place.

    Words are runs of letters and digits, without case. An item of one to four words is found wherever
    these stand together, so a single common word is found in many texts. Null or wordless texts match nothing.
    Repeated documents or items give one row per distinct (id, text) pair. Null ids are kept. An
    empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    indexed = materialize(spark, _index(items, item_id, item_text), "items")
    keys = indexed.select("item", F.explode("keys").alias("key"))
    classes = sorted(r[0] for r in indexed.filter("size(keys) > 0").select("size_class").distinct().collect())
    known = spark.sparkContext.broadcast(KeyFilter(keys, "key"))
    windows = materialize(spark, _windows(docs, doc_id, text, classes, known).withColumn("window", F.monotonically_increasing_id()), "windows")
    met = windows.select("window", F.explode("keys").alias("key")).join(keys, "key").select("window", "item").distinct()
    compared = met.join(windows.drop("keys"), "window").join(indexed.select("item", "item_id", "item_shingles"), "item")
    share = F.size(F.array_intersect("item_shingles", "window_shingles")) / F.size("item_shingles")
    return (compared.withColumn("containment", share).filter(F.col("containment") >= containment)
            .groupBy("doc_id", "text_key", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no item, unchanged."""
    found = contaminated_documents(docs, items, doc_id, text).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    found = materialize(docs.sparkSession, found.distinct(), "contaminated")
    return docs.join(found, found["_id"].eqNullSafe(docs[doc_id]) & (found["_key"] == F.xxhash64(docs[text])), "left_anti")


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` contained in ``documents``."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_documents(docs, items).drop("text_key")
