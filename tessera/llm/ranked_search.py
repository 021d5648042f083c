"""The best documents for each of a set of search items, found with term-pair score bounds.

Documents are indexed in blocks. A block keeps, per searched term, the documents that hold it with
their impacts (the points the term gives), and for chosen pairs of terms the list of documents that
hold both with their joint impacts. The greatest points a pair can give are then often far below the
sum of its terms' maxima, as two rare words seldom meet. A search adds up pair bounds, lowest first:
documents that hold nothing beyond the pairs whose bounds stay under the score to beat are not
looked at. No document that could enter the result is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import batches_of, hash_words
from tessera.operators.ranking import top_n_per_group
from tessera.session import materialize, ship_package

#: Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 1000
#: Stands for a missing document id, which sorts before all others.
_NO_ID = -(1 << 63)


@dataclass
class Searches:
    """Items as positions in one list of distinct term hashes."""

    terms: np.ndarray
    items: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Searches:
        words = hash_words(pa.array(texts, pa.string()))
        own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
        terms = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
        return cls(terms, [np.searchsorted(terms, hashes) for hashes in own])


def count_terms(docs: DataFrame, terms: np.ndarray, key: str, text: str) -> DataFrame:
    """Per row of ``docs``: ``doc``, its number of words ``n``, and of the given terms those it holds
    (``held``, as positions in ``terms``) with their occurrences (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for piece in batches_of(batch, "text"):
                words = hash_words(piece.column("text"))
                place = np.searchsorted(terms, words.hashes)
                hits = np.flatnonzero(place < len(terms))
                hits = hits[terms[place[hits]] == words.hashes[hits]]
                owner = np.searchsorted(words.first, hits, side="right") - 1
                held, times = np.unique(owner * len(terms) + place[hits], return_counts=True)
                first = pa.array(np.searchsorted(held, np.arange(len(piece) + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc"), pa.array(words.counts, pa.int64()),
                     pa.ListArray.from_arrays(first, pa.array(held % max(len(terms), 1), pa.int32())),
                     pa.ListArray.from_arrays(first, pa.array(times, pa.int64()))], ["doc", "n", "held", "times"])

    rows = docs.select(F.coalesce(F.col(key), F.lit(_NO_ID)).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "doc long, n long, held array<int>, times array<long>")


class Block:
    """Index of some documents: impacts per term, and joint impacts of pairs."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.docs, self.places, self.impacts = docs, places[order], impacts[order]
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, impacts)
        self.pairs: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        self.bounds: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.first[term], self.first[term + 1])
        return self.places[own], self.impacts[own]

    def add_pair(self, a: int, b: int) -> None:
        """Store which documents hold both terms, with their joint impacts, and the most points that
        any document gets from the two."""
        if (a, b) in self.bounds:
            return
        (docs_a, points_a), (docs_b, points_b) = self.postings(a), self.postings(b)
        both, at_a, at_b = np.intersect1d(docs_a, docs_b, assume_unique=True, return_indices=True)
        joint = points_a[at_a] + points_b[at_b]
        self.pairs[a, b] = both, joint
        self.bounds[a, b] = int(max(joint.max(initial=0), self.most[a], self.most[b]))

    def search(self, pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents with at least ``least`` points, which is 1 or more."""
        pairs = sorted((p for p in pairs if self.bounds[p]), key=self.bounds.__getitem__)
        sums = np.cumsum([0, *(self.bounds[p] for p in pairs)])
        # The first pairs cannot lift a document to the least score by themselves.
        skipped = int(np.searchsorted(sums, least)) - 1
        if skipped == len(pairs):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        scores = np.zeros(len(self.docs), np.int64)
        for pair in pairs[skipped:]:
            for term in dict.fromkeys(pair):
                places, impacts = self.postings(term)
                scores[places] += impacts
        found = np.flatnonzero(scores)
        for k in range(skipped, 0, -1):
            found = found[scores[found] + sums[k] >= least]
            for term in dict.fromkeys(pairs[k - 1]):
                places, impacts = self.postings(term)
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                if len(places):
                    scores[found] += np.where(places[at] == found, impacts[at], 0)
        found = found[scores[found] >= least]
        return found, scores[found]


def _pairs_of(item: np.ndarray, weights: np.ndarray) -> list[tuple[int, int]]:
    """The item's terms in pairs of neighbours by weight, so that rare words stand together; a term
    left over is paired with itself."""
    terms = item[np.argsort(-weights[item], kind="stable")].tolist()
    terms += terms[-1:] * (len(terms) % 2)
    return [tuple(sorted(pair)) for pair in zip(terms[::2], terms[1::2])]


def _search_pass(docs: DataFrame, texts: list[str | None], keep: int, key: str, text: str) -> DataFrame:
    """``item`` (position in ``texts``), ``doc`` and ``score`` of each item's best documents."""
    spark = docs.sparkSession
    searches = Searches.of(texts)
    counted = materialize(spark, count_terms(docs, searches.terms, key, text), "term_counts")
    filled, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(searches.terms), np.int64)
    for row in counted.select(F.explode("held").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    pairs = [_pairs_of(item, weights) for item in searches.items]
    shared = spark.sparkContext.broadcast((weights, pairs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(pairs)
        for batch in batches:
            doc, n = (batch.column(c).to_numpy() for c in ("doc", "n"))
            held, times = batch.column("held"), batch.column("times").flatten().to_numpy()
            terms, places = held.flatten().to_numpy(), np.repeat(np.arange(len(doc)), held.value_lengths().to_numpy())
            spread = 50 + 50 * n * filled // max(length, 1)
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * spread[places]))
            block = Block(doc, terms, places, impacts, len(weights))
            for pair in {p for own in pairs for p in own}:
                block.add_pair(*pair)
            for i, own in enumerate(pairs):
                scores, ids = best[i]
                found, points = block.search(own, max(1, int(scores[-1])) if len(scores) == keep else 1)
                if len(found):
                    scores, ids = np.concatenate([scores, points]), np.concatenate([ids, doc[found]])
                    order = np.lexsort((ids, -scores))[:keep]
                    best[i] = scores[order], ids[order]
        sizes = [len(scores) for scores, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()),
                                              pa.array(np.concatenate([ids for _, ids in best])),
                                              pa.array(np.concatenate([scores for scores, _ in best]))], ["item", "doc", "score"])

    return counted.mapInArrow(search, "item int, doc long, score long")


def best_documents(docs: DataFrame, items: DataFrame, keep: int = 50, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each row of ``items`` its ``keep`` best documents: ``item_key``, ``rank`` from 1, ``key``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A term counts
    more the fewer documents hold it, the more often a document holds it and the shorter the document
    is. Only scores above 0 count; equal scores come by ascending id, a missing id first. Null and
    empty texts match nothing, repeated rows count each time, and other columns are left out.
    Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    kind, out = items.schema[item_key].dataType, None
    rows = items.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).toLocalIterator()
    while batch := list(islice(rows, ITEMS_PER_PASS)):
        names = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(batch)], f"item int, id {kind.simpleString()}")
        found = top_n_per_group(_search_pass(docs, [row["text"] for row in batch], keep, key, text),
                                ["item"], [F.desc("score"), F.asc("doc")], keep)
        named = found.join(F.broadcast(names), "item").select(
            F.col("id").alias(item_key), "rank", F.expr(f"nullif(doc, {_NO_ID + 1} - 1)").alias(key), "score")
        out = named if out is None else out.unionByName(named)
    return out if out is not None else spark.createDataFrame([], f"{item_key} {kind.simpleString()}, rank int, {key} long, score long")


def benchmark_search(spark, tables_dir: str) -> DataFrame:
    """The 50 best documents of ``documents`` for every item of ``benchmark``."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(docs, items)
