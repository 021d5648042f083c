"""Log probabilities of whole texts under a model of word pairs learnt from the other texts.

The model counts every word and every pair of neighbours, however rare, so it grows with the texts.
The probability of a word w after v is ``(c(v, w) + PRIOR * p(w)) / (c(v) + PRIOR)`` with p(w) the
add-one share of w.

Words and pairs that make up at least 2**-20 of all tokens, at most about a million of each at any
corpus size, are sent to all tasks as a compact trie. The places of all others meet in buckets, by a
hash of the rare word or pair, and are counted and scored there. The buckets have about equal sizes,
because what is frequent stands in the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ngram_trie import NgramTrie
from tessera.llm.words import SPACED, batches_of, hash_words, mix
from tessera.session import materialize, ship_package

PRIOR = 1000.0
FREQUENT_SHARE = 2.0 ** -20
END = mix(np.array([0xE4D], np.uint64))[0]
_SLICE = 4 << 20
_BUCKET_TOKENS = 8 << 20
_SUMS = {"row": "long", "doc_id": "long", "held_out": "boolean", "n_tokens": "long", "n_known": "long",
         "base_score": "double", "score": "double"}
_PLACES = {"bucket": "int", "pairs": "array<long>", "pair_words": "array<int>", "pair_rows": "array<long>",
           "rare": "array<long>", "rare_pairs": "array<long>", "rare_rows": "array<long>",
           "texts": f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in _SUMS.items())}>>"}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each, the token before each (the end token
    before a first word), and the position of the text that each belongs to."""
    words = hash_words(texts, SPACED)
    tokens = np.insert(words.hashes, words.first[1:], END)
    # Every text ends with the end token, so the one before a first word is there already.
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, before, np.repeat(np.arange(len(texts)), words.counts + 1)


def _counts(texts: DataFrame, keys_of) -> DataFrame:
    """Occurrences of each key over all texts: added up per batch, then per task, then in full."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [keys_of(piece.column("text")) for piece in batches_of(batch, "text", _SLICE)]
            if parts:
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys with at least ``least`` occurrences, sorted, and their counts."""
    table = counts.filter(F.col("n") >= F.lit(float(least))).toArrow()
    keys, n = (table.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("key", "n"))
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], n[order]


def train(texts: DataFrame, frequent_share: float = FREQUENT_SHARE) -> tuple[NgramTrie, int, int]:
    """The trie of frequent words and pairs, the number of tokens and of distinct ones. A pair's
    number is log10 of ``c(v, w) + PRIOR * p(w)``."""
    spark = texts.sparkSession
    counts = materialize(spark, _counts(texts, lambda column: _tokens(column)[0]), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(2.0, tokens * frequent_share)
    trie = NgramTrie(*_frequent(counts, least))
    shared = spark.sparkContext.broadcast(trie)

    def pairs_of(column: pa.Array) -> np.ndarray:
        hashes, before, _ = _tokens(column)
        model = shared.value
        words, contexts = model.index.find(hashes), model.index.find(before)
        both = (words >= 0) & (contexts >= 0)  # a pair is frequent only if both its words are
        return (contexts[both] * model.words + words[both]).astype(np.uint64)

    pairs, n = _frequent(_counts(texts, pairs_of), least)
    last = (pairs % np.uint64(max(1, trie.words))).astype(np.int64)
    trie.add_pairs(pairs, np.log10(n + PRIOR * (trie.counts[last] + 1) / (tokens + distinct + 1)))
    return trie, tokens, distinct


def _by_bucket(keys: np.ndarray, n: int, *columns: np.ndarray) -> list[pa.ListArray]:
    """Each column as ``n`` lists, one per bucket of the keys."""
    buckets = (keys % np.uint64(n)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(buckets, minlength=n))]).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(column[order])) for column in columns]


def _learnt(keys: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    """For each place, how many training places have the same key."""
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, ~held_out)[which] if len(keys) else np.zeros(0)


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one counts of single words) and ``score`` (word pairs), both log10 of the text.

    Texts whose crc32 of the id, as text, leaves 2 when divided by 7 are held out of training; a
    null id does not. Tokens are runs without ASCII white space, with A-Z lower-cased, and one end
    per text, so a null or empty text has one token. Repeated rows count and score each.
    ``frequent_share`` only decides what the trie holds; scores differ by its rounding at most.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    trie, tokens, distinct = train(rows.filter("not held_out"), frequent_share)
    shared = spark.sparkContext.broadcast(trie)
    mass = float(tokens + distinct + 1)
    buckets = 8 + tokens // _BUCKET_TOKENS

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per slice of texts and bucket, the places that are counted there. One bucket also takes
        the texts themselves, with their sums over what the trie holds."""
        model = shared.value
        log_share, log_context = np.log10((model.counts + 1) / mass), np.log10(model.counts + PRIOR)
        for batch in batches:
            for piece in batches_of(batch, "text", _SLICE):
                hashes, before, owner = _tokens(piece.column("text"))
                words, contexts = model.index.find(hashes), model.index.find(before)
                known = words >= 0
                pairs = np.full(len(words), -1, np.int64)
                both = np.flatnonzero(known & (contexts >= 0))
                pairs[both] = model.find_pairs(contexts[both], words[both])
                base, score = np.zeros(len(words)), np.zeros(len(words))
                base[known], score[known] = log_share[words[known]], -log_context[words[known]]
                score[pairs >= 0] += model.values(pairs[pairs >= 0])
                size, row = len(piece), piece.column("row").to_numpy()
                texts = pa.StructArray.from_arrays(
                    [piece.column("row"), piece.column("doc_id"), piece.column("held_out"), pa.array(np.bincount(owner, minlength=size)),
                     pa.array(np.bincount(owner, known, size).astype(np.int64)), pa.array(np.bincount(owner, base, size)),
                     pa.array(np.bincount(owner, score, size))], list(_SUMS))
                ends = np.where(np.arange(buckets + 1) > row[0] % buckets, size, 0).astype(np.int32)
                # The lowest bit of a place's row tells whether its text is held out.
                marked = (row << 1 | piece.column("held_out").to_numpy(zero_copy_only=False))[owner]
                both_words = mix(before * np.uint64(3) + hashes)
                other, rare = np.flatnonzero(known & (pairs < 0)), np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(buckets, dtype=np.int32)),
                     *_by_bucket(both_words[other], buckets, both_words[other].view(np.int64), words[other].astype(np.int32), marked[other]),
                     *_by_bucket(hashes[rare], buckets, hashes[rare].view(np.int64), both_words[rare].view(np.int64), marked[rare]),
                     pa.ListArray.from_arrays(pa.array(ends), texts)], list(_PLACES))

    def count_places(bucket: pa.Table) -> pa.Table:
        """The bucket's texts, and per text the sums over its places in the bucket."""
        def column(name: str) -> np.ndarray:
            return bucket.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)

        share = (shared.value.counts + 1) / mass
        at, rare_at = column("pair_rows"), column("rare_rows")
        score = np.log10(_learnt(column("pairs"), at & 1 == 1) + PRIOR * share[column("pair_words")])
        word_count = _learnt(column("rare"), rare_at & 1 == 1)
        rare_share = (word_count + 1) / mass
        rare_score = np.log10(_learnt(column("rare_pairs"), rare_at & 1 == 1) + PRIOR * rare_share) - np.log10(word_count + PRIOR)
        row, which = np.unique(np.concatenate([at, rare_at]) >> 1, return_inverse=True)
        of_rare, size = which[len(at):], len(row)
        sums = pa.table([row, pa.nulls(size, pa.int64()), pa.nulls(size, pa.bool_()), pa.nulls(size, pa.int64()),
                         np.bincount(of_rare, word_count > 0, size).astype(np.int64), np.bincount(of_rare, np.log10(rare_share), size),
                         np.bincount(which, np.concatenate([score, rare_score]), size)], list(_SUMS))
        texts = bucket.column("texts").combine_chunks().flatten()
        return pa.concat_tables([sums, pa.Table.from_struct_array(texts).cast(sums.schema)])

    return (rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(places, _ddl(_PLACES))
            .groupBy("bucket").applyInArrow(count_places, _ddl(_SUMS))
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("row"))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Log probabilities of every document of ``documents``."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
