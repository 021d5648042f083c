"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

A document is a weighted set: its five-word shingles, each weighted by its count in the document
times its inverse document frequency. Improved consistent weighted sampling draws samples that two
documents share with a probability equal to their weighted Jaccard similarity. Bands of samples
form bucket keys, documents of a bucket are compared with the bucket's leaders, and a link is kept
if the weighted Jaccard similarity, computed from the whole shingle sets, reaches the threshold.
Linked documents form a class. Where a bucket then still holds several classes, all pairs between
them are tested against an upper bound of their similarity, and those that pass are compared too.

Document frequencies come from a counting sketch of fixed width over all documents. Shingles that
share a counter raise each other's count by the same share of the corpus at every size, so rare
shingles weigh alike and only widespread ones (boilerplate) weigh less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.filters import KeyFilter
from tessera.llm.graph import connected_components
from tessera.llm.words import batches_of, hash_shingles, hash_words, mix
from tessera.session import materialize, ship_package

SIMILARITY = 0.8
BANDS, SAMPLES_PER_BAND = 16, 5
SKETCH_BITS = 18
_SKETCH_PARTS = 16
_SLICE = 2 << 20
_PROFILE_WIDTH = 128
_BLOCK = 512
#: Comparisons per document and block in the first pass over a bucket's classes; the second has all.
_FIRST_PASS = 2


class _Shingled:
    """Distinct shingles (32-bit hashes) of a slice of texts with their counts, text by text."""

    def __init__(self, texts: pa.Array):
        shingles = hash_shingles(hash_words(texts))
        owner = np.repeat(np.arange(len(texts), dtype=np.uint64), shingles.counts)
        keys = np.sort(owner << np.uint64(32) | shingles.hashes >> np.uint64(32))
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.counts = np.diff(np.append(begins, len(keys))).astype(np.uint32)
        keys = keys[begins]
        self.ids = keys.astype(np.uint32)
        self.first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))

    def sums(self, values: np.ndarray) -> np.ndarray:
        totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return totals[self.first[1:]] - totals[self.first[:-1]]

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit sums per text, equal exactly for texts with equal shingle counts."""
        entry = self.ids.astype(np.uint64) << np.uint64(32) | self.counts
        return self.sums(mix(entry)).view(np.int64), self.sums(mix(~entry)).view(np.int64)


def _document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Number of documents per sketch counter, over all documents. Every task adds up its own
    counters before the shuffle; the total has a fixed size."""
    per_part = (1 << SKETCH_BITS) // _SKETCH_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for piece in batches_of(batch, text, _SLICE):
                total += np.bincount(_Shingled(piece.column(text)).ids >> (32 - SKETCH_BITS), minlength=len(total))
        for part in range(_SKETCH_PARTS):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "counts": [total[part * per_part:(part + 1) * per_part].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if totals:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int32()),
                                              "counts": [v.tobytes() for v in totals.values()]})

    schema = "part int, counts binary"
    parts = docs.select(text).mapInArrow(count, schema).repartition(_SKETCH_PARTS, "part").mapInArrow(add, schema)
    total = np.zeros((_SKETCH_PARTS, per_part), np.int64)
    for row in parts.toLocalIterator():
        total[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return total.ravel()


class _Sampler:
    """Improved consistent weighted sampling with random variables drawn from tables.

    The tables are filled once on the driver and shipped, so all machines take the same samples.
    """

    def __init__(self, frequencies: np.ndarray, documents: int):
        self.idf = np.log1p((documents + 1) / (frequencies + 1)).astype(np.float32)
        draws = (mix(np.arange(1, 4 * 65536 + 1, dtype=np.uint64)) >> np.uint64(11)).astype(np.float64) + 0.5
        u = (draws / 2.0 ** 53).reshape(4, 65536)
        gamma = -np.log(u[0] * u[1])
        self.r, self.r_inverse = gamma.astype(np.float32), (1 / gamma).astype(np.float32)
        self.log_c = np.log(-np.log(u[2] * u[3])).astype(np.float32)
        self.seeds = mix(np.arange(1, BANDS * SAMPLES_PER_BAND + 1, dtype=np.uint64) << np.uint64(20)).astype(np.uint32)

    def weights(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.idf[ids >> (32 - SKETCH_BITS)] * counts.astype(np.float32)

    def band_keys(self, texts: _Shingled) -> np.ndarray:
        """One 64-bit key per text and band; texts without shingles get 0."""
        keys = np.zeros((BANDS, len(texts.first) - 1), np.uint64)
        full = np.flatnonzero(np.diff(texts.first))
        if not len(full):
            return keys.view(np.int64)
        starts = texts.first[:-1][full]
        # Rounded, so that a last bit of the logarithm cannot move a sample.
        log_w = np.round(np.log(self.weights(texts.ids, texts.counts)) * np.float32(256)) / np.float32(256)
        for k, seed in enumerate(self.seeds):
            x = (texts.ids ^ seed) * np.uint32(0x85EBCA6B)
            x ^= x >> np.uint32(15)
            x *= np.uint32(0xC2B2AE35)
            x ^= x >> np.uint32(16)
            low = x & np.uint32(0xFFFF)
            beta = ((x * np.uint32(0x9E3779B1)) >> np.uint32(8)).astype(np.float32) * np.float32(2.0 ** -24)
            steps = np.floor(log_w * self.r_inverse[low] + beta)
            a = self.log_c[x >> np.uint32(16)] - self.r[low] * (steps - beta + np.float32(1))
            # The smallest value identifies the sampled shingle and its weight step.
            sample = np.minimum.reduceat(a, starts).view(np.uint32).astype(np.uint64)
            band = k // SAMPLES_PER_BAND
            keys[band, full] = mix(keys[band, full] * np.uint64(0x9E3779B97F4A7C15) + sample + np.uint64(band + 1))
        return keys.view(np.int64)


def _signatures(docs: DataFrame, doc_id: str, text: str, sampler) -> DataFrame:
    bands = [f"band{i}" for i in range(BANDS)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch, "text", _SLICE):
                texts = _Shingled(piece.column("text"))
                keys = sampler.value.band_keys(texts)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("text_key"), *map(pa.array, texts.fingerprints()), *map(pa.array, keys)],
                    ["doc_id", "text_key", "print1", "print2", *bands])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.lit(1), text).alias("text_key"))
    return rows.mapInArrow(sign, "doc_id long, text_key long, print1 long, print2 long, " + ", ".join(f"{b} long" for b in bands))


def _members(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select("node", *columns, F.explode(F.array(*[f"band{i}" for i in range(BANDS)])).alias("bucket"))


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of a document and a leader of one of its buckets.

    A bucket's leaders are its smallest node and one that differs from band to band. Pairs grow
    with the documents, not with the square of a bucket, and a hot bucket's leaders come from a
    partial aggregate.
    """
    members = _members(nodes)
    leaders = (members.groupBy("bucket")
               .agg(F.min("node").alias("first"), F.max("node").alias("last"),
                    F.min_by("node", F.xxhash64("node", "bucket")).alias("drawn"))
               .filter("first < last"))
    met = members.join(leaders, "bucket")
    return (met.select("node", F.explode(F.array("first", "drawn")).alias("leader")).filter("node <> leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())


def _shingle_sets(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the ``wanted`` (node, print1, print2). A bit filter of fixed size drops most
    other documents before the shuffle; the join decides."""
    shared = docs.sparkSession.sparkContext.broadcast(KeyFilter(wanted, "print1"))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch, text, _SLICE):
                texts = _Shingled(piece.column(text))
                one, two = texts.fingerprints()
                hits = shared.value.passes(one.view(np.uint64))
                sets = [np.concatenate([texts.ids[a:b], texts.counts[a:b]]).tobytes()
                        for a, b in zip(texts.first[hits], texts.first[hits + 1])]
                yield pa.RecordBatch.from_arrays([pa.array(one[hits]), pa.array(two[hits]), pa.array(sets, pa.binary())],
                                                 ["print1", "print2", "shingles"])

    found = docs.select(text).mapInArrow(collect_sets, "print1 long, print2 long, shingles binary")
    # Copies have equal sets; one is kept per task before the shuffle.
    return found.dropDuplicates(["print1", "print2"]).join(wanted, ["print1", "print2"]).select("node", "shingles")


def _links(pairs: DataFrame, sets: DataFrame, sampler, similarity: float) -> DataFrame:
    def weigh(value) -> tuple[np.ndarray, np.ndarray]:
        both = np.frombuffer(value.as_buffer(), np.uint32)
        return both[:len(both) // 2], both[len(both) // 2:]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sampler.value.weights
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"))):
                (ids, counts), (other, other_counts) = weigh(x), weigh(y)
                at = np.minimum(np.searchsorted(other, ids), len(other) - 1)
                same = other[at] == ids
                shared = weights(ids[same], np.minimum(counts[same], other_counts[at[same]])).sum(dtype=np.float64)
                union = weights(ids, counts).sum(dtype=np.float64) + weights(other, other_counts).sum(dtype=np.float64) - shared
                keep[i] = shared >= similarity * union
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    joined = (pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
              .select("a", "b", "shingles_a", "shingles_b"))
    return joined.mapInArrow(verify, "a long, b long")


def _profiles(sets: DataFrame, sampler) -> DataFrame:
    """The weights of each shingle set added up in a few counters. The smaller values of two
    profiles add up to no less than the weight that the sets share."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = []
            for value in batch.column("shingles"):
                both = np.frombuffer(value.as_buffer(), np.uint32)
                ids, counts = both[:len(both) // 2], both[len(both) // 2:]
                sums = np.bincount(ids % _PROFILE_WIDTH, sampler.value.weights(ids, counts), _PROFILE_WIDTH)
                profiles.append(sums.astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(profiles, pa.binary())], ["node", "profile"])

    return sets.mapInArrow(add_up, "node long, profile binary")


def _pairs_between_classes(nodes: DataFrame, roots: DataFrame, sets: DataFrame, sampler, similarity: float, most: int | None) -> DataFrame:
    """Pairs of a bucket that are in different classes and may reach ``similarity``; at most
    ``most`` per document and block, those with the smallest nodes, if it is given.

    A bucket's members are dealt into blocks, and every two blocks meet in a group of their own.
    Blocks of the bucket's largest class do not meet each other.
    """
    members = _members(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "root")
    classes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    # Two members have met already, as one of them leads.
    mixed = (classes.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"))
             .filter("n > n_main and n > 2")
             .select("bucket", "main", F.ceil(F.col("n_main") / _BLOCK).alias("main_blocks"), F.ceil((F.col("n") - F.col("n_main")) / _BLOCK).alias("blocks")))
    place = F.xxhash64("node", "bucket")
    in_main = F.col("root") == F.col("main")
    dealt = materialize(nodes.sparkSession, members.join(mixed, "bucket").select(
        "bucket", "node", "root",
        F.when(in_main, F.col("blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "blocks")).alias("block"),
        (F.when(in_main, F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks")) - 1).alias("last")), "mixed-buckets")
    profiles = _profiles(sets.join(dealt.select("node").distinct(), "node", "left_semi"), sampler)
    met = (dealt.join(profiles, "node").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
           .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "root", "profile"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        low, high, block, node, root = (group.column(c).to_numpy() for c in ("low", "high", "block", "node", "root"))
        profiles = np.frombuffer(b"".join(group.column("profile").to_pylist()), np.float32).reshape(-1, _PROFILE_WIDTH)
        weights = profiles.sum(1)
        others = np.flatnonzero(block == high)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(block == low):
            near = others[(root[others] != root[i]) & ((node[others] < node[i]) | (low[0] < high[0]))]
            shared = np.minimum(profiles[near], profiles[i]).sum(1)
            # A little less than the threshold, for what rounding may take off the sums.
            near = near[shared * (1 + similarity) >= similarity * (weights[near] + weights[i]) * 0.9999][:most]
            a.append(np.minimum(node[near], node[i]))
            b.append(np.maximum(node[near], node[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return met.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_key`` (hash of the text), ``class_key`` (unique to
    the class of near duplicates), ``class_id`` (smallest doc_id of the class) and ``chosen`` (true
    for one text of the class, held by the smallest id).

    Words are runs of letters and digits, without case. Texts of one to four words are one shingle.
    Texts without any word (null, empty, punctuation) form one class. Rows repeated as a whole stay
    repeated, with equal results. A class without any non-null id has a null ``class_id``. An empty
    table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    frequencies = _document_frequencies(docs, text)
    sampler = spark.sparkContext.broadcast(_Sampler(frequencies, docs.count()))
    signed = materialize(spark, _signatures(docs, doc_id, text, sampler).withColumn("row", F.monotonically_increasing_id()), "signatures")
    prints = ["print1", "print2"]
    nodes = materialize(spark, signed.groupBy(*prints).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("low_id"),
        *[F.max(f"band{i}").alias(f"band{i}") for i in range(BANDS)]), "distinct-texts")
    pairs = materialize(spark, _candidates(nodes.filter("band0 <> 0")), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(spark, nodes.drop("low_id").join(ends, "node"), "compared")
    sets = materialize(spark, _shingle_sets(docs, text, wanted.select("node", *prints)), "shingle-sets")
    links = materialize(spark, _links(pairs, sets, sampler, similarity), "links")
    roots = connected_components(links)
    for most in (_FIRST_PASS, None):
        between = materialize(spark, _pairs_between_classes(wanted, roots, sets, sampler, similarity, most), "pairs-between-classes")
        if between.isEmpty():
            break
        found = materialize(spark, _links(between.join(pairs, ["a", "b"], "left_anti"), sets, sampler, similarity), "links")
        pairs = pairs.union(between)
        if not found.isEmpty():
            links = links.union(found)
            roots = connected_components(links)
    rooted = nodes.select("node", "low_id", *prints).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min("low_id").alias("class_id"),
                                         F.min_by("node", F.struct(F.col("low_id").isNull(), "low_id", "node")).alias("chosen_node"))
    decided = materialize(spark, rooted.join(classes, "root").select(
        *prints, F.col("root").alias("class_key"), "class_id", "low_id", (F.col("node") == F.col("chosen_node")).alias("first_text")), "classes")
    return (signed.select("doc_id", "text_key", *prints).join(decided, prints)
            .select("doc_id", "text_key", "class_key", "class_id",
                    (F.col("first_text") & F.col("doc_id").eqNullSafe(F.col("low_id"))).alias("chosen")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each class stays, unchanged.

    The row kept is one with the smallest non-null id. Where several rows carry that id and the
    chosen text, one of them stays.
    """
    chosen = (near_duplicate_classes(docs, doc_id, text, similarity).filter("chosen")
              .groupBy("class_key", "doc_id").agg(F.min("text_key").alias("text_key"), F.count("*").alias("rows")))
    chosen = materialize(docs.sparkSession, chosen, "chosen")

    def held(which: str) -> DataFrame:
        keys = chosen.filter(which).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        same = keys["_id"].eqNullSafe(docs[doc_id].cast("long")) & (keys["_key"] == F.xxhash64(F.lit(1), docs[text]))
        return docs.join(keys, same, "left_semi")

    repeated = held("rows > 1")
    return held("rows = 1").unionByName(repeated.dropDuplicates([doc_id, text]))


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_classes(docs).drop("text_key", "class_key")
