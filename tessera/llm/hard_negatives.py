"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products, found by a vertical scan: vectors are laid out by dimension, and each
anchor reads the dimensions in which it is largest first. What the unread dimensions can still add at
least and at most follows from each dimension's range in the block, so rows that can no longer reach
a wanted score leave the candidates early.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_n_per_group
from tessera.session import materialize, ship_package

#: Anchors compared with all rows in one pass; more anchors take more passes.
ANCHORS_PER_PASS = 1 << 13
#: Components are whole numbers of at most this size, so that sums are exact in doubles.
MOST = 1 << 20
#: Dimensions read between two looks at the candidates.
_STEP = 8

#: For each anchor its windows of wanted scores, one row each: lowest and highest.
Windows = list[np.ndarray]


def whole_vectors(rows: DataFrame, scale: int, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``v``, the components times ``scale`` rounded down, of all complete rows.
    Leaves out rows with a null id, label or vector, or a null or non-finite component."""
    def scaled(x: Column) -> Column:
        return F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-MOST)), F.lit(MOST)).cast("int")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))

    return (rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite))
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(vector, scaled).alias("v")))


def _by_dimension(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """The vectors as a matrix of dimensions by rows. Missing dimensions are 0, and further ones
    than ``dimensions`` left out, as no anchor has them."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((dimensions, len(sizes)))
    own = place < dimensions
    out[place[own], owner[own]] = values[own]
    return out


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Anchors:
        vectors = pa.array([r["v"] for r in rows], pa.list_(pa.int32()))
        dimensions = max(len(r["v"]) for r in rows)
        return cls(np.array([r["id"] for r in rows]), np.array([r["label"] for r in rows]), _by_dimension(vectors, dimensions).T.copy())


class Columns:
    """A block of vectors by dimension, with the range of each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.low, self.high = vectors, vectors.min(1), vectors.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose score lies in one of the windows ``low`` to ``high``, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What the dimensions from each place on can add, at least and at most.
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
        scores = np.zeros(len(rows))
        for at in range(0, len(order), _STEP):
            dims = order[at:at + _STEP]
            scores += anchor[dims] @ self.vectors[np.ix_(dims, rows)]
            rest = min(at + _STEP, len(order))
            candidates = np.zeros(len(rows), bool)
            for lowest, highest in zip(low, high):
                candidates |= (scores + most[rest] >= lowest) & (scores + least[rest] <= highest)
            rows, scores = rows[candidates], scores[candidates]
            if not len(rows):
                break
        return rows, scores


def _scan_all(vectors: DataFrame, anchors: Anchors, same_label: bool, keep: int, windows: Windows) -> DataFrame:
    """Per anchor and window the ``keep`` best rows of the same or of other labels whose score lies in
    the window: ``anchor`` and ``part`` (positions), ``id``, ``score``, and ``rank``."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, windows))
    ship_package(vectors.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = shared.value
        best = {(i, k): (np.zeros(0), np.zeros(0, np.int64)) for i, own in enumerate(windows) for k in range(len(own))}
        floors = [own[:, 0].copy() for own in windows]
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            if not len(ids):
                continue
            block = Columns(_by_dimension(batch.column("v"), anchors.vectors.shape[1]))
            for i, own in enumerate(windows):
                wanted = (labels == anchors.labels[i]) & (ids != anchors.ids[i]) if same_label else labels != anchors.labels[i]
                rows, scores = block.scan(anchors.vectors[i], np.flatnonzero(wanted), floors[i], own[:, 1])
                for k in range(len(own) if len(rows) else 0):
                    inside = (scores >= floors[i][k]) & (scores <= own[k, 1])
                    if inside.any():
                        most, names = (np.concatenate(x) for x in zip(best[i, k], (scores[inside], ids[rows[inside]])))
                        order = np.lexsort((names, -most))[:keep]
                        best[i, k] = most[order], names[order]
                        if len(order) == keep:
                            floors[i][k] = most[order[-1]]
        found = [(i, k, scores, ids) for (i, k), (scores, ids) in best.items() if len(ids)]
        if found:
            sizes = [len(f[3]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([f[0] for f in found], sizes), pa.int32()), pa.array(np.repeat([f[1] for f in found], sizes), pa.int32()),
                 pa.array(np.concatenate([f[3] for f in found])), pa.array(np.concatenate([f[2] for f in found]).astype(np.int64))],
                ["anchor", "part", "id", "score"])

    found = vectors.mapInArrow(scan, "anchor int, part int, id long, score long")
    return top_n_per_group(found, ["anchor", "part"], [F.desc("score"), F.asc("id")], keep)


def hard_negatives(rows: DataFrame, is_anchor: Callable[[str], Column], positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Anchors are the rows whose id meets ``is_anchor`` (a function from a column name to a condition).
    An anchor's positives are its best rows of the same label, without those of its own id. For each
    of them come the best rows of other labels that score from ``window[0]`` to ``window[1]`` percent
    of the positive. Equal scores come by ascending id.

    Components are multiplied by ``scale`` and rounded down; results beyond ``MOST`` count as that.
    Rows with a null id, label or vector, or a null or non-finite component, take no part. A shorter
    vector is filled up with zeros. Repeated rows count each time; other columns are left out.
    """
    spark = rows.sparkSession
    vectors = materialize(spark, whole_vectors(rows, scale, key, vector, label), "vectors")
    kind = rows.schema[key].dataType.simpleString()
    out = spark.createDataFrame([], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long")
    waiting = vectors.filter(is_anchor("id")).toLocalIterator()
    while batch := list(islice(waiting, ANCHORS_PER_PASS)):
        anchors = Anchors.of(batch)
        everything = [np.array([[-np.inf, np.inf]])] * len(batch)
        near = _scan_all(vectors, anchors, True, positives, everything).orderBy("anchor", "rank").collect()
        own: list[list] = [[] for _ in batch]
        for row in near:
            own[row["anchor"]].append(row)
        windows = [np.array([[-(-window[0] * r["score"] // 100), window[1] * r["score"] // 100] for r in rows], float).reshape(-1, 2) for rows in own]
        found = _scan_all(vectors, anchors, False, negatives, windows)
        names = spark.createDataFrame(
            [(r["anchor"], k, int(anchors.ids[r["anchor"]]), r["id"], r["score"]) for rows in own for k, r in enumerate(rows)],
            "anchor int, part int, anchor_id long, positive_id long, positive_score long")
        named = found.join(F.broadcast(names), ["anchor", "part"]).select(
            F.col("anchor_id").cast(kind), F.col("positive_id").cast(kind), "rank", F.col("id").cast(kind).alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"))
        out = out.unionByName(materialize(spark, named, "hard_negatives"))
    return out
