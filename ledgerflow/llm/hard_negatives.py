"""Hard negatives for contrastive training.

A hard negative of an anchor and its positive is a vector of another label that
is nearly as near to the anchor as the positive. All anchors are compared with
all vectors, tile by tile: a tile of anchors and one of candidates are whole-number
matrices, multiplied by Strassen's recursion, which needs seven products of half
the size where eight are usual. Sums and products of 64-bit integers are exact, so
the scores are, too. Each tile leaves a small heap of the best candidates for each
anchor. Heaps merge into one another in any order, within a task and between tasks.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialise, ship_package

ANCHORS, CANDIDATES = 2048, 8192  # rows of a task's group, about
TILE = 1024                       # candidates multiplied at a time
LEAF = 32                         # products with a side of this length or less are multiplied out
NONE = np.iinfo(np.int64).min     # score of a free place in a heap


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices, by Strassen's recursion; odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heap:
    """The best k candidates of each anchor, best first: highest score, then smallest id."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray):
        self.scores, self.ids = scores, ids

    @classmethod
    def of(cls, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> Heap:
        """Picks from one tile; ``ids`` ascend, so the first of equal scores has the smallest id."""
        left, every = np.where(allowed, scores, NONE), np.arange(len(scores))
        best, at = np.empty((len(scores), k), np.int64), np.empty((len(scores), k), np.int64)
        for place in range(k):
            first = left.argmax(axis=1)
            best[:, place], at[:, place] = left[every, first], ids[first]
            left[every, first] = NONE
        return cls(best, at)

    def merge(self, other: Heap) -> Heap:
        scores, ids = np.hstack([self.scores, other.scores]), np.hstack([self.ids, other.ids])
        order = np.lexsort((ids, ~scores))[:, :self.scores.shape[1]]  # ~ turns the order round without overflow
        return Heap(np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _tiles(anchors: pd.DataFrame, candidates: pd.DataFrame, width: int):
    """Scores of all anchors with one tile of candidates after the other, the tile's ids, and where labels are equal."""
    candidates = candidates.sort_values("vec_id")
    labels = pd.factorize(pd.concat([anchors["label"], candidates["label"]]))[0]
    mine, theirs = labels[:len(anchors)], labels[len(anchors):]
    a, c, ids = _matrix(anchors["v"], width), _matrix(candidates["v"], width), candidates["vec_id"].to_numpy()
    for at in range(0, len(ids), TILE):
        tile = slice(at, at + TILE)
        yield product(a, c[tile].T), ids[tile], mine[:, None] == theirs[tile]


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> tuple[DataFrame, int]:
    """vec_id, label and v (whole numbers) of the rows that take part, and the length of the longest vector."""
    x = F.col(vector_col).cast("array<double>")
    finite = ~F.exists(x, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"),
        F.transform(x, lambda e: F.floor(e * F.lit(float(scale)))).alias("v"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.*")
    rows = materialise(rows)
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    most = isqrt((1 << 63) // (100 * width)) - 1
    return rows.where(~F.exists("v", lambda e: (e > most) | (e < -most))), width


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``is_anchor`` is a condition on ``vec_id``. A component x counts as
    floor(``scale`` * x); a score is the inner product with the anchor. An
    anchor's positives are its best other vectors of the same label. For each of
    them, the negatives are the best vectors of other labels with a score from
    ``low`` to ``high`` percent of the positive's. Higher scores are better, then
    smaller ids. A pair without a negative gives no row.

    Rows without an id, label or vector take no part, nor do those with null or
    non-finite components, or with components so large (beyond a hundred thousand) that a
    score might not fit in 64 bits. Repeated ids count once, with their smallest
    label and vector. Short vectors are filled up with zeros. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows, width = _whole_vectors(vectors, id_col, vector_col, label_col, scale)
    anchors = rows.where(is_anchor)
    count, asked = rows.count(), anchors.count()
    groups, asked_groups = max(1, -(-count // CANDIDATES)), max(1, -(-asked // ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    grid = ["a_group", "c_group"]
    candidates = rows.select("*", place(groups).alias("c_group"), every(asked_groups).alias("a_group")).groupBy(*grid)

    def best_positives(near: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        return found(near, of, lambda scores, ids, same: [Heap.of(scores, ids, same & (near["vec_id"].to_numpy()[:, None] != ids), positives)])

    def best_negatives(near: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        wanted = [np.array([p[i]["score"] if i < len(p) else NONE for p in near["positives"]], np.int64) for i in range(positives)]

        def windows(scores, ids, same):
            for score in wanted:
                known = score != NONE
                least, most = np.where(known, -(-score * low // 100), 0), np.where(known, score * high // 100, -1)
                yield Heap.of(scores, ids, ~same & (scores >= least[:, None]) & (scores <= most[:, None]), negatives)
        return found(near, of, windows)

    def found(near: pd.DataFrame, of: pd.DataFrame, heaps_of) -> pd.DataFrame:
        """The heaps of all tiles merged; heap after heap, a row for each place that is taken."""
        heaps = None
        if len(near):
            for tile in _tiles(near, of, width):
                new = list(heaps_of(*tile))
                heaps = new if heaps is None else [old.merge(one) for old, one in zip(heaps, new)]
        out = [pd.DataFrame({"anchor_id": near["vec_id"].to_numpy()[at], "heap": number, "vec_id": heap.ids[at, in_heap], "score": heap.scores[at, in_heap]})
               for number, heap in enumerate(heaps or []) for at, in_heap in [np.nonzero(heap.scores != NONE)]]
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "heap": [], "vec_id": [], "score": []}, dtype="int64")

    def search(of: DataFrame, heaps, k: int) -> DataFrame:
        dealt = of.select("*", place(asked_groups).alias("a_group"), every(groups).alias("c_group"))
        parts = dealt.groupBy(*grid).cogroup(candidates).applyInPandas(heaps, "anchor_id bigint, heap int, vec_id bigint, score bigint")
        best = Window.partitionBy("anchor_id", "heap").orderBy(F.desc("score"), "vec_id")
        return parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    chosen = search(anchors, best_positives, positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives"))
    chosen = materialise(anchors.join(chosen, "vec_id"))
    pairs = search(chosen, best_negatives, negatives)
    positive = F.get("positives", "heap")
    return pairs.join(chosen.select(F.col("vec_id").alias("anchor_id"), "positives"), "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
