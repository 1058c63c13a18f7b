"""Approximate nearest neighbours with an adaptive scan of dimensions.

Vectors are dealt to the lists of their nearest centroids and turned by a random
rotation, which spreads their differences evenly over the dimensions. A query
scans the lists of its nearest centroids, block of columns by block of columns:
from the distance over the columns read so far, a hypothesis test tells whether
a candidate can still be among the nearest, and most are given up early. What
remains is measured exactly, on the original vectors.

Equal vectors are indexed once, with their smallest ids. Lists are cut into
parts of bounded size, so a crowded region is searched by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import materialise, ship_package

MOST_LISTS = 4096
SAMPLE_PER_LIST = 32       # vectors that the centroids are fitted on
PROBED = 0.7               # share of the lists that a query scans; vectors without clusters need most of them
PART = 4096                # vectors, or queries, in one task's group
COLUMNS = 16
DOUBT = 2.1                # of the hypothesis test; larger gives up later


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and v (doubles), without null ids, zero vectors and null or non-finite components.

    Where lengths differ, those of the most frequent length take part.
    """
    v = F.col("v")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(v, lambda x: x != 0))
    lengths = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size("v") == (lengths["n"] if lengths else 0))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    rng = np.random.default_rng(3)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = _squares(sample, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        used = counts > 0
        centroids[used] = sums[used] / counts[used, None]
    return centroids


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def scan_list(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query and vector positions of all that pass the tests, with exact distances; the k nearest among them."""
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    width, count = queries.shape[1], len(vectors)
    found = []
    for at in range(0, len(queries), 64):
        q = turned_q[at:at + 64]
        partial = _squares(q[:, :COLUMNS], turned_v[:, :COLUMNS])
        if count > k:
            # The k-th distance among some promising candidates bounds the k-th nearest.
            some = np.argpartition(partial, min(8 * k, count) - 1, axis=1)[:, :8 * k]
            bound = np.partition(((q[:, None] - turned_v[some]) ** 2).sum(2), k - 1, axis=1)[:, k - 1]
        else:
            bound = np.full(len(q), np.inf)
        qi, vi = np.divmod(np.arange(partial.size), count)
        distance, seen = partial.ravel(), min(COLUMNS, width)
        while True:
            slack = (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
            alive = distance * (width / seen) <= bound[qi] * slack + 1e-12
            qi, vi, distance = qi[alive], vi[alive], distance[alive]
            if seen >= width:
                break
            block = slice(seen, seen + COLUMNS)
            distance = distance + ((q[qi, block] - turned_v[vi, block]) ** 2).sum(1)
            seen = min(width, seen + COLUMNS)
        found.append((qi + at, vi, np.sqrt(((queries[qi + at] - vectors[vi]) ** 2).sum(1))))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", probed: float = PROBED) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    ``is_query`` is a condition on ``vec_id``. Nearest come first, ties by smaller
    id; if there are fewer than k others, all are returned. Vectors that are null,
    zero or hold null or non-finite components take no part. Repeated ids keep
    their smallest vector. Centroids are fitted on a sample of ``SAMPLE_PER_LIST``
    vectors per list; every vector is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = materialise(usable_vectors(vectors, id_col, vector_col).groupBy("vec_id").agg(F.min("v").alias("v")))
    order = Window.partitionBy("v").orderBy("vec_id")
    classes = materialise(rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
                          .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                          .withColumn("class_id", F.element_at("ids", 1)))
    queries = materialise(rows.where(is_query).select("vec_id", F.col("v").alias("qv"))
                          .join(classes, F.col("qv") == F.col("v")).select(F.col("vec_id").alias("query_id"), "class_id"))
    asked = queries.select(F.col("class_id").alias("asked")).distinct()

    total = classes.count()
    lists = int(max(1, min(MOST_LISTS, total ** 0.5)))
    rate = min(1.0, lists * SAMPLE_PER_LIST / max(total, 1))
    draw = F.shiftrightunsigned(F.xxhash64("class_id"), 11) / F.lit(float(1 << 53))
    sample = np.array([r["v"] for r in classes.where(draw < rate).select("v").collect()], dtype=np.float64)
    if not total or not len(sample):
        lists, sample = 1, np.zeros((1, len((classes.first() or {"v": [0.0]})["v"])))
    lists = min(lists, len(sample))
    centroids = fit_centroids(sample, lists)
    rotation = np.linalg.qr(np.random.default_rng(5).standard_normal((sample.shape[1], sample.shape[1])))[0]

    @F.pandas_udf(T.IntegerType())
    def nearest_list(v: pd.Series) -> pd.Series:
        return pd.Series(_squares(np.stack(v), centroids).argmin(axis=1).astype("int32")) if len(v) else pd.Series([], dtype="int32")

    indexed = materialise(classes.select("class_id", "ids", "v", nearest_list("v").alias("list")))
    sizes = np.zeros(lists, np.int64)
    for row in indexed.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]
    probes = max(1, round(probed * lists))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def near_lists(v: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(v), 1024):
            for nearest in _squares(np.stack(v[at:at + 1024]), centroids).argsort(axis=1):
                enough = int(np.searchsorted(sizes[nearest].cumsum(), k + 1)) + 1  # lists until k others are certain
                out.append(nearest[:max(probes, enough)].tolist())
        return pd.Series(out, dtype=object)

    probing = materialise(indexed.join(asked, F.col("class_id") == F.col("asked"), "left_semi")
                          .select(F.col("class_id").alias("q"), F.col("v").alias("qv"), F.explode(near_lists("v")).alias("list")))
    asks = {r["list"]: r["count"] for r in probing.groupBy("list").count().collect()}

    def parts(of: dict) -> Column:
        return F.get(F.array(*[F.lit(max(1, -(-int(of.get(name, 0)) // PART))) for name in range(lists)]), F.col("list"))

    parts_v, parts_q = parts(dict(enumerate(sizes))), parts(asks)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    vector_parts = indexed.select("list", F.pmod(F.xxhash64("class_id"), parts_v).cast("int").alias("part"),
                                  every(parts_q).alias("q_part"), "class_id", "v")
    query_parts = probing.select("list", every(parts_v).alias("part"), F.pmod(F.xxhash64("q"), parts_q).cast("int").alias("q_part"), "q", "qv")

    def search(near: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        if near.empty or of.empty:
            return pd.DataFrame({"q": [], "class_id": [], "score": []})
        qi, vi, score = scan_list(np.stack(near["qv"]), np.stack(of["v"]), rotation, k + 1)
        got = pd.DataFrame({"q": near["q"].to_numpy()[qi], "class_id": of["class_id"].to_numpy()[vi], "score": score})
        return got.sort_values(["q", "score", "class_id"]).groupby("q").head(k + 1)

    keys = ["list", "part", "q_part"]
    found = query_parts.groupBy(*keys).cogroup(vector_parts.groupBy(*keys)).applyInPandas(search, "q bigint, class_id bigint, score double")
    first = Window.partitionBy("q").orderBy("score", "class_id")
    nearest = found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n")
    members = nearest.join(classes.select("class_id", "ids"), "class_id").select("q", F.explode("ids").alias("vec_id"), "score")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    closest = members.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy("score", "vec_id"))).where(F.col("n") <= k + 1)
    return (queries.join(closest, F.col("class_id") == F.col("q")).where("vec_id <> query_id")
            .withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
