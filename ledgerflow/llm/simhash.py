"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint has a bit set where most of its word shingles' hashes
have it set. Fingerprints within a few bits of each other link their documents.

The index factors shared bit patterns into upper nodes. At the top, the 64 bits
are cut into one part more than the allowed distance: two fingerprints within
that distance agree in at least one part, so each fingerprint stands under one
node per part, and nodes are searched apart from each other. A node with too
many fingerprints is split again by its remaining bits, under the same rule.
Inside a node, fingerprints are sorted by their rank in the Gray code, so that
neighbours share bits; groups of neighbours keep the bits that all members
share, and two groups are passed over as a whole once their shared bits differ
too much.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.components import connected_components
from ledgerflow.session import materialise, ship_package

BITS = 64
SEED = 42
NODE_LIMIT = 2048  # fingerprints that one search holds
GROUP = 16         # members or groups under one upper group


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 255):  # sums of 255 bits fit a byte
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(shingle: int):
    @F.pandas_udf(T.LongType())
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in text], dtype="int64")
    return fingerprint


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _close_pairs(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within the distance; codes are in Gray order."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]  # a pattern and the bits that all below share
    while len(levels[-1][0]) > GROUP:
        pattern, shared = levels[-1]
        starts = np.arange(0, len(pattern), GROUP)
        first = np.repeat(pattern[starts], np.diff(np.append(starts, len(pattern))))
        levels.append((pattern[starts], ~np.bitwise_or.reduceat((pattern ^ first) | ~shared, starts)))
    left, right = np.triu_indices(len(levels[-1][0]))
    for level in range(len(levels) - 1, -1, -1):
        pattern, shared = levels[level]
        near = np.bitwise_count((pattern[left] ^ pattern[right]) & shared[left] & shared[right]) <= distance
        left, right = left[near], right[near]
        if level:
            below = len(levels[level - 1][0])
            step = np.arange(GROUP)
            left, right = np.broadcast_arrays(left[:, None, None] * GROUP + step[:, None], right[:, None, None] * GROUP + step)
            left, right = left.ravel(), right.ravel()
            inside = (left <= right) & (right < below)
            left, right = left[inside], right[inside]
    apart = left < right
    return left[apart], right[apart]


def node_links(codes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one node into its components, one fewer than members each."""
    codes = np.unique(codes).view(np.uint64)
    codes = codes[np.argsort(_gray_rank(codes))]
    left, right = _close_pairs(codes, distance)
    if not len(left):
        return []
    label = np.arange(len(codes))
    while True:
        new = label.copy()
        np.minimum.at(new, right, label[left])
        np.minimum.at(new, left, label[right])
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(codes)))
    signed = codes.view(np.int64)
    return list(zip(signed[moved].tolist(), signed[label[moved]].tolist()))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _finer(mask: int, distance: int) -> list[int]:
    """The mask joined with each of distance + 1 parts of the bits outside it."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    cuts = [len(free) * k // (distance + 1) for k in range(distance + 2)]
    return [mask | sum(1 << b for b in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def fingerprint_links(codes: DataFrame, distance: int, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column ``code``) within the distance into components."""
    masks = _finer(0, distance)
    open_rows = codes.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    done = []
    while True:
        open_rows = open_rows.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        crowded = materialise(open_rows.groupBy("mask", "pattern").count().where(F.col("count") > node_limit).drop("count"))
        if crowded.isEmpty():
            done.append(open_rows)
            break
        open_rows = materialise(open_rows.join(crowded.withColumn("crowded", F.lit(True)), ["mask", "pattern"], "left"))
        done.append(open_rows.where("crowded is null").drop("crowded").select("code", "mask", "pattern"))
        finer = {m: _finer(m, distance) for m in masks}
        masks = sorted({m for ms in finer.values() for m in ms})
        below = F.create_map(*[x for m, ms in finer.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in ms]))])
        open_rows = open_rows.where("crowded").select("code", F.explode(below[F.col("mask")]).alias("mask"))
    nodes = done[0]
    for more in done[1:]:
        nodes = nodes.union(more.select(*nodes.columns))

    @F.pandas_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
    def links(members: pd.Series) -> pd.Series:
        return pd.Series([node_links(np.asarray(m, dtype=np.int64), distance) for m in members], dtype=object)

    return (nodes.groupBy("mask", "pattern").agg(F.collect_list("code").alias("members")).where(F.size("members") > 1)
            .select(F.explode(links("members")).alias("l")).select("l.a", "l.b").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          distance: int = 3, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint, component_id.

    Words are runs without ASCII white space, with A-Z in lower case; a text
    with fewer words than a shingle is one shingle. Null, empty and blank texts
    have fingerprint zero and are linked like any others. ``component_id`` is the
    smallest id that can be reached over links, null where no member has an id.
    Exact copies share a fingerprint, which is indexed once, however many there are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    prints = materialise(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(shingle)(F.col(text_col)).alias("code")))
    codes = materialise(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(fingerprint_links(codes, distance, node_limit))
    members = codes.join(found, codes["code"] == found["node"], "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    groups = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_code = members.join(groups, "component").select("code", "component_id")
    return prints.join(of_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the smallest doc_id, those without an id last.

    Expects ``doc_id`` and ``text``. Of different texts that share an id, the one with
    the smallest hash counts as first, so reruns keep the same document.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                   F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), "text"), "key", shingle=shingle, distance=distance)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    whole = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return whole.join(first, F.col("key") == F.col("kept"), "left_semi").dropDuplicates(["key"]).select("row.*")
