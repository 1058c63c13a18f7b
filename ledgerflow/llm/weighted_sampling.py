"""Document fingerprints by consistent weighted sampling.

A text is a bag of words with counts as weights. For each of the fingerprint's
samples, every word has its own gamma-distributed random numbers, the same in all
texts; with them a word and its weight get a value, and the word of the smallest
value is drawn. Two texts draw the same word at the same level with a probability
equal to their generalised Jaccard similarity: the sum of the smaller counts over
the sum of the larger ones. So the share of equal samples estimates it.

A sample keeps one byte: the low bits of the smallest value, which tell the drawn
word and level apart as a hash would.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.session import materialise, ship_package

SAMPLES = 64
SAMPLE_KEYS = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
TEXTS_AT_ONCE = 256
ROWS_AT_ONCE = 512


@lru_cache(maxsize=1)
def _gamma_values() -> np.ndarray:
    """The 65,536 middle quantiles of the gamma distribution of shape 2."""
    wanted = (np.arange(1 << 16) + 0.5) / (1 << 16)
    low, high = np.zeros(1 << 16), np.full(1 << 16, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return np.round(high, 9)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    values = _gamma_values()
    return values.astype(np.float32), np.log(values).astype(np.float32)


def draw_values(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithm of the value that decides each draw, per word (its hash) and sample.

    r and c are gamma-distributed, beta is uniform; all follow from the word and
    the sample's number alone.
    """
    x = (words[:, None] ^ SAMPLE_KEYS) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    gamma, log_gamma = _tables()
    r = gamma.take((x >> np.uint64(48)).astype(np.intp))
    log_c = log_gamma.take((x >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.intp))
    beta = (x >> np.uint64(8) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2.0 ** -24)
    level = np.floor(np.log(weights)[:, None] / r + beta) if weights.max() > 1 else np.float32(0)
    return log_c - r * (level - beta) - r


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of SAMPLES bytes per text; texts without words give zeros."""
    bags = [Counter(t.split()) for t in texts]
    ends = np.cumsum([len(bag) for bag in bags])
    words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(bags)), np.uint64, ends[-1])
    weights = np.fromiter(chain.from_iterable(bag.values() for bag in bags), np.float32, ends[-1])
    # A word with the same weight in several texts is computed once.
    order = np.lexsort((words, weights))
    w, n = words[order], weights[order]
    new = np.ones(len(order), bool)
    new[1:] = (w[1:] != w[:-1]) | (n[1:] != n[:-1])
    row = np.empty(len(order), np.intp)
    row[order] = np.cumsum(new) - 1
    w, n = w[new], n[new]
    table = np.empty((len(w), SAMPLES), np.float32)
    for at in range(0, len(w), ROWS_AT_ONCE):
        table[at:at + ROWS_AT_ONCE] = draw_values(w[at:at + ROWS_AT_ONCE], n[at:at + ROWS_AT_ONCE])
    least = np.zeros((len(texts), SAMPLES), np.float32)
    for i, (begin, end) in enumerate(zip([0, *ends], ends)):
        if end > begin:
            least[i] = table.take(row[begin:end], axis=0).min(axis=0)
    return (least.view(np.uint32) & 0xFF).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints, row by row; equal bytes by chance are taken off."""
    same = (a == b).mean(axis=1)
    return np.clip((same - 1 / 256) / (1 - 1 / 256), 0, 1)


def edited_text(text: str, other: str) -> str:
    """The last third replaced by the beginning of another text."""
    cut = len(text) // 3
    return text[:len(text) - cut] + other[:cut]


def compare(texts: list[str], others: list[str]) -> dict:
    """Fingerprints of the texts and their edited versions, and likenesses to those and to the other texts."""
    changed = [edited_text(t, o) for t, o in zip(texts, others)]
    distinct = list(dict.fromkeys(chain(texts, others, changed)))
    place = dict(zip(distinct, range(len(distinct))))
    prints = fingerprints(distinct)
    own, other, edited = (prints[[place[t] for t in part]] for part in (texts, others, changed))
    return {"n_chars": [len(t) for t in texts], "edited_hash": [hashlib.sha256(t.encode()).digest() for t in changed],
            "print": [p.tobytes() for p in own], "edited_print": [p.tobytes() for p in edited],
            "near_edited": likeness(own, edited), "near_next": likeness(own, other)}


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_hash", pa.binary()), ("print", pa.binary()),
    ("edited_print", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])
RESULT = SCHEMA.names[:7]


def _rows(**columns) -> pa.RecordBatch:
    """The given columns, null in the others."""
    count = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns.get(f.name, [None] * count), f.type) for f in SCHEMA], schema=SCHEMA)


def _run(batches):
    """Compares each text with the next of its partition; hands out the partition's first and last text."""
    part = TaskContext.get().partitionId()
    ids, texts = [], []   # the last text so far waits here for the next one
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            some = batch.slice(at, TEXTS_AT_ONCE).to_pydict()
            if not texts:
                yield _rows(part=[part], first_text=some["text"][:1])
            ids, texts = ids + some["doc_id"], texts + some["text"]
            if len(texts) > 1:
                yield _rows(doc_id=ids[:-1], **compare(texts[:-1], texts[1:]))
            ids, texts = ids[-1:], texts[-1:]
    if texts:
        yield _rows(doc_id=ids, part=[part], last_text=texts)


def _run_edges(batches):
    for batch in batches:
        edge = batch.to_pydict()
        if edge["doc_id"]:
            yield _rows(doc_id=edge["doc_id"], **compare(edge["last_text"], edge["next_text"]))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    The edited version has the text's last third replaced by the beginning of the
    next document's text, by descending doc_id; the last document is followed by
    the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (0 to 1; the likeness to the
    edited text and to the next document). A null text counts as empty; texts
    without words are all alike. Rows without doc_id come last. A single document
    is followed by itself. Repeated ids are ordered by their text's hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    schema = from_arrow_schema(SCHEMA)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                   .repartitionByRange(partitions, *order).sortWithinPartitions(*order))
    found = materialise(sorted_docs.mapInArrow(_run, schema))
    # Two rows per partition: its last text meets the first one of the next partition that has any.
    first = Window.orderBy("part")
    edges = found.where("part is not null").groupBy("part").agg(
        F.max("doc_id").alias("doc_id"), F.max("first_text").alias("first_text"), F.max("last_text").alias("last_text"))
    edges = edges.withColumn("next_text", F.coalesce(
        F.lead("first_text").over(first), F.first("first_text").over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    last = edges.select("doc_id", "last_text", "next_text").mapInArrow(_run_edges, schema)
    rows = found.where("part is null").select(*RESULT).union(last.select(*RESULT))
    return rows.select(
        "doc_id", "n_chars", F.lower(F.hex("edited_hash")).alias("edited_sha256"), F.lower(F.hex("print")).alias("fingerprint"),
        F.lower(F.hex("edited_print")).alias("edited_fingerprint"), "near_edited", "near_next")
