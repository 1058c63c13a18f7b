"""Hard negatives against a search over all pairs, in plain Python. All vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for shape in ((1, 64, 1), (70, 65, 130), (129, 33, 200), (96, 96, 96)):
        a, b = rng.integers(-2**27, 2**27, shape[:2]), rng.integers(-2**27, 2**27, shape[1:])
        assert (hn.product(a, b) == a.astype(object) @ b.astype(object)).all()


def test_heaps_merge_in_any_order():
    rng = np.random.default_rng(2)
    scores, ids = rng.integers(0, 9, (5, 60)), np.arange(60) * 3
    allowed = rng.random((5, 60)) < 0.5
    whole = hn.Heap.of(scores, ids, allowed, 4)
    parts = [hn.Heap.of(scores[:, i:i + 20], ids[i:i + 20], allowed[:, i:i + 20], 4) for i in (40, 0, 20)]
    merged = parts[0].merge(parts[1].merge(parts[2]))
    assert (merged.scores == whole.scores).all() and (merged.ids == whole.ids).all()


def brute(rows, anchor_step=10):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector) and all(abs(x) < 1e6 for x in vector):
            new = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(new, usable.get(vec_id, new))
    out = []
    for anchor, (label, a) in usable.items():
        if anchor % anchor_step:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(n, s) for s, n, other in ranked if other != label and 50 * -minus <= 100 * -s <= 95 * -minus][:3]
            out += [(anchor, positive, rank, n, -minus, -s) for rank, (n, s) in enumerate(fit, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vector = lambda: [rng.gauss(0.3, 0.5) for _ in range(40)]
    same = vector()
    rows = [(i, same if i % 5 == 0 else vector(), 0 if i % 3 else i % 4, "x") for i in range(300)]
    odd = [None, [], [0.0] * 40, [1.0, None], [float("nan")] * 40, [float("inf")] + same[1:], [1e30] * 40, same[:7]]
    rows += [(1000 + 10 * i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(2000, same, None, "x"), (None, same, 1, "x"), rows[3], (20, vector(), 2, "x")]


def test_negatives_of_all_anchors(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, SCHEMA)
    floats = [tuple(r) for r in frame.collect()]  # as stored: single precision
    want = brute(floats)
    assert want
    get = lambda: sorted(tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())
    assert get() == want
    for name, size in (("ANCHORS", 9), ("CANDIDATES", 50)):  # many groups
        monkeypatch.setattr(hn, name, size)
    assert get() == want


def test_nothing_to_compare(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    for few in (frame.limit(0), frame.where("vec_id = 10"), frame.where("vec_id < 9")):
        assert hn.hard_negatives(few, F.col("vec_id") % 10 == 0).where("anchor_id <> 0").count() == 0
