from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    coded = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in coded.items():
        if q % 5 == 0:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in coded.items() if i != q and len(a) == len(b))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(found[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard, leaf", [(2048, 128), (40, 8)])
def test_equals_brute_force(spark, monkeypatch, shard, leaf):
    for name, value in (("SHARD", shard), ("BLOCK", shard), ("LEAF", leaf)):
        monkeypatch.setattr(nearest, name, value)
    r = np.random.default_rng(4)
    centres = r.standard_normal((6, 12))
    rows = [(i, (centres[i % 6] + 0.2 * r.standard_normal(12)).astype(np.float32).tolist(), "x") for i in range(300)]
    rows += [(400 + i, rows[0][1], None) for i in range(60)]  # one very common vector
    rows += [(500, None, None), (505, [None] * 12, None), (510, [float("nan")] * 12, None), (515, [float("inf")] + [1.0] * 11, None), (520, [0.0] * 12, None), (525, [1.0, 2.0], None), (530, [-1.0, 5e6], None)]
    got = nearest.search(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5)


def test_no_vectors(spark):
    assert nearest.search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_leaves_hold_every_row_once():
    vectors = np.repeat(np.random.default_rng(1).integers(0, 9, (70, 3)), 20, axis=0)
    parts = nearest.leaves(vectors)
    assert sorted(np.concatenate(parts)) == list(range(1400)) and max(map(len, parts)) <= nearest.LEAF
