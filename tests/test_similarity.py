"""Similarity search: SQL checks, the worked example, and approximate
searches against the exact ones."""

from __future__ import annotations

import os

import pytest

from affinity.operators import similarity as sim
from tests.helpers import spark_rows


def _fixture(spark):
    rows = [(10, u) for u in (0, 1, 2)] + [(20, u) for u in (0, 1, 2, 3)] + [(30, 2), (30, 3), (40, 4)]
    return spark.createDataFrame(rows, "sid long, elem long")


def test_worked_example(spark):
    mem = _fixture(spark)
    sig = {r.sid: (r.h1, r.h2) for r in sim.minhash_signatures(mem).collect()}
    assert sig == {10: (1, 0), 20: (1, 0), 30: (2, 0), 40: (0, 4)}
    found = spark_rows(sim.verify_jaccard(mem, sim.band_candidates(sim.minhash_signatures(mem), 2, 1), 0.5))
    assert found == [(10, 20, 0.75), (20, 30, 0.5)]
    truth = spark.createDataFrame([(10, 20), (30, 10)], "a long, b long")
    m = sim.pair_metrics(spark.createDataFrame([(10, 20), (20, 30)], "a long, b long"), truth).collect()[0]
    assert (m.tp, m.fp, m.fn, m.precision, m.recall) == (1, 1, 1, 0.5, 0.5)
    cos = {(r.a, r.b): round(r.similarity, 6) for r in sim.cosine_pairs(mem, 0.4).collect()}
    assert cos == {(10, 20): 0.866025, (10, 30): 0.408248, (20, 30): 0.707107}


def test_raw_minhash_is_exact_on_large_ids(spark):
    big = 2**62 + 12345
    mem = spark.createDataFrame([(1, big), (1, 3)], "sid long, elem long")
    p = 2147483647
    got = sim.raw_minhash_signatures(mem, p, [(48271, 11)]).collect()[0].signature[0]
    assert got == min((48271 * big + 11) % p, (48271 * 3 + 11) % p)


def test_shared_elements_are_counted_in_small_steps(monkeypatch):
    import random

    import numpy as np

    monkeypatch.setattr(sim, "COUNTED", 3)
    rng = random.Random(5)
    ours, theirs = ([rng.sample(range(30), rng.randrange(12)) for _ in range(20)] for _ in range(2))
    flat = lambda sets: (np.array([len(s) for s in sets]), np.array([e for s in sets for e in s]))
    got = [x for found in sim._shared_elements(*flat(ours), *flat(theirs)) for x in zip(*(v.tolist() for v in found))]
    want = [(i, j, len(set(a) & set(b))) for i, a in enumerate(ours) for j, b in enumerate(theirs) if set(a) & set(b)]
    assert sorted(got) == want


def test_copies_grow_with_the_memberships():
    copied = [n * (sim.parts_for(n) + 1) for n in (4_000_000, 24_000_000)]
    assert copied[1] == 6 * copied[0]


def test_candidates_of_unlike_sizes_are_not_expanded(spark, monkeypatch):
    rows = [(s, e) for s, n in ((1, 10), (2, 5), (3, 4), (4, 10)) for e in range(n)]
    mem = spark.createDataFrame(rows, "sid long, elem long")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (2, 3)], "a long, b long")
    expanded, count = [], sim.overlap_counts

    def overlap_counts(mem, pairs):
        expanded.extend((r.a, r.b) for r in pairs.collect())
        return count(mem, pairs)

    monkeypatch.setattr(sim, "overlap_counts", overlap_counts)
    got = sorted(tuple(r) for r in sim.verify_jaccard(mem, pairs, 0.5).collect())
    assert got == [(1, 2, 0.5), (1, 4, 1.0), (2, 3, 0.8)]
    assert sorted(expanded) == [(1, 2), (1, 4), (2, 3)]
