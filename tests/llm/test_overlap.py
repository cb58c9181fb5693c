from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from affinity.llm import overlap
from tests.llm.sample import frame, rows


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute(data):
    sets = {r[0]: shingles(r[1]) for r in data}
    group = {d: d for d in sets}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def copies(n_groups=12, size=40, seed=2):
    """Made-up texts: groups of copies with more and more words changed."""
    r = random.Random(seed)
    out = []
    for g in range(n_groups):
        words = [f"w{r.randrange(3000)}" for _ in range(r.choice([6, 30, 150, 600]))]
        for _ in range(size if g == 3 else 6):
            text = [f"x{r.randrange(9999)}" if r.random() < r.choice([0, 0.01, 0.03, 0.05]) else w for w in words]
            out.append((" ".join(text).upper() if r.random() < 0.2 else "  ".join(text)))
    r.shuffle(out)
    return [(1000 + i, t, *[None] * 6) for i, t in enumerate(out)]


def test_groups_equal_brute_force(spark):
    data = rows() + copies(size=150) + [(5000, "Same short text", *[None] * 6), (5001, "same  short\ntext", *[None] * 6)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.overlap_groups(frame(spark, data)).collect()}
    assert got == brute(data)
    assert len({c for _, c in got.values()}) < len(got) - 100
    kept = overlap.one_of_each_group(frame(spark, data))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got.values()})


def test_large_groups_in_small_parts_equal_brute_force(spark, monkeypatch):
    """Also groups that hold chains of copies and texts that only share a passage."""
    monkeypatch.setattr(overlap, "BLOCK", 6)
    monkeypatch.setattr(overlap, "CLUSTER", 4)
    r = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(40):  # made-up texts: each differs from the one before by a few words
        words = [f"y{i}" if k in (i % 60, (i * 7) % 60) else w for k, w in enumerate(words)]
        texts.append(" ".join(words))
    texts += [" ".join(words[:40] + [f"z{r.randrange(999)}" for _ in range(12)]) for _ in range(40)]
    data = [(i, t, *[None] * 6) for i, t in enumerate(texts)]
    got = {d.doc_id: (d.n_shingles, d.component_id) for d in overlap.overlap_groups(frame(spark, data)).collect()}
    assert got == brute(data)


def test_no_documents_and_repeated_rows(spark):
    assert overlap.overlap_groups(frame(spark, [])).count() == 0
    row = (7, "one two three four five six", *[None] * 6)
    got = overlap.overlap_groups(frame(spark, [row, row, (3, row[1].title(), *[None] * 6)])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (7, 3), (7, 3)]


def test_pairs_at_the_threshold_share_a_block():
    r = np.random.default_rng(0)
    missed = 0
    for _ in range(300):
        values = np.unique(r.integers(0, 2**63, 1400, dtype=np.uint64))
        r.shuffle(values)
        a, b = np.sort(values[:875]), np.sort(values[125:1000])  # 750 shared of 1000
        keys = overlap.band_keys(np.concatenate((a, b)), np.array([875, 875]))
        missed += not (keys[0] == keys[1]).any()
    assert missed == 0


def test_bound_never_underestimates():
    texts = ["a b c d e f g " * 5000, " ".join(str(i) for i in range(40000)), " ".join(str(i) for i in range(90, 40000))]
    sets, sizes = overlap.shingle_sets(pa.array(texts))
    raw = overlap.points(sets, sizes).astype(int)
    counts = raw[:, :-1] << raw[:, -1:]
    ends = np.cumsum(sizes)
    for i in range(3):
        for j in range(3):
            shared = len(np.intersect1d(sets[ends[i] - sizes[i] : ends[i]], sets[ends[j] - sizes[j] : ends[j]]))
            assert np.minimum(counts[i], counts[j]).sum() >= shared
    for most in (255, 256, 511, 1021):
        vector = overlap.points(np.arange(most, dtype=np.uint64) * np.uint64(overlap.GROUPS), np.array([most]))[0].astype(int)
        assert vector[0] << vector[-1] >= most
