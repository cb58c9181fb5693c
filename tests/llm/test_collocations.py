from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from affinity.llm import collocations as c
from tests.llm.sample import SCHEMA, frame, rows


def plain(texts, longest, least, top):
    """Every phrase of every text, counted one by one."""
    count, size = defaultdict(Counter), Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(found)
            for k in range(1, longest + 1):
                count[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in count.items():
        often = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        held = defaultdict(int)
        for p, n in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        held[p[i:j]] = max(held[p[i:j]], n)
        ranked = []
        for p, a in often.items():
            if held[p] < a:
                score, k = min((1000 * a * size[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, size[lang], -score))
    return sorted(out)


def sentences(n=400, seed=3):
    r = random.Random(seed)
    vocabulary = ["New", "York", "times", "of", "the", "café", "ÉTÉ", "river", "stone", "a", "b c"]
    for _ in range(n):
        text = ""
        for _ in range(r.randrange(60)):
            text += r.choice(["new york times ", "the river of stone", r.choice(vocabulary) + " ", r.choice(vocabulary) + r.choice([", ", ". ", "\n", "\t", " ; ", "  "])])
        yield text, r.choice(["en", "en", "fr", None, "und", ""])


@pytest.mark.parametrize("most_sent", [1 << 21, 3])
def test_equals_plain_counting(spark, most_sent):
    texts = list(sentences()) + [(r[1], r[2]) for r in rows()] + [("a b c d e f g " * 4000, "en"), ("en fr fr en en " * 50, "fr"), ("fr en und " * 90, "en"), ("en " * 70, "und")]
    data = [(i, t, lang, None, None, "x", "y", "z") for i, (t, lang) in enumerate(texts)]
    got = c.collocations(spark.createDataFrame(data, SCHEMA).repartition(5), least=20, top=60, most_sent=most_sent).collect()
    assert sorted(map(tuple, got)) == plain(texts, 5, 20, 60)


def test_dense_and_sparse_tiles_count_alike():
    r = np.random.default_rng(1)
    pairs = np.concatenate([r.zipf(1.3, (600_000, 2)), r.integers(1, 900, (900_000, 2))]) % (1 << 31)
    codes = (pairs[:, 0] << 32) | pairs[:, 1]
    keys, n = c.count_cells(codes)
    want, times = np.unique(codes, return_counts=True)
    order = np.argsort(keys)
    assert (keys[order] == want).all() and (n[order] == times).all()


def test_scores_beyond_64_bits(spark):
    rows_ = [("x", ["p", "q"], 3_000_000_000_000), ("x", ["p"], 4_000_000_000_000), ("x", ["q"], 5_000_000_000_000)]
    found = spark.createDataFrame(rows_, "lang string, words array<string>, a long")
    original = c.frequent_phrases
    try:
        c.frequent_phrases = lambda *a: (found, spark.createDataFrame([("x", 90_000_000_000_000)], "lang string, n long"))
        assert c.collocations(None).first()["score"] == 1000 * 3 * 90 // (4 * 5)
    finally:
        c.frequent_phrases = original


def test_no_rows(spark):
    assert c.collocations(frame(spark, [])).collect() == []
