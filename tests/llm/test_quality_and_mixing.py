from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from affinity.llm import mixing, quality
from tests.llm.sample import frame, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_and_verdicts(spark):
    more = [(1000, "a b c d e\n" * 4 + "\n \na b c d e ", None, None, None, None, None, None), (1001, "w " * 12, *[None] * 6)]
    data = rows() + more
    ledger = quality.quality_ledger(frame(spark, data))
    got = {r.doc_id: r for r in quality.apply_policy(ledger, "base").collect()}
    for doc_id, text, *_ in data:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text)
        assert r.kept == (r.n_words >= 10 and 100 * r.n_repeat_words <= 20 * r.n_words)
    strict = {r.doc_id: r.kept for r in quality.apply_policy(ledger, "v2").collect()}
    assert all(got[d].kept for d, kept in strict.items() if kept)


def test_ablations_count_what_one_rule_alone_removes(spark):
    ledger = quality.quality_ledger(frame(spark)).cache()
    rules = quality.POLICIES["v2"]
    failed = {r.doc_id: {n for n in rules if r.failures & quality.rule_mask([n])} for r in ledger.collect()}
    for r in quality.ablations(ledger, "v2").collect():
        assert r.failed == sum(r.rule in f for f in failed.values())
        assert r.failed_alone == sum(f == {r.rule} for f in failed.values())
    assert quality.quality_ledger(frame(spark, [])).count() == 0


def brute_targets(sizes, weights):
    total, open_, target = sum(sizes.values()), set(sizes), {}
    left = total
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share > 3 * sizes[s]}
        if not full:
            return target | {s: weights[s] * share for s in open_}
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_the_targets(spark):
    data = rows()
    documents, mix = mixing.mix_sources(frame(spark, data), block_words=32, shard_words=1000)
    got = {r.doc_id: r for r in mixing.taken_words(documents, mix).collect()}
    source = {r[0]: r[3] for r in data}
    sizes = defaultdict(int)
    for doc_id, text, *_ in data:
        assert got[doc_id].size == len(WORD.findall(text or ""))
        sizes[source[doc_id]] += got[doc_id].size
    order = sorted((s for s in sizes if s is not None)) + [None]
    target = brute_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken = defaultdict(int)
    for doc_id, r in got.items():
        assert r.source_size == sizes[source[doc_id]]
        assert math.isclose(r.target, target[source[doc_id]], rel_tol=1e-9)
        assert 0 <= r.taken <= 3 * r.size
        taken[source[doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    again = mixing.mix_sources(frame(spark, data), block_words=32, shard_words=1000)
    assert {r.doc_id: r.taken for r in mixing.taken_words(*again).collect()} == {d: r.taken for d, r in got.items()}


def test_mixed_texts_hold_the_taken_words(spark):
    data = rows()
    documents, mix = mixing.mix_sources(frame(spark, data))
    want = {r.doc_id: r.taken for r in mixing.taken_words(documents, mix).collect() if r.taken}
    mixed = mixing.mixed_documents(frame(spark, data))
    assert mixed.columns == frame(spark, data).columns
    have = defaultdict(int)
    for r in mixed.collect():
        have[r.doc_id] += len(WORD.findall(r.text))
    assert have == want


@pytest.mark.parametrize("data", [[], [(1, None, None, None, None, None, None, None)]])
def test_mix_of_nothing(spark, data):
    documents, mix = mixing.mix_sources(frame(spark, data))
    assert mixing.taken_words(documents, mix).agg(F.coalesce(F.sum("taken"), F.lit(0))).first()[0] == 0
