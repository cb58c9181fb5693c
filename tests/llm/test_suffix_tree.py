from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from affinity.llm import suffix_tree as st
from affinity.llm.textbytes import flat, spans
from tests.llm.sample import frame, rows


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.mark.parametrize("head", [0, 1 << 18])
def test_base_scores_equal_a_plain_unigram_model(spark, monkeypatch, head):
    monkeypatch.setattr(st, "HEAD_WORDS", head)
    data = rows()
    got = {r.doc_id: r for r in st.score_texts(frame(spark, data), F.col("doc_id") % 4 != 0).collect()}
    counts = Counter(t for d, text, *_ in data if d % 4 for t in tokens(text))
    total = sum(counts.values())
    for doc_id, text, *_ in data:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        r = got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def test_distributions_sum_to_one_and_spacing_does_not_count(spark):
    counts = st.corpus_counts(frame(spark))
    tree = st.Tree(st.grow_tree(counts))
    assert sum(len(level[0]) for level in tree.levels) > 100
    for context in (b"\n\n\n\n\n", b" the ", b"zzzzz", b"river", b"\n\n\nqu"):
        codes = np.array([int.from_bytes(context.rjust(st.DEPTH, b"\n") + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose(tree.probability(codes).sum(), 1, rel_tol=1e-9)
        assert np.allclose(tree.log10(codes), np.log10(tree.probability(codes)))
        assert np.allclose(tree.log10(codes[::-1]), np.log10(tree.probability(codes[::-1])))
    data, offsets = flat(pa.array(["a Big\n\ncat", " A big cat  ", None, ""]))
    codes, sizes = st.grams(data, offsets, *spans(data, offsets))
    assert sizes.tolist() == [2, 4, 4, 1, 2, 4, 4, 1, 1, 1] and codes[:11].tolist() == codes[11:22].tolist()
    assert bytes(int(c) & 255 for c in codes[:11]) == b"a big cat \n"


def plain_scores(data, training):
    """The model built and applied one byte at a time."""
    spelled = lambda text: [[*w.encode(), 0x20] for w in tokens(text)[:-1]] + [[st.END]]
    count, words = defaultdict(Counter), Counter()
    for doc_id, text, *_ in data:
        if training(doc_id):
            words.update(tokens(text))
            flat_text = (st.END,) * st.DEPTH + tuple(b for word in spelled(text) for b in word)
            for i in range(st.DEPTH, len(flat_text)):
                for depth in range(st.DEPTH + 1):
                    count[flat_text[i - depth : i]][flat_text[i]] += 1
    least = st.least_count(sum(count[()].values()))
    size = {context: sum(c.values()) for context, c in count.items()}
    nodes = {context: {b: n for b, n in c.items() if n >= least or not context} for context, c in count.items() if size[context] >= least or not context}
    kept = {()}
    for context, c in nodes.items():
        if context and sum(n * math.log(n / size[context] / (count[context[1:]][b] / size[context[1:]])) for b, n in c.items()) >= st.DIVERGENCE:
            kept |= {context[i:] for i in range(len(context) + 1)}

    def probability(context, byte):
        p = 1 / 256
        for depth in range(st.DEPTH + 1):
            node = context[len(context) - depth :]
            if node not in kept:
                break
            used = {b: max(n - st.DISCOUNT, 0) / size[node] for b, n in nodes[node].items()}
            p = (1 - sum(used.values())) * p + used.get(byte, 0)
        return p

    total = sum(words.values())
    for doc_id, text, *_ in data:
        context, score = (st.END,) * st.DEPTH, 0.0
        for word, token in zip(spelled(text), tokens(text)):
            p = 0.0
            for byte in word:
                p += math.log10(probability(context, byte))
                context = (*context[1:], byte)
            share = (1 - st.SPELLED) * words[token] / total
            score += math.log10(st.SPELLED * 10**p + share) if share else p + math.log10(st.SPELLED)
        yield doc_id, score


@pytest.mark.parametrize("head", [0, 1 << 18])
def test_scores_equal_a_model_applied_byte_by_byte(spark, monkeypatch, head):
    monkeypatch.setattr(st, "HEAD_WORDS", head)
    data = [r for r in rows(60) if len(r[1] or "") < 3000] + [(500, "jq xv wk zzkq", *[None] * 6)]
    got = {r.doc_id: r.score for r in st.score_texts(frame(spark, data), F.col("doc_id") % 4 != 0).collect()}
    for doc_id, score in plain_scores(data, lambda d: d % 4 != 0):
        assert math.isclose(got[doc_id], score, rel_tol=1e-9), doc_id


def test_held_out_texts_score_above_the_base_and_random_letters_lowest(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    r = random.Random(4)
    noise = [(-10 * i, " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200))) for i in range(1, 6)]
    held_out = F.col("doc_id") % 10 == 0
    scores = st.score_texts(docs.unionByName(spark.createDataFrame(noise, docs.schema)), ~held_out).where(held_out)
    sums = scores.where("doc_id >= 0").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    print("log10 per token: tree", sums[0] / sums[2], "base", sums[1] / sums[2])
    assert sums[0] > sums[1]
    long = scores.where("n_tokens >= 50").select("doc_id", (F.col("score") / F.col("n_tokens")).alias("rate"))
    assert long.where("doc_id < 0").agg(F.max("rate")).first()[0] < long.where("doc_id >= 0").agg(F.min("rate")).first()[0]


def test_nothing_to_learn_from(spark):
    assert st.score_texts(frame(spark, []), F.lit(True)).count() == 0
    got = st.score_texts(frame(spark, [(1, "ab", *[None] * 6)]), F.lit(False)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (2, 0, 0) and math.isclose(got.score, 4 * math.log10(1 / 256) + 2 * math.log10(st.SPELLED))


def test_the_sixth_byte_back_counts(spark):
    # Made-up words whose last letter follows from their first, six letters before.
    tree = st.Tree(st.grow_tree(st.corpus_counts(frame(spark, [(i, "pmmmmma qmmmmmb " * 20, *[None] * 6) for i in range(9)]))))
    likely = [tree.probability(np.array([int.from_bytes(word, "big")], np.uint64) & np.uint64((1 << 8 * (st.DEPTH + 1)) - 1))[0] for word in (b"pmmmmma", b"qmmmmmb")]
    assert min(likely) > 0.9
