from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.llm import language
from tests.llm.sample import frame, rows


def test_gradient_equals_finite_differences():
    r = np.random.default_rng(0)
    steps, labels = r.integers(97, 104, (5, 9)).astype(np.uint8), r.integers(0, 3, 5)
    network = language.Network.new(3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    _, grads = network.gradient(steps, labels)
    for name, grad in grads.items():
        weights = network.weights[name]
        for at in [np.unravel_index(np.abs(grad).argmax(), grad.shape)] + [tuple(r.integers(0, s) for s in grad.shape) for _ in range(3)]:
            held, losses = weights[at], []
            for move in (1e-2, -1e-2):
                weights[at] = held + move
                losses.append(network.gradient(steps, labels)[0])
            weights[at] = held
            assert abs((losses[0] - losses[1]) / 2e-2 - grad[at]) < 2e-4 + 0.02 * abs(grad[at])


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 2
    got = language.identify_languages(docs, docs.where(~held_out)).where(held_out).join(docs.select("doc_id", "lang"), "doc_id")
    right, n, low, high = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    print("accuracy", right, "of", n)
    assert right > 0.97 and 0 <= low <= high <= 1


def test_texts_without_letters_and_few_labels(spark):
    data = rows()
    got = {r.doc_id: r for r in language.identify_languages(frame(spark, data), frame(spark, data)).collect()}
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        assert got[doc_id].lang_pred == ("en" if text and any(c.isalpha() for c in text) else "und")
    assert {r.lang_pred for r in language.identify_languages(frame(spark, data), frame(spark, [])).collect()} == {"und"}
    assert language.identify_languages(frame(spark, []), frame(spark, data)).count() == 0


def test_documents_in_a_known_language_stay(spark, monkeypatch):
    data = rows()
    lettered = sorted(d for d, text, *_ in data if text and any(c.isalpha() for c in text))
    kept = lambda labelled: sorted(r.doc_id for r in language.in_known_language(frame(spark, data), frame(spark, labelled)).collect())
    assert kept([]) == kept(data) == lettered
    # Made-up texts: two languages with letters of their own, and one text that is half of each.
    texts = [("abcde " * 20, "aa"), ("vwxyz " * 20, "bb")] * 30
    known = frame(spark, [(i, t, lang, *[None] * 5) for i, (t, lang) in enumerate(texts)])
    new = frame(spark, [(1, "abcde " * 30, *[None] * 6), (None, "vwxyz " * 30, *[None] * 6), (3, "abcde " * 32 + "vwxyz " * 32, *[None] * 6)])
    scores = {r.doc_id: r.score for r in language.identify_languages(new, known).collect()}
    monkeypatch.setattr(language, "LEAST_SCORE", (scores[3] + min(scores[1], scores[None])) / 2)
    assert scores[3] < language.LEAST_SCORE
    assert {r.doc_id for r in language.in_known_language(new, known).collect()} == {1, None}
