from __future__ import annotations

import zlib

import numpy as np

import corpus_pipeline
from tests.llm.sample import frame, rows


def test_packed_sequences_hold_their_token_ids(spark):
    pieces = corpus_pipeline.pack_sequences(spark, frame(spark, rows()), "").collect()
    assert sum(p.length for p in pieces) > len(rows())
    for p in pieces:
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32


def test_rows_count_without_a_doc_id_of_their_own(spark):
    # Made-up texts and credentials; the first two rows are copies.
    copy = "password = hunter22 and some more words of a text that is here twice"
    texts = [(7, copy), (7, copy), (7, "token: abcdefgh stands in a text of its own"), (None, "a clean text that has no name at all"), (None, copy)]
    docs = frame(spark, [(d, t, None, "a", *[None] * 4) for d, t in texts])
    masked = [t.replace("password = hunter22", "[secret]").replace("token: abcdefgh", "[secret]") for _, t in texts]
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([texts[0], texts[2], texts[3]], key=str)
    assert sorted(r.text for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()) == sorted(masked)
    assert sorted(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect()) == sorted(t for _, t in texts)


def test_columns_with_any_name_survive_every_stage(spark):
    names = ["_row", "row", "_spans", "_passes", "_lettered", "_lang", "_score", "doc.id", "column0"]
    docs = spark.createDataFrame([(i, f"river and stone number {i} " * 9, "en", "a", *names) for i in range(12)], ["doc_id", "text", "lang", "source", *names])
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.drop_near_copies, corpus_pipeline.mask_secrets, corpus_pipeline.mix_sources):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert {tuple(r)[4:] for r in got.collect()} == {tuple(names)}
