from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from affinity.llm import packing, tokens
from tests.llm.sample import frame, rows

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(BPE)


def test_ids_equal_the_library(library):
    r = random.Random(1)
    parts = [*"  \n\t''strvlemda018.,!é中　 ̀½", "<|endoftext|>", "'re", "'ll", "'ve", "'r", "'l"]
    texts = ["".join(r.choices(parts, k=r.randrange(30))) for _ in range(5000)] + [None, "", "'r", "x" * 9000, " " * 700]
    table = tokens.PieceTable(tokens.read_tokenizer(BPE), limit=2000)
    for low in range(0, len(texts), 400):
        part = texts[low : low + 400]
        ids, counts = table.encode(pa.array(part, pa.string()))
        want = [e.ids for e in library.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_every_ascii_and_sampled_character_is_split_like_the_library(library):
    table = tokens.PieceTable(tokens.read_tokenizer(BPE))
    chars = [chr(c) for c in [*range(0x3100), *range(0x3100, 0x110000, 97)] if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}1{c} {c} {c}" for c in chars]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert table.count(pa.array(texts)).tolist() == want


def test_counts_per_document(spark, library):
    got = {r.doc_id: r for r in tokens.count_tokens(frame(spark), BPE, limit=300).collect()}
    assert len(got) == len(rows())
    for doc_id, text, *_ in rows():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc_id].n_bytes, got[doc_id].n_tokens, got[doc_id].over_limit) == (len((text or "").encode()), n, n > 300)
    assert tokens.count_tokens(frame(spark, []), BPE).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = packing.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    path = grid[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_packing_is_a_round_trip(spark, library):
    pieces = packing.pack_documents(frame(spark), BPE, length=64, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for doc_id, text, *_ in rows():
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = [i for p in parts for i in p.ids]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        size = sum(p.length for p in parts)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert size <= 64 and size & (size - 1) == 0
    assert packing.pack_documents(frame(spark, []), BPE).count() == 0
