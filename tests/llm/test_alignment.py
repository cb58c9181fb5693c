from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from affinity.llm.alignment import Pieces, align_tokens
from tests.llm.sample import frame, rows

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = ["<|endoftext|> and <s>", " leads", "two  spaces   three ", "tab\tand\r\nlines\n", "▁ mark", "é é ﬁ ①", "\U0001f600\U0001f600 smile", "0x0A <0x0A>", "\x00", "zero​width"]


def byte_letters() -> dict[str, int]:
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters, n = {chr(b): b for b in printable}, 0
    for b in range(256):
        if b not in printable:
            letters[chr(256 + n)] = b
            n += 1
    return letters


@pytest.fixture(scope="module")
def plain():
    """One text at a time, one token pair at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, letters = Tokenizer.from_file(BPE), SentencePieceProcessor(model_file=PIECES), byte_letters()
    first.encode_special_tokens = True

    def align(text):
        if not text:
            return None
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        spell_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(spell_a) != (" " + text).encode() or b"".join(spell_b) != (" " + text).encode():
            return None
        ends = []
        for words in (spell_a, spell_b):
            at, found = 0, []
            for w in words:
                found.append((at, at + len(w)))
                at += len(w)
            ends.append(found)
        links, low = [], 0
        for i, (s, e) in enumerate(ends[0]):
            while ends[1][low][1] <= s:
                low += 1
            j = low
            while j < len(b) and ends[1][j][0] < e:
                links.append((a[i], b[j]))
                j += 1
        cuts = sorted({e for _, e in ends[0]} & {e for _, e in ends[1]})
        groups = defaultdict(lambda: ([], []))
        for side in (0, 1):
            for (s, e), i in zip(ends[side], (a, b)[side]):
                groups[bisect_left(cuts, e)][side].append(str(i))
        text = ";".join("|".join(",".join(side) for side in groups[k]) for k in sorted(groups))
        return len(a), len(b), len(cuts), links, text

    return align


@pytest.mark.parametrize("most_sent", [1 << 21, 40])
def test_equals_one_pair_at_a_time(spark, plain, most_sent):
    data = rows()
    data += [(1000 + i, t, None, None, None, None, None, None) for i, t in enumerate(ODD)] + [data[3], data[3]]
    found = [plain(r[1]) for r in data]
    held = Counter(pair for f in found if f for pair in set(f[3]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = []
    for r, f in zip(data, found):
        if f is None:
            want.append((r[0], 0, 0, 0, 0, 0, 0, "", ""))
        else:
            n_a, n_b, cuts, links, text = f
            want.append((r[0], n_a, n_b, cuts, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), text, hashlib.sha256(text.encode()).hexdigest()))
    assert sum(f is not None for f in found) > len(data) * 0.8
    got = align_tokens(frame(spark, data), BPE, PIECES, most_sent=most_sent).collect()
    assert sorted(map(tuple, got)) == sorted(w[:8] for w in want)
    short = align_tokens(frame(spark, data), BPE, PIECES, digest=True).collect()
    assert sorted(map(tuple, short)) == sorted(w[:7] + w[8:] for w in want)


def test_word_by_word_ids_equal_those_of_whole_texts():
    import random

    import pyarrow as pa

    r = random.Random(6)
    parts = ["the", "river", " ", "  ", "\n", "\t", "é", "中文", "😀", ".", "'s", "12", "▁", "<s>", "ing", "　"]
    texts = ["".join(r.choices(parts, k=r.randrange(30))) for _ in range(3000)] + ["x" * 5000, " " * 300]
    with open(PIECES, "rb") as f:
        model = Pieces(f.read(), limit=500)
    for low in range(0, len(texts), 300):
        part = texts[low : low + 300]
        ids, counts = model.encode(pa.array(part))
        want = model.model.encode(part)
        assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_no_rows(spark):
    assert align_tokens(frame(spark, []), BPE, PIECES).collect() == []
