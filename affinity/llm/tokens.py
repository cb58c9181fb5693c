"""Token counts and ids of a byte-level BPE, from a compiled transducer.

The tokenizer is compiled in two layers. A deterministic transducer over
character classes (``NEXT``, ``CUTS``) finds where its word pieces start. Each
transition says whether a piece starts at this character or, where the pattern
looks ahead, at the one before it. Because state transitions compose, a text is
cut into chunks whose state maps are computed side by side and combined by a
parallel prefix scan; no pass runs through a text character by character.
The closing transition of a piece emits that piece's token count, taken from a
table that asks the tokenizer library once for each new piece.

The split pattern has contractions ('s 't 're 've 'm 'll 'd), then letters,
digits or other marks with at most one leading space, then white space, of
which a following word keeps the last character.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.textbytes import flat, hash_spans, small_batches, totals

# Character classes.
OTHER_LETTER, STMD, RV, ELL, EEE, NUMBER, SPACE, BLANK, QUOTE, MARK, END = range(11)
# States: what the current piece holds so far.
START, LETTERS, NUMBERS, MARKS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTED, QUOTED_RV, QUOTED_L, CLOSED = range(12)
HERE, BEFORE = 1, 2
_CHUNK = 64

#: White space beyond ASCII, as the split pattern's \s has it.
WIDE_BLANKS = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _compile() -> tuple[np.ndarray, np.ndarray]:
    """Next state and piece starts for each (class, state)."""
    nxt, cuts = np.zeros((11, 12), np.uint8), np.zeros((11, 12), np.uint8)
    fresh = {NUMBER: NUMBERS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, QUOTE: QUOTED, MARK: MARKS, END: START}
    for kind in range(11):
        opened = fresh.get(kind, LETTERS)
        joined = MARKS if kind == QUOTE else opened
        white, wide = kind in (SPACE, BLANK), SPACES if kind == SPACE else BLANKS
        for state in range(12):
            to, cut = opened, HERE
            if kind == END:
                cut = HERE | (BEFORE if state in (QUOTED_RV, QUOTED_L) else 0)
            elif state in (LETTERS, NUMBERS) and opened == state:
                cut = 0
            elif state in (MARKS, QUOTED) and joined == MARKS:
                to, cut = MARKS, 0
            elif state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS) and white:
                to, cut = wide, 0
            elif state == ONE_SPACE:
                to, cut = joined, 0
            elif state == SPACES:
                to, cut = joined, BEFORE
            elif state == BLANKS:
                cut = HERE | BEFORE
            elif state == QUOTED and kind in (STMD, RV, ELL):
                to, cut = {STMD: CLOSED, RV: QUOTED_RV, ELL: QUOTED_L}[kind], 0
            elif (state, kind) in ((QUOTED_RV, EEE), (QUOTED_L, ELL)):
                to, cut = CLOSED, 0
            elif state in (QUOTED_RV, QUOTED_L):
                cut = BEFORE | (0 if opened == LETTERS else HERE)
            nxt[kind, state], cuts[kind, state] = to, cut
    return nxt, cuts


NEXT, CUTS = _compile()


def _kind(char: str) -> int:
    if char.isascii() and char in "stmdrvle":
        return STMD if char in "stmd" else RV if char in "rv" else ELL if char == "l" else EEE
    if char == "'":
        return QUOTE
    if char == " ":
        return SPACE
    if char in "\t\n\v\f\r" or ord(char) in WIDE_BLANKS:
        return BLANK
    return {"L": OTHER_LETTER, "N": NUMBER}.get(unicodedata.category(char)[0], MARK)


ASCII = np.array([_kind(chr(i)) if i < 128 else 255 for i in range(256)], np.uint8)


@lru_cache(maxsize=1 << 16)
def _wide_kind(code: int) -> int:
    return MARK if 0xD800 <= code < 0xE000 or code > 0x10FFFF else _kind(chr(code))


def classes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character starts, and its class."""
    if len(data) and data.max() < 128:
        return np.arange(len(data)), ASCII[data]
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = ASCII[data[at]]
    wide = np.flatnonzero(kinds == 255)
    lead = data[at[wide]].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
    padded = np.append(data, np.zeros(3, np.uint8))
    for k in (1, 2, 3):
        code = np.where(size > k, (code << 6) | (padded[at[wide] + k] & 0x3F), code)
    codes, back = np.unique(code, return_inverse=True)
    kinds[wide] = np.array([_wide_kind(int(c)) for c in codes], np.uint8)[back]
    return at, kinds


def _follow(steps: np.ndarray, flat_next: np.ndarray) -> np.ndarray:
    maps = np.tile(np.arange(12, dtype=np.uint8), (steps.shape[1], 1))
    for step in steps:
        maps = np.take(flat_next, step[:, None] + maps)
    return maps


def run_transducer(kinds: np.ndarray) -> np.ndarray:
    """The cuts at every character, by composing the state maps of chunks."""
    n = -(-len(kinds) // _CHUNK)
    padded = np.full(n * _CHUNK, END, np.uint8)
    padded[: len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(n, _CHUNK).T).astype(np.int16) * 12
    flat_next, flat_cuts = NEXT.ravel(), CUTS.ravel()
    # Each chunk's map from any entry state to its exit state. The last few
    # characters nearly always lead every state to the same one, which is then the
    # whole chunk's map; only the other chunks are followed from their start.
    maps = _follow(steps[-8:], flat_next)
    varied = np.flatnonzero((maps != maps[:, :1]).any(1))
    if len(varied):
        maps[varied] = _follow(steps[:, varied], flat_next)
    # Inclusive scan: after it, row i maps the first state to the state after chunk i.
    width = 1
    while width < n:
        maps[width:] = np.take_along_axis(maps[width:], maps[:-width].astype(np.intp), 1)
        width *= 2
    state = np.concatenate(([START], maps[:-1, START])).astype(np.uint8)
    cuts = np.empty((_CHUNK, n), np.uint8)
    for k, step in enumerate(steps):
        move = step + state
        cuts[k] = np.take(flat_cuts, move)
        state = np.take(flat_next, move)
    return cuts.T.ravel()[: len(kinds)]


def pieces(data: np.ndarray, offsets: np.ndarray, specials: list[bytes] = []) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the word pieces of each text, and their number per
    text. A special token's string is one piece and separates its neighbours."""
    edges, held = offsets, []
    if specials:
        raw = data.tobytes()
        for word in specials:
            at = raw.find(word)
            while at >= 0:
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(word) - 1, "right"):
                    held.append((at, at + len(word)))
                at = raw.find(word, at + len(word))
        if held:
            edges = np.union1d(offsets, np.array(held).ravel())
    edges = np.unique(edges) if not held and len(offsets) > 1 else edges
    at, kinds = classes(data)
    stops = np.searchsorted(at, edges[1:])  # an end follows each stretch of text
    marked = np.insert(kinds, stops, END)
    where = np.insert(at, stops, edges[1:])
    cuts = run_transducer(marked)
    here = np.flatnonzero((cuts & HERE).astype(bool) & (marked != END))
    early = np.flatnonzero(cuts & BEFORE) - 1
    starts = np.sort(np.concatenate((where[here], where[early])))
    for low, high in held:
        a, b = np.searchsorted(starts, (low + 1, high))
        starts = np.delete(starts, slice(a, b))
    ends = np.append(starts[1:], len(data))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


class PieceTable:
    """Token ids of word pieces by hash, filled from the tokenizer library as
    new pieces appear. It is a cache: beyond ``limit`` pieces it starts anew."""

    def __init__(self, tokenizer_json: str, limit: int = 1_500_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        before = config.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex") or config.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers with the standard split pattern can be compiled")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t["content"].encode() for t in config.get("added_tokens", [])]
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        # Rows are only appended. ``slots`` finds most of them in one step, the sorted index the rest.
        self.keys, self.counts, self.first = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.slots = np.zeros(1 << 21, np.int32)
        self.sorted_keys, self.sorted_rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table row of each piece."""
        hashes = hash_spans(data, starts, ends) | np.uint64(1)  # never 0, the key of row 0
        if len(self.keys) > self.limit:
            self._clear()
        slot = (hashes >> np.uint64(43)).astype(np.int32)
        row = self.slots[slot]
        missed = np.flatnonzero(self.keys[row] != hashes)
        if not len(missed):
            return row
        order = missed[np.argsort(hashes[missed])]
        ordered = hashes[order]
        first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        keys, sample = ordered[first], order[first]
        at = np.searchsorted(self.sorted_keys, keys)
        known = np.append(self.sorted_keys, np.uint64(0))[at] == keys
        rows = np.append(self.sorted_rows, np.int32(0))[at]
        new = np.flatnonzero(~known)
        if len(new):
            rows[new] = len(self.keys) + np.arange(len(new))
            self._add(keys[new], data, starts[sample[new]], ends[sample[new]])
            self.sorted_keys = np.insert(self.sorted_keys, at[new], keys[new])
            self.sorted_rows = np.insert(self.sorted_rows, at[new], rows[new])
        self.slots[slot[sample]] = rows
        row[order] = rows[np.cumsum(first) - 1]
        return row

    def _add(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        encode = getattr(self.tokenizer, "encode_batch_fast", self.tokenizer.encode_batch)
        found = [e.ids for e in encode(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.keys = np.concatenate((self.keys, keys))
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        data, offsets = flat(texts)
        starts, ends, number = pieces(data, offsets, self.specials)
        row = self.find(data, starts, ends)
        return totals(self.counts[row], number)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, end to end, and their number in each."""
        data, offsets = flat(texts)
        starts, ends, number = pieces(data, offsets, self.specials)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        row = self.find(data, starts, ends)
        counts = self.counts[row]
        shift = self.first[row] - (np.cumsum(counts) - counts)
        return self.ids[np.arange(int(counts.sum())) + np.repeat(shift, counts)], totals(counts, number)


_TABLES: dict[int, PieceTable] = {}


def piece_table(tokenizer_json: str) -> PieceTable:
    """One table per tokenizer and Python worker."""
    key = hash(tokenizer_json)
    if key not in _TABLES:
        _TABLES[key] = PieceTable(tokenizer_json)
    return _TABLES[key]


def forget_tables() -> None:
    _TABLES.clear()


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON text (a megabyte or two), read once by the
    driver; tasks get the text, not the path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit, one row per input row. A null
    or empty text has no tokens. Special tokens written in a text count as
    one token each, as the library reads them by default. Other columns of
    ``docs`` are not read."""
    config = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(config.value)
        for batch in small_batches(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(table.count(batch.column("text")), pa.int64()), pa.array(np.diff(flat(batch.column("text"))[1]))], ["doc_id", "n_tokens", "n_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
