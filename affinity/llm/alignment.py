"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so their tokens can be walked side by side. Byte
offsets where both end a token are cuts; between two cuts lies a group of tokens that
stand for each other. Tokens whose bytes overlap are linked.

All texts of a batch advance in lockstep: a state vector holds, for each stretch of
text, the current token of either side. One step links the current tokens, notes a cut
where they end together and moves on the side that ends first; stretches that are done
leave the vector. Long texts are several stretches, so no text makes the others wait.

Links are then weighed by how many documents of the corpus hold the same two ids linked.
The table of linked ids grows with the vocabularies: its most frequent rows, up to
``most_sent``, go to every task, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.frequent import least_count
from affinity.llm.textbytes import distinct, flat, positions, small_batches, totals
from affinity.llm.tokens import PieceTable, read_tokenizer
from affinity.operators.scale import numbered, stored

#: Tokens of the first tokenizer in one stretch.
STRETCH = 256


def spaced(texts: pa.Array) -> pa.Array:
    """Each text with a space before it."""
    return pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))


class Spelling:
    """The bytes of each token id of a vocabulary."""

    def __init__(self, words: list[bytes]):
        self.size = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(words), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.bytes[np.repeat(self.start[ids], size) + positions(size)]


class ByteLevel:
    """A byte-level BPE of the tokenizers library. Each text is read with a space before it."""

    def __init__(self, config: str):
        self.table = PieceTable(config)
        self.table.specials, self.table.tokenizer.encode_special_tokens = [], True
        # Such vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        words = [b""] * self.table.tokenizer.get_vocab_size()
        for word, i in self.table.tokenizer.get_vocab().items():
            words[i] = bytes(letters[c] for c in word) if all(c in letters for c in word) else word.encode()
        self.spelling = Spelling(words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.table.encode(spaced(texts))


class Pieces(PieceTable):
    """A sentencepiece model, which puts a space before each text by itself.

    Words are looked up with the spaces before them. That gives the ids of the whole text if
    no piece of the vocabulary goes on after a word's end; other models read whole texts."""

    def __init__(self, model: bytes, limit: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.limit = SentencePieceProcessor(model_proto=model), limit
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)
        self.spelling = Spelling([bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])
        self.tokenizer = self
        self._clear()

    def encode_batch(self, words: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        found = self.model.encode([word.removeprefix(" ") for word in words], num_threads=1)
        return [SimpleNamespace(ids=ids if word != " " else [self.model.piece_to_id("▁")]) for word, ids in zip(words, found)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word or pc.any(pc.match_substring(texts, "▁")).as_py():  # a space to the model
            found = [np.array(ids, np.int32) for ids in self.model.encode(texts.to_pylist(), num_threads=1)]
            return np.concatenate(found) if found else np.zeros(0, np.int32), np.array([len(ids) for ids in found], np.int64)
        data, offsets = flat(spaced(texts))
        if len(data) == len(texts):  # nothing but the spaces
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = data == 0x20
        first = space & ~np.concatenate(([False], space[:-1]))
        first[offsets[:-1]] = True
        starts = np.flatnonzero(first)
        row = self.find(data, starts, np.append(starts[1:], len(data)))
        counts = self.counts[row]
        ids = self.ids[np.repeat(self.first[row], counts) + positions(counts)]
        return ids, totals(counts, np.diff(np.searchsorted(starts, offsets)))


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Walk two cuttings of the same bytes, given by the ends of their tokens.

    Returns the linked tokens (two arrays of positions), and the last token on either
    side before each cut, in order."""
    first = np.arange(0, len(ends_a), STRETCH)
    stop = np.minimum(first + STRETCH, len(ends_a))
    a, b = first, np.searchsorted(ends_b, np.concatenate(([0], ends_a))[first], "right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (links_a, links_b, cuts_a, cuts_b)]
    return joined[0], joined[1], np.sort(joined[2]), np.sort(joined[3])


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and the end of each group in it."""
    size_a, size_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    mark = np.full(len(ids), ord(","), np.uint8)
    ids[np.arange(len(ids_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(np.cumsum(size_a), size_b)] = ids_b
    last = np.cumsum(size_a + size_b) - 1
    mark[last], mark[last - size_b] = ord(";"), ord("|")
    width = len(str(int(ids.max()))) if len(ids) else 1
    scale = 10 ** np.arange(width - 1, -1, -1)
    text = np.empty((len(ids), width + 1), np.uint8)
    for k, unit in enumerate(scale.tolist()):
        text[:, k] = ids // unit % 10 + ord("0")
    text[:, width] = mark
    used = np.ones(text.shape, bool)
    used[:, : width - 1] = ids[:, None] >= scale[:-1]
    return text[used], np.cumsum(used.sum(1))[last]


def align_batch(texts: pa.Array, first: ByteLevel, second: Pieces) -> dict[str, pa.Array]:
    """Groups and distinct linked ids of each text, with their numbers."""
    data, offsets = flat(spaced(pc.fill_null(texts, "")))
    size = np.diff(offsets)
    sides, right = [], size > 1
    for tokenizer in (first, second):
        ids, counts = tokenizer.encode(pc.fill_null(texts, ""))
        right = right & (totals(tokenizer.spelling.size[ids], counts) == size)
        sides.append((ids, counts, tokenizer.spelling))
    for _ in range(2):  # texts that a tokenizer changes: by their length first, then by their bytes
        sides = [(ids[np.repeat(right, counts)], np.where(right, counts, 0), spelling) for ids, counts, spelling in sides]
        data, size = data[np.repeat(right, size)], np.where(right, size, 0)
        wrong = np.zeros(len(data), np.int64)
        for ids, _, spelling in sides:
            wrong |= spelling.join(ids) != data
        right = totals(wrong, size) == 0
    (ids_a, n_a, spelling_a), (ids_b, n_b, spelling_b) = sides
    link_a, link_b, cuts_a, cuts_b = lockstep(np.cumsum(spelling_a.size[ids_a]), np.cumsum(spelling_b.size[ids_b]))
    text = np.repeat(np.arange(len(n_a)), n_a)
    n_groups, n_links = (np.bincount(text[x], minlength=len(n_a)) for x in (cuts_a, link_a))
    written, ends = written_groups(ids_a, ids_b, cuts_a, cuts_b)
    edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(n_groups)))]
    raw = memoryview(np.ascontiguousarray(written))
    groups = [str(raw[low : high - 1], "ascii") if high > low else "" for low, high in zip(edges[:-1].tolist(), edges[1:].tolist())]
    # Distinct links of each text: the text's number, then both ids.
    span = len(spelling_a.size) * len(spelling_b.size)
    codes, times = distinct(text[link_a] * span + ids_a[link_a].astype(np.int64) * len(spelling_b.size) + ids_b[link_b])
    lists = np.concatenate(([0], np.cumsum(np.bincount(codes // span, minlength=len(n_a))))).astype(np.int32)
    listed = lambda values: pa.ListArray.from_arrays(pa.array(lists), pa.array(values))
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(n_links), "groups": pa.array(groups, pa.string()),
        "links": listed(codes % span if span >> 31 else (codes % span).astype(np.int32)), "times": listed(times.astype(np.int32)),
    }


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False, most_sent: int = 1 << 21) -> DataFrame:
    """Align the tokens of ``byte_level`` (a tokenizers file) and ``pieces`` (a
    sentencepiece model) in every whole text, read with a space before it.

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose second id is one that most documents link with the first), count_sum
    (over links, the number of documents that hold the same ids linked) and groups, the ids
    as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that text. Null and empty texts
    have no tokens, nor have texts that a tokenizer does not give back byte by byte; their
    numbers are 0 and groups is ''. Rows that repeat a doc_id count as documents of their
    own. Special tokens written in a text are plain text. Other columns are not read."""
    context = docs.sparkSession.sparkContext
    with open(pieces, "rb") as f:
        sent = context.broadcast((read_tokenizer(byte_level), f.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteLevel(sent.value[0]), Pieces(sent.value[1])
        for batch in small_batches(batches, "text", 1 << 20):
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | align_batch(batch.column("text"), first, second))

    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    n_b = SentencePieceProcessor(model_proto=sent.value[1]).get_piece_size()
    code = "long" if Tokenizer.from_str(sent.value[0]).get_vocab_size() * n_b >> 31 else "int"
    kind = docs.schema["doc_id"].dataType.simpleString()
    aligned = docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<{code}>, times array<int>")
    if digest:
        aligned = aligned.withColumn("groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
    aligned = numbered(aligned, "row")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    first_id = Window.partitionBy(F.floor(F.col("link") / n_b))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(first_id)))
    least = least_count(counts, most_sent)
    table = counts.where(F.col("n") >= least).sort("link").toArrow()
    head = context.broadcast(tuple(table.column(c).to_numpy() for c in ("link", "n", "best")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = head.value
        for batch in batches:
            lists = batch.column("links")
            links, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            size = pc.list_value_length(lists).to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            there = known[at] == links if len(known) else np.zeros(len(links), bool)
            at = at[there]
            sums = [np.zeros(len(links), np.int64) for _ in range(2)]
            sums[0][there], sums[1][there] = times[there] * best[at], times[there] * n[at]
            left = np.concatenate(([0], np.cumsum(totals((~there).astype(np.int64), size)))).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(links[~there]), pa.array(times[~there])], ["link", "times"])
            yield pa.record_batch([batch.column("row"), *[pa.array(totals(s, size)) for s in sums], pa.ListArray.from_arrays(pa.array(left), rest)], ["row", "n_best", "count_sum", "rest"])

    weights = aligned.select("row", "links", "times").mapInArrow(weigh, f"row long, n_best long, count_sum long, rest array<struct<link: {code}, times: long>>")
    if least > 1:
        rare = weights.select("row", F.inline("rest")).join(counts.where(F.col("n") < least), "link")
        rare = rare.select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
        weights = weights.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(weights.drop("rest"), "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
