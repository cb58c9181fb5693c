"""Pack documents into fixed-length token sequences along a space-filling curve.

Every document becomes a point: its words' hashes are projected to a few
dimensions. Documents are range-sorted by the point's position on a Hilbert
curve, so neighbours on the curve share vocabulary, and each range is cut into
sequences as one continuous stream of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.textbytes import FOLDED, flat, hash_spans, release_memory, small_batches, spans, totals
from affinity.llm.tokens import forget_tables, piece_table, read_tokenizer

DIMENSIONS, BITS = 4, 12


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below
    ``2**bits``, after Skilling (2004): undo the rotations from the highest bit
    down, then read the Gray code across the coordinates."""
    x = [points[:, d].astype(np.int64) for d in range(points.shape[1])]
    for k in range(bits - 1, 0, -1):
        bit, low = 1 << k, (1 << k) - 1
        for d in range(len(x)):
            high = (x[d] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if d:
                x[d] = x[d] ^ swap
    for d in range(1, len(x)):
        x[d] = x[d] ^ x[d - 1]
    flips = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        flips = np.where((x[-1] >> k) & 1, flips ^ ((1 << k) - 1), flips)
    out = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for coordinate in x:
            out = (out << 1) | (((coordinate ^ flips) >> k) & 1)
    return out


def curve_position(texts: pa.Array) -> np.ndarray:
    """Hilbert position of each text's projected word vector."""
    data, offsets = flat(texts)
    starts, ends, counts = spans(data, offsets)
    hashes = hash_spans(data, starts, ends, FOLDED)
    points = np.empty((len(counts), DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        # A word adds a pseudorandom value in -32768..32767 to each coordinate.
        drawn = ((hashes >> np.uint64(16 * d)) & np.uint64(0xFFFF)).astype(np.int64) - 32768
        spread = totals(drawn, counts) / (18919.0 * np.sqrt(np.maximum(counts, 1)))
        points[:, d] = np.clip((spread + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_index(points, BITS)


def _with_position(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(curve_position(batch.column("text")))], ["doc_id", "text", "curve"])


class _Stream:
    """The open end of one range's token stream: parts of documents that do not
    fill a sequence yet."""

    def __init__(self, length: int, doc_type: pa.DataType, first_sequence: int, keep_ids: bool):
        self.length, self.sequence, self.keep_ids = length, first_sequence, keep_ids
        self.docs, self.ids = pa.array([], doc_type), np.zeros(0, "<u4")
        self.start = self.size = self.total = np.zeros(0, np.int64)

    def add(self, docs: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Append documents; returns the pieces of all sequences that are full."""
        self.docs = pa.concat_arrays([self.docs, docs])
        self.ids = np.concatenate((self.ids, ids.astype("<u4")))
        self.start = np.concatenate((self.start, np.zeros(len(counts), np.int64)))
        self.size, self.total = np.concatenate((self.size, counts)), np.concatenate((self.total, counts))
        full = len(self.ids) // self.length
        return self._cut(np.arange(full + 1) * self.length)

    def close(self) -> pa.RecordBatch:
        """The rest, cut into sequences whose lengths are powers of two, so
        that none needs padding."""
        sizes = [1 << k for k in range(len(self.ids).bit_length() - 1, -1, -1) if len(self.ids) >> k & 1]
        return self._cut(np.cumsum([0, *sizes]))

    def _cut(self, edges: np.ndarray) -> pa.RecordBatch:
        begin = np.cumsum(self.size) - self.size
        starts = np.union1d(begin[begin < edges[-1]], edges[:-1])
        lengths = np.diff(np.append(starts, edges[-1]))
        doc = np.searchsorted(begin, starts, "right") - 1
        sequence = np.searchsorted(edges, starts, "right") - 1
        raw = memoryview(self.ids).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), lengths.tolist())]
        columns = {
            "doc_id": self.docs.take(pa.array(doc)), "start": self.start[doc] + starts - begin[doc], "length": lengths,
            "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": self.total[doc],
            "sequence_id": self.sequence + sequence, "offset": starts - edges[sequence],
        }
        if self.keep_ids:
            columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, edges[-1]).astype(np.int32)), pa.array(self.ids[: edges[-1]].astype(np.int32)))
        self.sequence += len(edges) - 1
        # Keep what lies beyond the last edge.
        left = np.flatnonzero(begin + self.size > edges[-1])
        used = np.maximum(edges[-1] - begin[left], 0)
        self.docs, self.ids, self.total = self.docs.take(pa.array(left)), self.ids[edges[-1] :], self.total[left]
        self.start, self.size = self.start[left] + used, self.size[left] - used
        return pa.record_batch(list(columns.values()), list(columns))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    that id alone. Returns one row per piece: doc_id, start (ids of its document
    before it), length, ids_crc32 (of its little-endian 32-bit ids), doc_tokens,
    sequence_id and offset in the sequence, and the ids when ``keep_ids``.
    Sequences have ``length`` tokens; what is left at the end of a range goes
    into shorter ones with a power of two of tokens. Rows that repeat a doc_id
    are packed as documents of their own. Copies lie at one point of the curve
    and are spread by a hash of their ids. Other columns are not read."""
    config = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, stream = piece_table(config.value), None
        for batch in small_batches(batches, "text"):
            ids, counts = table.encode(batch.column("text"))
            if stream is None:
                stream = _Stream(length, batch.column("doc_id").type, TaskContext.get().partitionId() << 40, keep_ids)
            yield stream.add(batch.column("doc_id"), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if stream is not None:
            yield stream.close()
        # The worker lives on, and may next do work that needs no tokenizer.
        table = None
        forget_tables()
        release_memory()

    placed = docs.select("doc_id", "text").mapInArrow(_with_position, f"doc_id {kind}, text string, curve long")
    order = [F.col("curve"), F.xxhash64("doc_id")]
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(cut, schema + (", ids array<int>" if keep_ids else ""))
