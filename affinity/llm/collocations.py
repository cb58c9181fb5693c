"""Phrases whose words occur together more often than chance has it, per language.

Words that are frequent enough get ids by their frequency rank, and the texts become
streams of ids with gaps. Neighbours in a stream are pairs of ids. Pairs that are frequent
enough are ranked again, and a pair's id with the next word's id is the next longer
phrase, and so on: every phrase is a cell of a square whose sides are ranks.

Tasks count cells tile by tile. The low ranks hold most of the pairs, so a tile of theirs
is a dense array that ``bincount`` addresses directly; pairs from sparse tiles are sorted as
coordinates. Shuffles carry only these sums. After each length a stream keeps just the
stretches around frequent phrases.

A table of ranks sends its most frequent rows, up to ``most_sent``, to every task; where it has
more, the others are joined to the places that are still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.textbytes import FOLDED, distinct, flat, hash_spans, mix, positions, small_batches, spans, totals
from affinity.operators.scale import broadcast_if_small, global_rank, numbered, stored

#: Punctuation and line ends, which no phrase crosses, and what separates words besides.
STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BREAKS = STOPS.copy()
BREAKS[[0x20, 0x09]] = True

#: Ranks on a tile's side, tiles on a side of the dense corner, and the cells per pair that a dense tile may have.
SIDE, CORNER, CELLS = 512, 64, 4
#: Places of streams in one batch, and pairs that are counted together.
_PLACES, _BUFFER = 1 << 18, 1 << 19
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def count_cells(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (first rank << 32 | second rank) and their counts."""
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    row, column = first // SIDE, second // SIDE
    tile = np.where((row < CORNER) & (column < CORNER), row * CORNER + column, CORNER * CORNER)
    load = np.bincount(tile, minlength=CORNER * CORNER + 1)[:-1]
    cell = first % SIDE * SIDE + second % SIDE
    found = []
    for t in np.flatnonzero(load * CELLS >= SIDE * SIDE).tolist():
        counts = np.bincount(cell[tile == t], minlength=SIDE * SIDE)
        at = np.flatnonzero(counts)
        found.append((((t // CORNER * SIDE + at // SIDE) << 32) | (t % CORNER * SIDE + at % SIDE), counts[at]))
    sparse = np.append(load * CELLS < SIDE * SIDE, True)
    found.append(distinct(pairs[sparse[tile]]))
    keys, n = zip(*found)
    return np.concatenate(keys), np.concatenate(n)


def words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes, starts and ends of all words, their number in each text, and a key of each
    word and its text's language."""
    data, offsets = flat(batch.column("text"))
    starts, ends, counts = spans(data, offsets, BREAKS)
    name, edges = flat(batch.column("lang"))
    langs = mix(~hash_spans(name, edges[:-1], edges[1:])) if len(name) else np.zeros(len(counts), np.uint64)
    return data, starts, ends, counts, mix(hash_spans(data, starts, ends, FOLDED) + np.repeat(langs, counts)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        data, starts, ends, counts, keys = words(batch)
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        one, n = order[first], np.diff(np.append(first, len(order)))
        size = ends[one] - starts[one]
        spelled = _LOWER[data[np.repeat(starts[one], size) + positions(size)]]
        text = pa.Array.from_buffers(pa.large_string(), len(one), [None, pa.py_buffer(np.concatenate(([0], np.cumsum(size)))), pa.py_buffer(spelled)])
        owner = np.repeat(np.arange(len(counts)), counts)[one]
        yield pa.record_batch([batch.column("lang").take(pa.array(owner)), text.cast(pa.string()), pa.array(keys[one]), pa.array(n)], ["lang", "word", "code", "n"])


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Streams of ranks as binary values of 32-bit integers, which the JVM hands on as they are."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(values.astype(np.int32))])


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids and grams of all streams, end to end, and the length of each. Streams of single
    words have no grams of their own."""
    found = []
    for name in ("ids", "grams"):
        column = batch.column(name)
        if name == "grams" and column.null_count:
            found.append(found[0].copy())
            break
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
        found.append(np.frombuffer(data, np.uint8)[at[0] : at[-1]].view(np.int32).astype(np.int64) if data else np.zeros(0, np.int64))
    return *found, np.diff(at).astype(np.int64) // 4


def next_pairs(ids: np.ndarray, grams: np.ndarray, length: int) -> np.ndarray:
    """At each place, the phrase of ``length`` words that starts there with the word after it, or 0."""
    after = np.zeros(len(ids), np.int64)
    after[: max(len(ids) - length, 0)] = ids[length:]
    return np.where((grams > 0) & (after > 0), (grams << 32) | after, 0)


def ranks(table: DataFrame) -> DataFrame:
    """Codes that are counted in ``table``, ranked from 1 by falling count."""
    return stored(global_rank(table, [F.desc("n"), F.col("code")]))


def encode(source: DataFrame, table: DataFrame, length: int, most_sent: int) -> DataFrame:
    """Streams in which every phrase of ``length`` words has its rank: ids (of words) and
    grams (of phrases, at their first word); 0 marks gaps and ends each stream. Places that
    no frequent phrase touches are left out."""
    sent = table.where(F.col("rank") <= most_sent).select("code", "rank").sort("code").toArrow()
    head = source.sparkSession.sparkContext.broadcast((sent.column("code").to_numpy(), sent.column("rank").to_numpy().astype(np.int32)))
    more = not table.where(F.col("rank") > most_sent).isEmpty()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = head.value
        for batch in small_batches(batches, "text") if length == 1 else small_batches(batches, "ids", 4 * _PLACES):
            if length == 1:
                data, starts, _, counts, codes = words(batch)
                # A gap closes each text, and follows a word behind which punctuation stands.
                stops = np.concatenate(([0], np.cumsum(STOPS[data])))[np.append(starts, len(data))]
                gap = np.diff(stops) > 0
                gap[np.cumsum(counts)[counts > 0] - 1] = True
                place = np.arange(len(codes)) + np.cumsum(gap) - gap
                owner = np.repeat(np.arange(len(counts)), counts)
                spread = np.zeros(len(codes) + int(gap.sum()), np.int64)
                spread[place] = codes
                codes, size = spread, counts + np.bincount(owner[gap], minlength=len(counts))
                ids = None
            else:
                ids, grams, size = _unpacked(batch)
                codes = next_pairs(ids, grams, length - 1)
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            there = (known[at] == codes) & (codes != 0) if len(known) else np.zeros(len(codes), bool)
            grams = np.where(there, rank[at] if len(rank) else 0, 0).astype(np.int32)
            open_ = ~there & (codes != 0) if more else np.zeros(len(codes), bool)
            ids = grams if ids is None else ids.astype(np.int32)
            # Keep the words of each phrase and the one behind it; one gap stands for all others.
            used, start = np.zeros(len(codes) + length, bool), np.flatnonzero(there | open_)
            for k in range(length + 1):
                used[np.minimum(start + k, len(used) - 1)] = True
            used = used[: len(codes)] & ((ids > 0) | open_)
            kept = used | np.concatenate(([False], used[:-1]))
            row = np.repeat(np.arange(len(size)), size)
            edges = np.concatenate(([0], np.cumsum(np.bincount(row[kept], minlength=len(size)))))
            rest_at = np.flatnonzero(open_[kept])
            rest_row = row[kept][rest_at]
            rest = pa.StructArray.from_arrays([pa.array((rest_at - edges[rest_row]).astype(np.int32)), pa.array(codes[kept][rest_at])], ["at", "code"])
            rest_edges = np.concatenate(([0], np.cumsum(np.bincount(rest_row, minlength=len(size))))).astype(np.int32)
            streams = [_packed(np.where(used, x, 0)[kept], edges) for x in (ids, grams)[: min(length, 2)]]
            streams += [pa.nulls(len(size), pa.binary())] * (2 - len(streams))
            yield pa.record_batch([*streams, pa.ListArray.from_arrays(pa.array(rest_edges), rest)], ["ids", "grams", "rest"])

    streams = source.mapInArrow(look_up, "ids binary, grams binary, rest array<struct<at: int, code: long>>").where(F.length("ids") > 0)
    if not more:
        return stored(streams.drop("rest"))
    streams = numbered(streams, "row")
    late = streams.select("row", F.inline("rest")).join(table.where(F.col("rank") > most_sent).select("code", "rank"), "code")
    late = late.groupBy("row").agg(F.collect_list(F.struct("at", F.col("rank").cast("int").alias("rank"))).alias("late"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "ids", 4 * _PLACES):
            ids, grams, size = _unpacked(batch)
            found = batch.column("late")
            row = np.repeat(np.cumsum(size) - size, pc.fill_null(pc.list_value_length(found), 0).to_numpy())
            at, rank = (pc.struct_field(found.flatten(), name).to_numpy() for name in ("at", "rank"))
            (ids if length == 1 else grams)[row + at] = rank
            edges = np.concatenate(([0], np.cumsum(size)))
            yield pa.record_batch([_packed(ids, edges), pa.nulls(len(size), pa.binary()) if length == 1 else _packed(grams, edges)], ["ids", "grams"])

    return stored(streams.drop("rest").join(late, "row", "left").drop("row").mapInArrow(fill, "ids binary, grams binary"))


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, most_sent: int = 1 << 21) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that a language's texts hold ``least`` times
    or more (lang, words, a), and the number of words of each language (lang, n)."""
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text IS NOT NULL")
    counts = stored(texts.mapInArrow(_count_words, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("n")))
    table = ranks(counts.where(F.col("n") >= least))
    single = table.select("lang", F.array("word").alias("words"), F.col("n").alias("a"), "rank")
    found, phrases, source = single, single, texts
    for length in range(2, longest + 1):
        source = encode(source, table, length - 1, most_sent)

        def count(batches: Iterator[pa.RecordBatch], length: int = length) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in small_batches(batches, "ids", 4 * _PLACES):
                ids, grams, _ = _unpacked(batch)
                pairs = next_pairs(ids, grams, length - 1)
                held.append(pairs[pairs != 0])
                size += len(held[-1])
                if size > _BUFFER:
                    yield pa.record_batch([pa.array(x) for x in count_cells(np.concatenate(held))], ["code", "n"])
                    held, size = [], 0
            if size:
                yield pa.record_batch([pa.array(x) for x in count_cells(np.concatenate(held))], ["code", "n"])

        table = ranks(source.select("ids", "grams").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        if table.isEmpty():
            break
        start = phrases.select("lang", "words", F.col("rank").alias("start"))
        last = single.select(F.col("words").alias("word"), F.col("rank").alias("last"))
        cells = table.select(F.shiftright("code", 32).alias("start"), F.col("code").bitwiseAND(F.lit(0xFFFFFFFF)).alias("last"), F.col("n").alias("a"), "rank")
        phrases = stored(cells.join(start, "start").join(last, "last").select("lang", F.concat("words", "word").alias("words"), "a", "rank"))
        found = found.unionByName(phrases)
    return stored(found.drop("rank")), counts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, cover: int = 100, most_sent: int = 1 << 21) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts
    would together.

    Words are split at spaces, tabs, the marks ``.,;:!?`` and line ends, and A-Z are lower-cased; no
    phrase crosses a mark or line end. A phrase has 2 to ``longest`` words and occurs ``least`` times
    or more. Cut in two, with a, l and r the counts of the whole and the parts and n the
    language's words, it scores ``floor(1000 * a * n / (l * r))``; the cut with the lowest score
    counts. A phrase is left out if a longer frequent one holds it and has ``cover`` percent of
    its count. Returns lang, rank, phrase, a, l, r, n and score; ties go to the larger count,
    then to the smaller phrase. A null language is ``und``; null and empty texts have no words.
    Repeated rows count each time. Other columns are not read."""
    found, sizes = frequent_phrases(docs, longest, least, most_sent)
    candidates = found.where(F.size("words") > 1)
    part = lambda name: found.select(F.col("lang"), F.col("words").alias(f"{name}_words"), F.col("a").alias(name))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("l_words", F.slice("words", 1, F.col("k"))).withColumn("r_words", F.slice("words", F.col("k") + 1, F.size("words")))
    cuts = cuts.join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"]).join(broadcast_if_small(stored(sizes)), "lang")
    # Products of three counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("(1000 * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(17, 0))) DIV (CAST(l AS DECIMAL(17, 0)) * CAST(r AS DECIMAL(17, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.slice("words", at, size))))
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), F.col("a").alias("outer")).groupBy("lang", "words").agg(F.max("outer").alias("outer"))
    kept = scored.join(longer, ["lang", "words"], "left").where(F.col("outer").isNull() | (100 * F.col("outer") < cover * F.col("a")))
    kept = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
