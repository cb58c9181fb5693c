"""Language-model scores from a probabilistic suffix tree.

The tree predicts each byte of a text from the longest remembered context before
it. A context is remembered if it is frequent enough in the training texts and its
next-byte distribution diverges from that of the next shorter context (Ron, Singer
and Tishby, 1996). Distributions are smoothed by absolute discounting: what a
context takes from its counts goes to the shorter context's distribution.

The tree is sent to every task. The count that a context needs rises more slowly than the
training positions do (``least_count``), so a larger corpus has a larger tree. Counts cover
all training texts.

The texts' tokens are words and one end. A token is drawn letter by letter with the
probability ``SPELLED``, which multiplies the tree's predictions over its bytes, and else by
its frequency in training. So a word that training lacks costs its spelling. A unigram model with add-0.1 smoothing gives a base score beside it. The
table of words grows with the vocabulary: the most frequent ones, up to ``HEAD_WORDS``,
are sent to every task, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.textbytes import FOLDED, SEPARATORS, distinct, flat, hash_spans, small_batches, spans, totals
from affinity.operators.scale import checkpoint

DEPTH = 6
DIVERGENCE = 3.0
DISCOUNT = 0.75
SPELLED = 0.7
HEAD_WORDS = 1 << 18
END = 0x0A  # no word holds it
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_WORD, _GRAM = 0, 1


def grams(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ``DEPTH + 1`` bytes at every position of each text, as integers, and
    the number of positions of each token. A word is its bytes, lower-cased, and a
    space; ``END`` closes the text. Contexts do not reach across texts."""
    sizes = ends - starts
    text = np.repeat(np.arange(len(counts)), counts)
    # Texts are laid out with DEPTH times END before each and behind the last.
    begin = np.cumsum(sizes + 1) - (sizes + 1) + DEPTH * (text + 1)
    per_text = totals(sizes + 1, counts)
    close = np.cumsum(per_text + DEPTH)
    stream = np.full(int(per_text.sum()) + DEPTH * (len(counts) + 1), 0x20, np.uint8)
    stream[np.arange(int(sizes.sum())) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)] = _LOWER[data[~SEPARATORS[data]]]
    real = np.ones(len(stream), bool)
    for k in range(DEPTH):
        stream[close + k], real[close + k] = END, k == 0
    stream[:DEPTH], real[:DEPTH] = END, False
    codes = stream.astype(np.uint64)
    for k in range(1, DEPTH + 1):
        codes[k:] |= stream[:-k].astype(np.uint64) << np.uint64(8 * k)
    return codes[real], np.insert(sizes + 1, np.cumsum(counts), 1)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """Counts of words and of byte grams over all texts: kind, key, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {_WORD: [], _GRAM: []}

        def merged(kind: int) -> pa.RecordBatch:
            keys, n = (np.concatenate(x) for x in zip(*held[kind]))
            held[kind] = []
            order = np.argsort(keys)
            keys, first = keys[order], None
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            return pa.record_batch([pa.array(np.full(len(first), kind, np.int32)), pa.array(keys[first].view(np.int64)), pa.array(np.add.reduceat(n[order], first))], ["kind", "key", "n"])

        for batch in small_batches(batches, "text"):
            data, offsets = flat(batch.column("text"))
            starts, ends, counts = spans(data, offsets)
            held[_WORD].append(distinct(hash_spans(data, starts, ends, FOLDED)))
            held[_GRAM].append(distinct(grams(data, offsets, starts, ends, counts)[0]))
            for kind, parts in held.items():
                if sum(len(k) for k, _ in parts) > 2_000_000:
                    yield merged(kind)
        for kind, parts in held.items():
            if sum(len(k) for k, _ in parts):
                yield merged(kind)

    return texts.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


class Tree:
    """Remembered contexts by depth, with their smoothed distributions."""

    def __init__(self, levels: list[tuple[np.ndarray, ...]]):
        # Per depth: contexts (sorted), rest (mass left to the shorter context), entries (context and byte, sorted), share.
        self.levels = levels
        self.known, self.scores = np.zeros(1 << 21, np.uint64), np.zeros(1 << 21)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """P(last byte | longest remembered context) for each gram."""
        p, active = np.full(len(codes), 1 / 256), np.ones(len(codes), bool)
        for depth, (contexts, rest, entries, share) in enumerate(self.levels):
            if not len(entries):
                break
            low = codes & np.uint64((1 << 8 * (depth + 1)) - 1)
            at, found = _find(contexts, low >> np.uint64(8))
            active &= found
            hit, there = _find(entries, low)
            p = np.where(active, rest[at] * p + np.where(there, share[hit], 0), p)
        return p

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte; frequent grams come from a cache."""
        slot = ((codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int64)
        marked = codes + np.uint64(1)
        missed = np.flatnonzero(self.known[slot] != marked)
        out = self.scores[slot]
        if len(missed):
            order = missed[np.argsort(codes[missed])]
            ordered = codes[order]
            first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
            found = np.log10(self.probability(ordered[first]))
            out[order] = found[np.cumsum(first) - 1]
            self.known[slot[order[first]]], self.scores[slot[order[first]]] = marked[order[first]], found
        return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def least_count(positions: int) -> int:
    """How often a context must occur: twice in a small corpus, 110 times in one of half a
    gigabyte, 2,400 times in one of 30."""
    return max(2, int(3.6e-5 * positions**0.75))


def grow_tree(counts: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """The tree's levels from the corpus counts."""
    deepest = counts.where(F.col("kind") == _GRAM).select(F.col("key").alias("gram"), "n")
    total = deepest.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = least_count(total)
    found, level = None, deepest
    for depth in range(DEPTH, -1, -1):
        common = F.when(F.col("n") >= (least if depth else 0), F.struct(F.col("gram").bitwiseAND(F.lit(255)).alias("byte"), "n"))
        nodes = level.groupBy(F.shiftrightunsigned("gram", 8).alias("context")).agg(F.sum("n").alias("n"), F.collect_list(common).alias("next")).where(F.col("n") >= (least if depth else 0))
        nodes = nodes.select(F.lit(depth).alias("depth"), "context", "n", "next.byte", F.col("next.n").alias("bytes_n"))
        found = nodes if found is None else found.unionByName(nodes)
        if depth:
            level = level.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * depth) - 1)).alias("gram")).agg(F.sum("n").alias("n"))
    table = found.toArrow()
    depths = table.column("depth").to_numpy()
    levels, raw = [], []
    for depth in range(DEPTH + 1):
        part = table.filter(pa.array(depths == depth)).combine_chunks()
        contexts, n = part.column("context").to_numpy().astype(np.uint64), part.column("n").to_numpy().astype(float)
        lists = part.column("byte").combine_chunks()
        size = np.diff(lists.offsets.to_numpy()) if len(part) else np.zeros(0, np.int64)
        byte, c = (part.column(x).combine_chunks().flatten().to_numpy().astype(float) if len(part) else np.zeros(0) for x in ("byte", "bytes_n"))
        order = np.argsort(contexts)
        owner = np.repeat(np.arange(len(contexts)), size)
        grams_ = (contexts[owner] << np.uint64(8)) | byte.astype(np.uint64)
        share = c / n[owner] if len(owner) else c
        gain = np.zeros(len(contexts))
        if depth:
            before, known = _find(raw[-1][0], grams_ & np.uint64((1 << 8 * depth) - 1))
            np.add.at(gain, owner, c * np.log(share / np.where(known, raw[-1][1][before], 1)))
        by_gram = np.argsort(grams_)
        raw.append((grams_[by_gram], share[by_gram]))
        kept = np.maximum(c - DISCOUNT, 0) / n[owner] if len(owner) else c
        rest = 1 - np.bincount(owner, kept, len(contexts)) if len(contexts) else np.zeros(0)
        levels.append([contexts[order], rest[order], grams_[by_gram], kept[by_gram], (gain >= DIVERGENCE)[order] if depth else np.ones(len(contexts), bool)])
    # A remembered context needs its shorter ones.
    for depth in range(DEPTH, 1, -1):
        contexts, *_, stays = levels[depth]
        at, there = _find(levels[depth - 1][0], contexts[stays] & np.uint64((1 << 8 * (depth - 1)) - 1))
        levels[depth - 1][-1][at[there]] = True
    out = []
    for contexts, rest, entries, share, stays in levels:
        at, there = _find(contexts, entries >> np.uint64(8))
        use = there & (stays[at] if len(contexts) else False)
        out.append((contexts[stays], rest[stays], entries[use], share[use]))
    return out


def sum10(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The log10 of the sum of two probabilities that are given as log10."""
    return np.maximum(a, b) + np.log10(1 + 10 ** -np.abs(a - b))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with models learnt from the rows where ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (unigram, add 0.1) and score (the model's log10 probability). A null
    or empty text is its end alone. Repeated rows get a row each; other columns are
    not read. Without training texts every byte is equally likely."""
    counts = checkpoint(corpus_counts(docs.where(training)))
    n_training = docs.where(training).count()
    words = counts.where(F.col("kind") == _WORD)
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, vocabulary = n_words + n_training, n_distinct + (n_training > 0)
    add = total + 0.1 * (vocabulary + 1)
    base_of = lambda n: np.log10((n + 0.1) / add)
    share_of = lambda n: np.log10(n * (1 - SPELLED) / max(total, 1))

    # Frequent words: above the smallest power of two that few enough words exceed.
    sizes = {r[0]: r[1] for r in words.groupBy(F.floor(F.log2("n")).cast("int")).count().collect()}
    floor, held = 64, 0
    while floor and held + sizes.get(floor - 1, 0) <= HEAD_WORDS:
        floor -= 1
        held += sizes.get(floor, 0)
    frequent = words.where(F.col("n") >= F.lit(2.0**floor)).select("key", "n").toArrow()
    head = frequent.column("key").to_numpy().view(np.uint64)
    by_key = np.argsort(head)
    sent = docs.sparkSession.sparkContext.broadcast((grow_tree(counts), head[by_key], frequent.column("n").to_numpy()[by_key]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, head, n = sent.value
        tree, base, share = Tree(levels), base_of(n), share_of(n)
        for batch in small_batches(batches, "text"):
            data, offsets = flat(batch.column("text"))
            starts, ends, sizes = spans(data, offsets)
            codes, symbols = grams(data, offsets, starts, ends, sizes)
            spelled = totals(tree.log10(codes), symbols) + np.log10(SPELLED)
            closing = np.cumsum(sizes) + np.arange(len(sizes))
            ended = sum10(spelled[closing], share_of(n_training)) if n_training else spelled[closing]
            spelled = np.delete(spelled, closing)
            keys = hash_spans(data, starts, ends, FOLDED)
            at, there = _find(head, keys)
            known = totals(there, sizes)
            chosen = at[there]
            sums = []
            # Words that are joined later count as unseen until then.
            for value, unseen in ((base[chosen], 0), (sum10(spelled[there], share[chosen]), spelled)):
                part = np.zeros(len(keys)) + unseen
                part[there] = value
                sums.append(totals(part, sizes))
            others = pa.StructArray.from_arrays([pa.array(keys[~there].view(np.int64)), pa.array(spelled[~there])], ["key", "spelled"])
            others = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes - known))).astype(np.int32)), others)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.array(known), pa.array(sums[0]), pa.array(sums[1] + ended), others], ["doc_id", "words", "known", "base", "score", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, words long, known long, base double, score double, others array<struct<key: long, spelled: double>>")
    scored = checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))
    ahead = F.log10(F.col("n") * ((1 - SPELLED) / max(total, 1))) - F.col("spelled")
    rare = scored.select("row", F.inline("others")).join(words.select("key", "n"), "key").groupBy("row").agg(
        F.sum(F.log10((F.col("n") + 0.1) / add)).alias("rare_base"),
        # log10(1 + 10 ** ahead), without passing the range of doubles.
        F.sum(F.greatest(ahead, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(ahead)))).alias("rare_score"),
        F.count(F.lit(1)).alias("rare_known"),
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    n_unknown = F.col("words") - F.col("known") - zero("rare_known")
    return scored.join(rare, "row", "left").select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (F.col("known") + zero("rare_known") + int(n_training > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base") + n_unknown * float(base_of(0)) + float(base_of(n_training))).alias("base_score"),
        (F.col("score") + zero("rare_score")).alias("score"),
    )
