"""Mix sources to target weights.

Each source's words are laid end to end and packed into blocks of fixed length.
A source gets as many slots as its target needs. Every slot draws its output
shard at random, so the counts of a source's slots over the shards are
multinomial; it is mapped to a block through a pseudorandom permutation of the
source's block numbers, and joins the block by that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.columns import keeps_columns
from affinity.llm.textbytes import flat, small_batches, spans
from affinity.operators.scale import broadcast_if_small, checkpoint, global_rank, numbered, prefix_sums

MOST_REPEATS = 3
PRIME = "9223372036854775783"  # 2**63 - 25


def document_sizes(docs: DataFrame, row: str | None = None) -> DataFrame:
    """doc_id, source and the number of words of every text, with a row number
    that tells repeated doc_ids apart: the column ``row``, or else a new one.
    Pinned, so that the numbers stay."""
    number = [row] if row else []

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), pa.array(spans(*flat(batch.column("text")))[2], pa.int64()), *map(batch.column, number)], ["doc_id", "source", "size", *["row"] * len(number)])

    kinds = [docs.schema[c].dataType.simpleString() for c in ("doc_id", "source")]
    sized = docs.select("doc_id", "source", "text", *number).mapInArrow(rows, f"doc_id {kinds[0]}, source {kinds[1]}, size long" + (", row long" if row else ""))
    return checkpoint(sized if row else sized.withColumn("row", F.monotonically_increasing_id()))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source its size, weight and target in words.

    Sources in code-point order, null last, get the weights in turn and share all
    words in proportion to them. No target exceeds three times its source's size;
    the excess is shared again by weight among the others."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").isNull(), F.col("source")], start=0)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = checkpoint(ranked.withColumn("weight", turn.cast("double")).withColumn("most", F.col("source_size") * MOST_REPEATS))
    total = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    share, closed = 0.0, -1
    while True:
        full = F.col("weight") * share >= F.col("most") if closed >= 0 else F.lit(False)
        taken, open_weight, n = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count(F.when(full, 1))
        ).first()
        if n == closed or not open_weight:
            break
        share, closed = (total - taken) / open_weight, n
    return ranked.select("source", "source_size", F.least(F.col("weight") * share, F.col("most").cast("double")).alias("target"))


def _per_source(left: DataFrame, sources: DataFrame) -> DataFrame:
    """Join per-source figures; null is a source like any other."""
    right = broadcast_if_small(sources.withColumnRenamed("source", "_source"))
    return left.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_sources(docs: DataFrame, block_words: int = 256, shard_words: int = 1 << 20, seed: int = 7, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents.

    Returns two tables. The first has one row per input row: row, doc_id, size,
    source_size and its source's target. The second is the mix: shard and place in
    it, epoch, row, doc_id, and the words ``first_word .. first_word + n_words - 1``
    of that document. A source's taken words equal its target, rounded. No word is
    taken more than three times. The same input gives the same mix. Texts
    without words, null texts among them, are never taken; null is a source like
    any other; other columns are not read. ``row`` names a column that numbers the
    rows; without it they are numbered here."""
    sizes = document_sizes(docs, row)
    targets = checkpoint(source_targets(sizes))
    place = F.struct(F.col("source").isNull().alias("a"), F.col("source").alias("b"), F.xxhash64(F.lit(seed), "doc_id").alias("c"), F.col("row").alias("d"))
    laid = checkpoint(prefix_sums(sizes.withColumn("place", place), "place", {"size": "end"}).drop("place"))
    begins = laid.groupBy("source").agg(F.min(F.col("end") - F.col("size")).alias("begin"))
    begins = begins.withColumnRenamed("source", "_s")
    sources = checkpoint(
        targets.join(begins, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        .withColumn("wanted", F.least(F.round("target").cast("long"), F.col("source_size") * MOST_REPEATS))
        .withColumn("blocks", F.expr(f"source_size div {block_words}"))
        .withColumn("blocks_all", F.expr(f"(source_size + {block_words - 1}) div {block_words}"))
    )

    # Slots: whole passes over all blocks, then part of one. The last, shorter
    # block of a source stays last in each pass, so a slot's words are known.
    step = 10_000
    passes = F.col("wanted") - F.expr("(wanted div source_size) * source_size")
    slots = (
        sources.where("wanted > 0")
        .withColumn("slots", F.expr("wanted div source_size") * F.col("blocks_all") + F.ceil(passes / block_words).cast("long"))
        .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(step).cast("long"))))
        .repartition("source", "from")
        .withColumn("slot", F.explode(F.sequence(F.col("from"), F.least(F.col("from") + step, F.col("slots")) - 1)))
        .withColumn("epoch", F.expr("slot div blocks_all"))
        .withColumn("turn", F.col("slot") % F.col("blocks_all"))
        .withColumn("room", F.least(F.lit(block_words), F.col("wanted") - F.col("epoch") * F.col("source_size") - F.col("turn") * block_words))
    )
    # A large prime shares no factor with the number of blocks, so multiplying by
    # it permutes their numbers. Decimals keep the product exact.
    mixed = (F.col("turn").cast("decimal(18,0)") * F.lit(PRIME).cast("decimal(19,0)") + F.pmod(F.xxhash64(F.lit(seed), "source", "epoch"), F.lit(1 << 40)).cast("decimal(18,0)")) % F.greatest("blocks", F.lit(1)).cast("decimal(18,0)")
    slots = slots.select(
        F.col("source").alias("_source"), "epoch", "room",
        F.when(F.col("turn") < F.col("blocks"), mixed.cast("long")).otherwise(F.col("turn")).alias("_block"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "source", "slot"), F.ceil(F.lit(_total(sources)) / shard_words).cast("long")).alias("shard"),
        F.xxhash64(F.lit(seed + 2), "source", "slot").alias("place"),
    )
    parts = (
        _per_source(laid.where("size > 0"), sources.select("source", "begin"))
        .withColumn("at", F.col("end") - F.col("size") - F.col("begin"))
        .withColumn("block", F.explode(F.sequence(F.expr(f"at div {block_words}"), F.expr(f"(at + size - 1) div {block_words}"))))
        .withColumn("low", F.greatest(F.col("at"), F.col("block") * block_words))
    )
    low, high = F.col("low") - F.col("block") * block_words, F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words) - F.col("block") * block_words
    # Spark cannot tell how many slots the numbers above unfold to; a broadcast would not be bounded.
    mix = (
        parts.join(slots.hint("merge"), (F.col("block") == F.col("_block")) & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("n_words", F.least(high, F.col("room")) - low).where("n_words > 0")
        .select("shard", "place", "epoch", "row", "doc_id", (F.col("low") - F.col("at")).alias("first_word"), "n_words")
    )
    return _per_source(laid, targets).select("row", "doc_id", "size", "source_size", "target"), mix


def _total(sources: DataFrame) -> int:
    return max(1, sources.agg(F.sum("wanted")).first()[0] or 0)


def taken_words(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The first table of ``mix_sources`` with the words that the mix takes."""
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


@keeps_columns
def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each pass over a source yields its taken texts again,
    cut to the taken words. Keeps the input's columns. Rows that share a doc_id
    are documents of their own."""
    numbers = numbered(docs)
    _, mix = mix_sources(numbers, row="_row")
    cuts = mix.groupBy(F.col("row").alias("_row"), "epoch").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("cuts"))
    cuts = cuts.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("epoch", "cuts"))).alias("_passes"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = flat(batch.column("text"))
            starts, ends, counts = spans(data, offsets)
            first = np.cumsum(counts) - counts
            take, texts = [], []
            for i, passes in enumerate(batch.column("_passes").to_pylist()):
                for part in passes:
                    held: list[list[int]] = []
                    for cut in part["cuts"]:
                        a, n = cut["first_word"], cut["n_words"]
                        if held and held[-1][1] == a:
                            held[-1][1] = a + n
                        else:
                            held.append([a, a + n])
                    whole = held == [[0, counts[i]]]
                    spots = [(offsets[i], offsets[i + 1])] if whole else [(starts[first[i] + a], ends[first[i] + b - 1]) for a, b in held]
                    take.append(i)
                    texts.append("\n".join(data[a:b].tobytes().decode("utf-8", "replace") for a, b in spots))
            out = batch.drop_columns(["_row", "_passes"]).take(pa.array(take, pa.int64()))
            yield out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return numbers.join(cuts, "_row").mapInArrow(rows, docs.schema)
