"""Frequent-itemset mining over baskets.

Visits are rows of ``basket_id string, item string``, each pair once; only FP-growth
and the basket reports gather them into arrays. Support is an absolute number of
baskets, inclusive.
Two miners give the same result: ``FPGrowth`` (parallel FP-growth in
``pyspark.ml``) and a two-pass SON miner whose passes are equi-joins and
aggregations keyed by a chunk column.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.scale import checkpoint, hot_keys, split_hot_join, stored

# ---------------------------------------------------------------- baskets


def basket_rows(pairs: DataFrame, by: str = "user") -> DataFrame:
    """Case 'user': distinct item_id per user_id. Case 'item': distinct
    user_id per item_id. Strings are kept exactly."""
    if by == "user":
        key, member = "user_id", "item_id"
    elif by == "item":
        key, member = "item_id", "user_id"
    else:
        raise ValueError(f"basket case must be 'user' or 'item', not {by!r}")
    return pairs.select(F.col(key).alias("basket_id"), F.col(member).alias("item")).distinct()


def baskets(rows: DataFrame) -> DataFrame:
    """Each basket's items in one array, ascending."""
    return rows.groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))


def count_baskets(rows: DataFrame) -> int:
    return rows.select("basket_id").distinct().count()


def relative_support(support: int, n_baskets: int) -> float:
    """FPGrowth takes a fraction and keeps ceil(fraction * n); half a basket
    below the whole number makes that ceiling exactly ``support``."""
    return max(support - 0.5, 0.5) / max(n_baskets, 1)


def default_support(n_baskets: int, fraction: float = 0.02) -> int:
    """A support of ``fraction`` of the baskets, at least 2."""
    return max(2, math.ceil(fraction * n_baskets))


# ---------------------------------------------------------------- level 1


def frequent_items(rows: DataFrame, support: int) -> DataFrame:
    """Single items contained in at least ``support`` baskets."""
    return rows.groupBy("item").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= support)


# ---------------------------------------------------------------- counting


def pair_support(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Number of baskets of each pair of items that share one: ``item_a < item_b,
    support``. Large baskets are split over tasks. ``keys`` are further columns
    that hold one value per basket, to count by."""
    rows = stored(rows.select(*keys, "basket_id", "item"))
    left, right = rows.withColumnRenamed("item", "item_a"), rows.select("basket_id", F.col("item").alias("item_b"))
    joined = split_hot_join(left, right, "basket_id", "item_a", hot_keys(rows, "basket_id"))
    return joined.where("item_a < item_b").groupBy(*keys, "item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))


def itemset_support(rows: DataFrame, candidates: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact number of baskets containing each candidate ``items`` array.

    The baskets of a candidate's rarest item are looked at for its other items.
    Candidates contained in no basket get support 0."""
    cand = candidates.select(*keys, F.array_sort("items").alias("items")).distinct()
    sizes = rows.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("n"))
    parts = cand.select(*keys, "items", F.explode("items").alias("item")).join(sizes, [*keys, "item"])
    rarest = parts.groupBy(*keys, "items").agg(F.min(F.struct("n", "item"))["item"].alias("item"))
    held = rarest.join(rows, [*keys, "item"]).select(*keys, "items", "basket_id", F.explode("items").alias("item"))
    hits = (
        held.join(rows, [*keys, "basket_id", "item"])
        .groupBy(*keys, "items", "basket_id")
        .agg(F.count(F.lit(1)).alias("_hit"))
        .where(F.col("_hit") == F.size("items"))
        .groupBy(*keys, "items")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    return cand.join(hits, [*keys, "items"], "left").select(*keys, "items", F.coalesce("support", F.lit(0)).cast("long").alias("support"))


# ---------------------------------------------------------------- candidates


def next_candidates(frequent: DataFrame, key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Apriori join step for sets of two and more items: two frequent (k-1)-sets
    sharing their first k-2 items (sorted) give a k-set. Keyed by ``key_cols`` (e.g. a chunk) so
    several independent miners run in one plan."""
    k1 = F.size("items")
    left = frequent.select(
        *key_cols,
        F.slice("items", 1, k1 - 1).alias("_prefix"),
        F.element_at("items", -1).alias("_a"),
    )
    right = frequent.select(
        *key_cols,
        F.slice("items", 1, k1 - 1).alias("_prefix"),
        F.element_at("items", -1).alias("_b"),
    )
    joined = left.join(right, [*key_cols, "_prefix"]).where(F.col("_a") < F.col("_b"))
    return joined.select(
        *key_cols, F.concat("_prefix", F.array("_a", "_b")).alias("items")
    ).distinct()


def extension_candidates(pairs: DataFrame, block_size: int = 256) -> DataFrame:
    """Every 3-set formed by adding to a frequent pair one item that occurs in
    some frequent pair and is not already in it.

    The result is every (pair, item) combination, so the pairs are matched to
    the item list in blocks of ``block_size`` items through an equi-join on
    the block number; no single task holds more than one block per pair.
    """
    items = pairs.select(F.explode("items").alias("item")).distinct()
    blocks = items.select(
        "item", F.pmod(F.xxhash64("item"), F.lit(1 << 30)).alias("_h")
    )
    n_items = blocks.count()
    n_blocks = max(1, math.ceil(n_items / block_size))
    blocks = blocks.select("item", F.pmod("_h", F.lit(n_blocks)).alias("_block"))
    spread = pairs.select(
        "items", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_block")
    )
    joined = spread.join(blocks, "_block").where(~F.array_contains("items", F.col("item")))
    return joined.select(
        F.array_sort(F.concat("items", F.array("item"))).alias("items")
    ).distinct()


def frequent_pairs(rows: DataFrame, support: int) -> DataFrame:
    """Item pairs contained in at least ``support`` baskets."""
    frequent = rows.join(frequent_items(rows, support).select("item"), "item", "left_semi")
    return pair_support(frequent).where(F.col("support") >= support).select(F.array("item_a", "item_b").alias("items"), "support")


def all_pairs_of_frequent_items(rows: DataFrame, support: int, block_size: int = 64) -> DataFrame:
    """Every unordered pair of distinct items that each reach the support,
    with its exact basket count (possibly below support or zero). The pairs are
    made in squares of ``block_size`` items."""
    items = stored(frequent_items(rows, support).select("item"))
    blocks = max(1, math.ceil(items.count() / block_size))
    own, every = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = items.select(F.col("item").alias("item_a"), own.alias("_x"), every.alias("_y"))
    right = items.select(F.col("item").alias("item_b"), every.alias("_x"), own.alias("_y"))
    pairs = left.join(right, ["_x", "_y"]).where("item_a < item_b").select("item_a", "item_b")
    counted = pair_support(rows.join(items, "item", "left_semi"))
    return pairs.join(counted, ["item_a", "item_b"], "left").select("item_a", "item_b", F.coalesce("support", F.lit(0)).cast("long").alias("support"))


# ---------------------------------------------------------------- SON


def chunked(rows: DataFrame, chunks: int) -> DataFrame:
    """Assign each basket to one of ``chunks`` chunks by a hash of its id."""
    return rows.withColumn("chunk", F.pmod(F.xxhash64("basket_id"), F.lit(chunks)).cast("int"))


def son_candidates(rows: DataFrame, support: int, chunks: int = 4, max_size: int | None = None) -> DataFrame:
    """SON pass 1: union of itemsets frequent within some chunk at the
    scaled support. An itemset is locally frequent when
    ``count * n_baskets >= support * chunk_size`` (integers, inclusive), so
    every globally frequent set is locally frequent in at least one chunk.
    All chunks are mined together, level by level, with ``chunk`` as a key.
    """
    rows = stored(chunked(rows, chunks))
    sizes = stored(rows.select("chunk", "basket_id").distinct().groupBy("chunk").agg(F.count(F.lit(1)).alias("chunk_n")))
    n_total = sizes.agg(F.coalesce(F.sum("chunk_n"), F.lit(0))).first()[0]

    def frequent(counted: DataFrame) -> DataFrame:
        often = F.col("support") * F.lit(n_total) >= F.lit(support) * F.col("chunk_n")
        return checkpoint(counted.join(F.broadcast(sizes), "chunk").where(often).select("chunk", "items"))

    level = frequent(rows.groupBy("chunk", F.array("item").alias("items")).agg(F.count(F.lit(1)).alias("support")))
    found = level
    k = 1
    while (max_size is None or k < max_size) and not level.isEmpty():
        if k == 1:
            rows = stored(rows.join(level.select("chunk", F.col("items")[0].alias("item")), ["chunk", "item"], "left_semi"))
            counted = pair_support(rows, ("chunk",)).select("chunk", F.array("item_a", "item_b").alias("items"), "support")
        else:
            counted = itemset_support(rows, next_candidates(level, ("chunk",)), ("chunk",)).where("support > 0")
        level = frequent(counted)
        found = found.unionByName(level)
        k += 1
    return found


def association_rules(found: DataFrame, n_baskets: int, confidence: float) -> DataFrame:
    """Rules with one consequent from all frequent itemsets (``items, support``)
    that reach ``confidence``: antecedent, consequent, support, confidence and
    lift. Every part of a frequent set is frequent too, so both supports are
    looked up among the sets."""
    found = stored(found.select("items", "support"))
    rules = found.where(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_except("items", F.array("consequent")))
    before = found.select(F.col("items").alias("antecedent"), F.col("support").alias("n_antecedent"))
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("n_consequent"))
    share = F.col("support") / F.col("n_antecedent")
    return rules.join(before, "antecedent").join(alone, "consequent").where(share >= confidence).select(
        "antecedent", "consequent", "support", share.alias("confidence"), (share / (F.col("n_consequent") / n_baskets)).alias("lift")
    )


def recommend_by_rules(rows: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """For each basket up to ``k`` items that it lacks: consequents of the rules whose whole
    antecedent it holds, by their highest confidence, ties by item. Returns basket_id, rank,
    item and confidence."""
    rules = stored(rules.select("antecedent", "consequent", "confidence"))
    parts = rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("item"))
    held = rows.join(parts, "item").groupBy("basket_id", "antecedent").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("antecedent"))
    offers = held.join(rules, "antecedent").groupBy("basket_id", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy("basket_id").orderBy(F.desc("confidence"), "item")
    fresh = offers.join(rows, ["basket_id", "item"], "left_anti").withColumn("rank", F.row_number().over(order))
    return fresh.where(F.col("rank") <= k).select("basket_id", "rank", "item", "confidence")


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Order by size, then element by element as strings."""
    return itemsets.orderBy(F.size("items"), "items")


# ---------------------------------------------------------------- miners


def _with_size(df: DataFrame) -> DataFrame:
    return df.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("support").cast("long").alias("support"),
    )


def frequent_itemsets(
    rows: DataFrame, support: int, method: str = "fpgrowth", chunks: int = 4
) -> DataFrame:
    """All frequent itemsets of every size: ``items, size, support``."""
    if method == "fpgrowth":
        bsk = baskets(rows)
        model = FPGrowth(
            itemsCol="items", minSupport=relative_support(support, bsk.count()), minConfidence=1.0
        ).fit(bsk.select("items"))
        found = model.freqItemsets.select("items", F.col("freq").alias("support"))
        return _with_size(found.where(F.col("support") >= support))
    if method == "son":
        cands = son_candidates(rows, support, chunks).select("items").distinct()
        counted = itemset_support(rows, cands).where(F.col("support") >= support)
        return _with_size(counted)
    raise ValueError(f"unknown method {method!r}")
