"""Basket mining over the visit log and over brand baskets of reviewers.

``support`` is a whole number of baskets. When it is not given, the
analyses use 2% of the basket count (at least 2), which is the level at
which the visit log yields singles and pairs at every table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions import usable_brand
from affinity.operators import itemsets as its
from affinity.sources.tables import load_table


def visit_rows(spark: SparkSession, data_dir: str, by: str = "user") -> DataFrame:
    return its.basket_rows(load_table(spark, data_dir, "interactions"), by)


def _support(rows: DataFrame, support: int | None) -> int:
    return support if support is not None else its.default_support(its.count_baskets(rows))


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per user, ascending as strings."""
    return its.baskets(visit_rows(spark, data_dir, "user")).select(
        F.col("basket_id").alias("user_id"), "items", F.size("items").cast("int").alias("n_items")
    )


def item_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per item, ascending as strings."""
    return its.baskets(visit_rows(spark, data_dir, "item")).select(
        F.col("basket_id").alias("item_id"),
        F.col("items").alias("users"),
        F.size("items").cast("int").alias("n_users"),
    )


def frequent_itemsets_by_user(
    spark: SparkSession, data_dir: str, support: int | None = None, method: str = "fpgrowth"
) -> DataFrame:
    """Item sets shared by at least ``support`` users' visit histories."""
    rows = visit_rows(spark, data_dir, "user")
    return its.frequent_itemsets(rows, _support(rows, support), method)


def frequent_itemsets_by_item(
    spark: SparkSession, data_dir: str, support: int | None = None, method: str = "fpgrowth"
) -> DataFrame:
    """User sets who together visited at least ``support`` items."""
    rows = visit_rows(spark, data_dir, "item")
    return its.frequent_itemsets(rows, _support(rows, support), method)


def visit_association_rules(
    spark: SparkSession, data_dir: str, support: int | None = None, confidence: float = 0.5
) -> DataFrame:
    """Rules "who visited these also visited that" over the visit histories. The default
    support is a fiftieth of the baskets, rounded down, and at least 2."""
    rows = visit_rows(spark, data_dir, "user")
    n = its.count_baskets(rows)
    found = its.frequent_itemsets(rows, support if support is not None else max(2, n // 50))
    return its.association_rules(found, n, confidence)


def visit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten new places for every visitor, from what others who visited the same places
    also visited."""
    rows = visit_rows(spark, data_dir, "user")
    found = its.recommend_by_rules(rows, visit_association_rules(spark, data_dir))
    return found.select(F.col("basket_id").alias("user_id"), "rank", F.col("item").alias("item_id"), "confidence")


def frequent_single_items(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """Items visited by at least ``support`` distinct users."""
    rows = visit_rows(spark, data_dir, "user")
    return its.frequent_items(rows, _support(rows, support)).select(
        F.col("item").alias("item_id"), F.col("support").cast("long").alias("support")
    )


def apriori_candidates(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """3-item candidates: a frequent pair plus any item of a frequent pair."""
    rows = visit_rows(spark, data_dir, "user")
    pairs = its.frequent_pairs(rows, _support(rows, support))
    return its.extension_candidates(pairs.select("items"))


def candidate_pair_support(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """Exact basket counts of every pair of frequent single items."""
    rows = visit_rows(spark, data_dir, "user")
    return its.all_pairs_of_frequent_items(rows, _support(rows, support))


def son_local_candidates(
    spark: SparkSession, data_dir: str, support: int | None = None, chunks: int = 2
) -> DataFrame:
    """SON pass 1 over visit baskets: each itemset locally frequent in some
    chunk. The default support is a fiftieth of the baskets, rounded down, but at
    least three for each chunk; below that nearly every subset of a basket is
    locally frequent."""
    rows = visit_rows(spark, data_dir, "user")
    s = support if support is not None else max(3 * chunks, its.count_baskets(rows) // 50)
    return its.son_candidates(rows, s, chunks).select("items", F.size("items").cast("int").alias("size")).distinct()


def brand_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per reviewer, the distinct usable brands of all product rows whose
    asin the reviewer reviewed."""
    brands = products.select("asin", "brand").where(usable_brand(F.col("brand")))
    pairs = reviews.select("reviewer_id", "asin").distinct().join(brands, "asin")
    return pairs.select(F.col("reviewer_id").alias("basket_id"), F.col("brand").alias("item")).distinct()


def frequent_brand_sets(
    spark: SparkSession, data_dir: str, support: int | None = None, method: str = "fpgrowth"
) -> DataFrame:
    """Brand sets that at least ``support`` reviewers have all reviewed."""
    rows = brand_rows(load_table(spark, data_dir, "reviews"), load_table(spark, data_dir, "products"))
    return its.frequent_itemsets(rows, _support(rows, support), method)
