"""Rating prediction on held-out pairs and its evaluation.

Training is the current rating of every pair not held out; targets are the
distinct held-out pairs with their greatest held-out rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import cf, metrics
from affinity.operators import similarity as sim
from affinity.operators.relational import current_ratings
from affinity.plans.ratings import load_split
from affinity.sources.tables import load_table


def pearson_user_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weight of every two users who co-rated an item in training."""
    train, _ = load_split(spark, data_dir)
    return cf.pearson_all_pairs(train, "user").select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"), "n_common", "weight"
    )


def pearson_item_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weight of every two items co-rated by a user in training."""
    train, _ = load_split(spark, data_dir)
    return cf.pearson_all_pairs(train, "item").select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), "n_common", "weight"
    )


def top_user_neighbours(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Each target's k most correlated users who rated the item."""
    train, targets = load_split(spark, data_dir)
    return cf.top_user_neighbours(train, targets, k).drop("loo_mean")


def user_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions from the seven most correlated users who rated the item."""
    train, targets = load_split(spark, data_dir)
    return cf.predict_user_based(train, targets)


def user_based_predictions_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based predictions under the compatibility rule set."""
    train, targets = load_split(spark, data_dir)
    return cf.predict_user_based_compat(train, targets)


def lsh_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Min-hash similar item pairs over all ratings, as ``a, b``."""
    mem = sim.memberships(load_table(spark, data_dir, "ratings"), "item_id", "user_id")
    cands = sim.band_candidates(sim.minhash_signatures(mem), bands=2, rows=1)
    return sim.verify_jaccard(mem, cands, threshold).select("a", "b")


def exact_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Exact Jaccard similar item pairs over all ratings, as ``a, b``."""
    mem = sim.memberships(load_table(spark, data_dir, "ratings"), "item_id", "user_id")
    return sim.jaccard_pairs(mem, threshold).select("a", "b")


def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions from the user's ratings of min-hash partner items."""
    train, targets = load_split(spark, data_dir)
    return cf.predict_item_based(train, targets, lsh_pairs(spark, data_dir))


def item_based_predictions_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based predictions with the discard-and-fallback bounding."""
    train, targets = load_split(spark, data_dir)
    return cf.predict_item_based_compat(train, targets, lsh_pairs(spark, data_dir))


def item_based_predictions_exact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based predictions with exact Jaccard partners."""
    train, targets = load_split(spark, data_dir)
    return cf.predict_item_based(train, targets, exact_pairs(spark, data_dir))


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-3 ALS predictions rescaled to 0..5."""
    train, targets = load_split(spark, data_dir)
    return cf.rescale(cf.predict_als(train, targets))


def user_based_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_histogram(user_based_predictions(spark, data_dir))


def item_based_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_histogram(item_based_predictions(spark, data_dir))


def als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_histogram(als_predictions(spark, data_dir))


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE and coverage of the three predictors side by side."""
    _, targets = load_split(spark, data_dir)
    n = targets.count()
    rows = [
        metrics.coverage("user_based", user_based_predictions(spark, data_dir), n),
        metrics.coverage("item_based", item_based_predictions(spark, data_dir), n),
        metrics.coverage("als", als_predictions(spark, data_dir), n),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def user_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten unrated items with the highest predicted rating for every user."""
    return cf.recommend_items(current_ratings(load_table(spark, data_dir, "ratings")), k)


def recommendation_hit_rates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How often the ``k`` items recommended to a user hold the one they rated next, for the
    factorisation and for the most popular items."""
    rest, last = metrics.keep_last_aside(current_ratings(load_table(spark, data_dir, "ratings")))
    hits = metrics.popular_hits(rest, last, k).unionByName(
        metrics.listed_hits("factorisation", cf.recommend_items(rest.select("user_id", "item_id", "rating"), k), last)
    )
    return hits.select("method", "n_users", "n_hits", F.try_divide("n_hits", "n_users").alias("hit_rate"))
