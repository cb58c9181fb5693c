"""Rating-matrix preparation: the cleaned current ratings, the train/test
split, per-user and per-item baselines and index tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import relational as rel
from affinity.sources.tables import load_table


def load_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training ratings, distinct targets with their held-out rating)."""
    ratings = load_table(spark, data_dir, "ratings")
    holdout = load_table(spark, data_dir, "holdout")
    return rel.training_split(ratings, holdout), rel.holdout_targets(holdout)


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per user-item pair (latest ts, then highest rating)."""
    return rel.current_ratings(load_table(spark, data_dir, "ratings"))


def binary_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which user has rated which item."""
    return rel.interaction_pairs(load_table(spark, data_dir, "ratings"))


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0..n-1 numbering of users and of items, in ascending ID order."""
    return rel.dense_index_both(load_table(spark, data_dir, "ratings"))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, items and rated pairs."""
    return rel.matrix_shape(load_table(spark, data_dir, "ratings"))


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings of every pair that is not held out."""
    train, _ = load_split(spark, data_dir)
    return train


def holdout_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test targets, their rating, and whether user and item are
    known to training."""
    train, targets = load_split(spark, data_dir)
    return rel.known_flags(targets, train)


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and count per user and per item."""
    train, _ = load_split(spark, data_dir)
    return rel.rating_means(train)


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training rating with the user's mean over their other items."""
    train, _ = load_split(spark, data_dir)
    return rel.leave_one_out_means(train)
