"""Post-stream and ID-feed analyses over the stored tables.

These are the batch forms of the streaming jobs in ``affinity.streaming``:
they give the final result the jobs reach once every row has arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from affinity.sources.tables import load_table
from affinity.streaming import transforms as tf

# Keywords of the trend-tracking filter when none are given; mixed case on
# purpose, since matching ignores case.
DEFAULT_KEYWORDS = ("Rento", "zozoen")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "posts")


def sliding_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean post length per 120 s window sliding by 2 s."""
    return tf.sliding_text_length(posts(spark, data_dir))


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post once, as first delivered."""
    return tf.first_deliveries(posts(spark, data_dir))


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence."""
    return tf.extract_hashtags(posts(spark, data_dir))


def sliding_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per tag per sliding window."""
    return tf.sliding_hashtag_counts(posts(spark, data_dir))


def sliding_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five tags per sliding window."""
    return tf.top_hashtags(tf.sliding_hashtag_counts(posts(spark, data_dir)))


def keyword_post_filter(spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts that mention a keyword."""
    return tf.keyword_filter(posts(spark, data_dir), keywords).select("post_id", "created_at", "text")


def keyword_top_hashtags(spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Top five tags per sliding window among posts that mention a keyword."""
    kept = tf.keyword_filter(posts(spark, data_dir), keywords)
    return tf.top_hashtags(tf.sliding_hashtag_counts(kept))


def ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.parse_ids(load_table(spark, data_dir, "id_feed"))


def id_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user numbers of the raw feed."""
    return ids(spark, data_dir)


def distinct_ids_fm_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2 s window, 2 to the most trailing zero bits of any raw ID."""
    return tf.distinct_estimate_raw(ids(spark, data_dir))


def distinct_ids_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2 s window, Flajolet-Martin over hashed IDs."""
    return tf.distinct_estimate_fm(ids(spark, data_dir))


def distinct_ids_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2 s window, a HyperLogLog++ distinct count."""
    return tf.distinct_estimate(ids(spark, data_dir))


def distinct_ids_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per minute, ten minutes and hour, from two-second summaries."""
    return tf.distinct_by_period(tf.id_summaries(ids(spark, data_dir)))


def live_trending_hashtags(spark: SparkSession, data_dir: str, keywords: Sequence[str] = ()) -> DataFrame:
    """Top five tags of the last two minutes, every two seconds, by arrival time."""
    return tf.live_top_hashtags(tf.keyword_filter(posts(spark, data_dir), keywords))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tags of each day whose use rose most above their usual level."""
    return tf.rising_hashtags(posts(spark, data_dir))
