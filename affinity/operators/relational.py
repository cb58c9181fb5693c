"""Rating tables: cleaning, splitting and summary statistics.

All operators are declarative DataFrame plans; aggregations run partial
(map-side) first, so a hot product or user costs one partial row per task,
not a shuffle of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions import usable_brand
from affinity.operators.scale import global_rank, stored

# ---------------------------------------------------------------- reviews


def project_ratings(reviews: DataFrame, item: str = "asin", rating: str = "overall") -> DataFrame:
    """Keep only the item key and the rating; later scans read two columns."""
    return reviews.select(item, rating)


def order_results(df: DataFrame, keys: list[str], limit: int | None = None) -> DataFrame:
    """Ascending order by the keys, optionally only the first ``limit`` rows
    (a top-n that the optimizer runs as a partial sort per task)."""
    out = df.orderBy(*keys)
    return out.limit(limit) if limit is not None else out


def drop_blank(df: DataFrame, col: str = "brand") -> DataFrame:
    """Keep rows whose column is a usable value: not NULL, not "" and not
    exactly one space. Two spaces and padded values are kept unchanged."""
    return df.where(usable_brand(F.col(col)))


def products_with_brand(products: DataFrame) -> DataFrame:
    """Product rows with a usable brand, as a bag of (asin, brand)."""
    return drop_blank(products.select("asin", "brand"), "brand")


def join_metadata(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each review row paired with every product row of the same asin; both
    sides keep their repeats, so duplicates multiply."""
    return reviews.select("reviewer_id", "asin", "overall").join(
        products.select("asin", "brand"), "asin", "inner"
    ).select("reviewer_id", "asin", "overall", "brand")


def avg_rating_by_item(reviews: DataFrame) -> DataFrame:
    """Mean ``overall`` per asin over all review rows (NULLs ignored)."""
    return reviews.groupBy("asin").agg(F.avg("overall").alias("rating_avg"))


def rating_histogram_by_item(reviews: DataFrame) -> DataFrame:
    """Per asin, the number of review rows at each whole star 1..5, rows
    without a rating, and the total; one pass of partial aggregation."""
    stars = [F.count_if(F.col("overall") == float(k)).alias(f"n_{k}") for k in range(1, 6)]
    return reviews.groupBy("asin").agg(
        *stars,
        F.count_if(F.col("overall").isNull()).alias("n_unrated"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def avg_rating_by_brand(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Mean ``overall`` per brand over reviews joined to usable product rows;
    the mean is over reviews, not over product means."""
    joined = reviews.select("asin", "overall").join(products_with_brand(products), "asin")
    return joined.groupBy("brand").agg(F.avg("overall").alias("rating_avg"))


# ---------------------------------------------------------------- ratings


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Latest-wins rating per (user_id, item_id): greatest ts, then greatest
    rating. ``max`` of a (ts, rating) struct is associative, commutative and
    idempotent, so any split into batches merged in any order, or a batch
    merged twice, gives the same table."""
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(F.max(F.struct("ts", "rating")).alias("_latest"))
        .select("user_id", "item_id", "_latest.rating", "_latest.ts")
    )


def merge_rating_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw ratings into a current-rating table."""
    cols = ["user_id", "item_id", "rating", "ts"]
    return current_ratings(current.select(*cols).unionByName(batch.select(*cols)))


def interaction_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs, whatever the rating."""
    return ratings.select("user_id", "item_id").distinct()


def holdout_targets(holdout: DataFrame) -> DataFrame:
    """Distinct held-out pairs with their greatest held-out rating."""
    return holdout.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))


def training_split(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Current ratings of every pair that is not held out."""
    held = holdout.select("user_id", "item_id").distinct()
    return (
        current_ratings(ratings)
        .join(held, ["user_id", "item_id"], "left_anti")
        .select("user_id", "item_id", "rating")
    )


def known_flags(targets: DataFrame, train: DataFrame) -> DataFrame:
    """Add user_known / item_known: whether the target's user and item have
    training rows."""
    users = train.select("user_id").distinct().withColumn("user_known", F.lit(True))
    items = train.select("item_id").distinct().withColumn("item_known", F.lit(True))
    return (
        targets.join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .select(
            "user_id",
            "item_id",
            "rating",
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.coalesce("item_known", F.lit(False)).alias("item_known"),
        )
    )


def rating_means(train: DataFrame) -> DataFrame:
    """Training mean and count per user (kind 'user') and per item
    (kind 'item')."""
    users = train.groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")
    ).select(F.lit("user").alias("kind"), "id", "n", "mean")
    items = train.groupBy(F.col("item_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")
    ).select(F.lit("item").alias("kind"), "id", "n", "mean")
    return users.unionByName(items)


def user_stats(train: DataFrame) -> DataFrame:
    """Per user: n, sum and mean of training ratings."""
    return train.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_n"),
        F.sum("rating").alias("user_sum"),
        F.avg("rating").alias("user_mean"),
    )


def item_stats(train: DataFrame) -> DataFrame:
    """Per item: n and mean of training ratings."""
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("item_n"), F.avg("rating").alias("item_mean")
    )


def leave_one_out_means(train: DataFrame) -> DataFrame:
    """For each training rating, the user's mean over their other items;
    NULL when the user has no other item. Per-user sums are aggregated
    first, stored and joined back, so a hot user is never gathered into one
    window partition and Spark can split the user's rows in the join."""
    stats = stored(user_stats(train))
    return train.join(stats, "user_id").select(
        "user_id",
        "item_id",
        "rating",
        F.when(
            F.col("user_n") > 1,
            (F.col("user_sum") - F.col("rating")) / (F.col("user_n") - F.lit(1)),
        ).alias("loo_mean"),
    )


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Distinct users, items and (user, item) pairs, exactly."""
    pairs = interaction_pairs(ratings)
    # Counting over the distinct pairs reuses one shuffle for all three.
    return pairs.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def dense_index(ids: DataFrame, id_col: str, idx_col: str = "idx") -> DataFrame:
    """Number the distinct values of ``id_col`` 0..n-1 in ascending order,
    with no gaps, using a distributed global rank."""
    distinct = ids.select(F.col(id_col).alias("id")).distinct()
    return global_rank(distinct, [F.col("id")], rank_col=idx_col, start=0)


def decode_pairs(pairs: DataFrame, index: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map both ends of index pairs back to original IDs through an
    ``id, idx`` table (two equi-joins)."""
    left = index.select(F.col("idx").alias(a), F.col("id").alias("_id_a"))
    right = index.select(F.col("idx").alias(b), F.col("id").alias("_id_b"))
    rest = [c for c in pairs.columns if c not in (a, b)]
    return (
        pairs.join(left, a)
        .join(right, b)
        .select(F.col("_id_a").alias(a), F.col("_id_b").alias(b), *rest)
    )


def dense_index_both(ratings: DataFrame) -> DataFrame:
    """Dense indices of users (kind 'user') and items (kind 'item')."""
    users = dense_index(ratings, "user_id").select(F.lit("user").alias("kind"), "id", "idx")
    items = dense_index(ratings, "item_id").select(F.lit("item").alias("kind"), "id", "idx")
    return users.unionByName(items)


def best_rated_by_category(reviews: DataFrame, products: DataFrame, min_ratings: int = 5, k: int = 10) -> DataFrame:
    """The k best-rated products of every category: category, rank, asin, rating_avg and
    n_ratings. Products with fewer than ``min_ratings`` ratings are left out; ties go to more
    ratings, then to the smaller asin. Each side has one row per product before they are
    joined, so repeated rows do not multiply."""
    rated = reviews.groupBy("asin").agg(F.avg("overall").alias("rating_avg"), F.count("overall").alias("n_ratings")).where(F.col("n_ratings") >= min_ratings)
    listed = products.select(F.explode("categories").alias("category"), "asin").where("category IS NOT NULL").distinct()
    order = Window.partitionBy("category").orderBy(F.desc("rating_avg"), F.desc("n_ratings"), "asin")
    ranked = listed.join(rated, "asin").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "asin", "rating_avg", "n_ratings")
