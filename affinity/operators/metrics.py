"""Hold-out evaluation of rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.scale import global_rank, stored

N_BUCKETS = 5


def align_predictions(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Actual rating beside the prediction for each scored (user, item);
    test pairs without a prediction drop out."""
    return test.select("user_id", "item_id", "rating").join(
        predictions.select("user_id", "item_id", "prediction"), ["user_id", "item_id"]
    )


def scored(predictions: DataFrame) -> DataFrame:
    """Rows with a prediction, with absolute error ``e``."""
    return predictions.where(F.col("prediction").isNotNull()).withColumn(
        "e", F.abs(F.col("prediction") - F.col("rating"))
    )


def rmse(predictions: DataFrame) -> DataFrame:
    """One row: root mean squared error over scored rows (NULL if none)."""
    return scored(predictions).agg(F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def error_histogram(predictions: DataFrame) -> DataFrame:
    """Counts of absolute error in [0,1), [1,2), [2,3), [3,4) and >= 4; all
    five buckets are always present, with the RMSE repeated on each row."""
    counts = scored(predictions).groupBy(
        F.least(F.floor("e"), F.lit(N_BUCKETS - 1)).cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("e") * F.col("e")).alias("squares"))
    buckets = predictions.sparkSession.range(N_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    # The counts hold at most five rows, so one window may span them all.
    everything = Window.partitionBy()
    return buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.sqrt(F.sum("squares").over(everything) / F.sum("n").over(everything)).alias("rmse"),
    )


def coverage(method: str, predictions: DataFrame, n_targets: int) -> DataFrame:
    """One row: method, number of targets, scored rows and RMSE."""
    s = scored(predictions)
    return s.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
    ).select(
        F.lit(method).alias("method"),
        F.lit(n_targets).cast("long").alias("n_targets"),
        F.col("n_scored").cast("long"),
        "rmse",
    )


def keep_last_aside(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current ratings: of each user with two items or more, the pair rated last
    (ties by greatest item_id) is kept aside. Returns all other rows, and the pairs."""
    last = current.groupBy("user_id").agg(F.max(F.struct("ts", "item_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    last = stored(last.where("n > 1").select("user_id", "last.item_id"))
    return current.join(last, ["user_id", "item_id"], "left_anti"), last


def _hits(method: str, last: DataFrame, hits: DataFrame) -> DataFrame:
    n = last.agg(F.count(F.lit(1)).alias("n_users"))
    return n.crossJoin(hits.agg(F.count(F.lit(1)).alias("n_hits"))).select(F.lit(method).alias("method"), "n_users", "n_hits")


def listed_hits(method: str, lists: DataFrame, last: DataFrame) -> DataFrame:
    """One row: method, n_users with a pair kept aside, and n_hits whose list holds it."""
    return _hits(method, last, last.join(lists, ["user_id", "item_id"], "left_semi"))


def popular_hits(train: DataFrame, last: DataFrame, k: int) -> DataFrame:
    """The same for lists of the ``k`` items with the most users that a user has not rated.

    No list is made: an item's place in a user's list is its place among all items less the
    number of better placed ones that the user has rated."""
    counts = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    places = stored(global_rank(counts, [F.desc("n"), F.col("item_id")], "place").select("item_id", "place"))
    wanted = stored(last.join(places, "item_id").select("user_id", F.col("place").alias("wanted")))
    better = train.select("user_id", "item_id").join(places, "item_id").join(wanted, "user_id").where("place < wanted")
    better = better.groupBy("user_id").agg(F.count(F.lit(1)).alias("better"))
    place = F.col("wanted") - F.coalesce("better", F.lit(0))
    return _hits("popular", last, wanted.join(better, "user_id", "left").where(place <= k))
