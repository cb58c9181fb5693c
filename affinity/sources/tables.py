"""Declared schemas of the site's tables and a loader for a table folder.

A table folder holds one Parquet data set per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("review_text", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unix_review_time", T.LongType()),
        T.StructField("review_time", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField(
            "sales_rank",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("rank", T.LongType()),
                ]
            ),
        ),
        T.StructField("also_bought", T.ArrayType(T.StringType())),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

HOLDOUT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

INTERACTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("visited_on", T.StringType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

ID_FEED = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "ratings": RATINGS,
    "holdout": HOLDOUT,
    "interactions": INTERACTIONS,
    "posts": POSTS,
    "id_feed": ID_FEED,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a folder. Column pruning and filters applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))
