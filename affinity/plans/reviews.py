"""Review and product reports: product scores, brand scores and the joins
they start from. Each function reads a table folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import relational as rel
from affinity.sources.tables import load_table


def item_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating of every reviewed product (the product score file)."""
    return rel.avg_rating_by_item(load_table(spark, data_dir, "reviews"))


def item_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star distribution of every reviewed product, shown beside its mean."""
    return rel.rating_histogram_by_item(load_table(spark, data_dir, "reviews"))


def brand_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating per brand over all reviews of the brand's products."""
    return rel.avg_rating_by_brand(
        load_table(spark, data_dir, "reviews"), load_table(spark, data_dir, "products")
    )


def products_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows that carry a usable brand."""
    return rel.products_with_brand(load_table(spark, data_dir, "products"))


def reviews_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review paired with every metadata row of its product."""
    return rel.join_metadata(
        load_table(spark, data_dir, "reviews"), load_table(spark, data_dir, "products")
    )


def category_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated products of every category."""
    return rel.best_rated_by_category(load_table(spark, data_dir, "reviews"), load_table(spark, data_dir, "products"))
