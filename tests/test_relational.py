"""Rating and review reports against SQL and small worked examples."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from affinity.operators import relational as rel
from affinity.plans import ratings, reviews
from tests.helpers import assert_matches_sql

PLANS = {
    "item_rating_averages": reviews.item_rating_averages,
    "brand_rating_averages": reviews.brand_rating_averages,
    "item_rating_histogram": reviews.item_rating_histogram,
    "products_with_brand": reviews.products_with_brand,
    "reviews_with_brand": reviews.reviews_with_brand,
    "rating_matrix": ratings.rating_matrix,
    "binary_interaction_matrix": ratings.binary_interaction_matrix,
    "dense_index": ratings.dense_index,
    "matrix_shape": ratings.matrix_shape,
    "training_ratings": ratings.training_ratings,
    "holdout_targets": ratings.holdout_targets,
    "rating_means": ratings.rating_means,
    "leave_one_out_means": ratings.leave_one_out_means,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql(spark, sf001, name):
    assert_matches_sql(PLANS[name](spark, sf001), name, sf001)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql_on_odd_rows(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(PLANS[name](spark, odd), name, odd)


def test_brand_average_worked_example(spark):
    reviews_df = spark.createDataFrame(
        [
            Row(reviewer_id="r1", asin="A1", overall=5.0),
            Row(reviewer_id="r2", asin="A1", overall=4.0),
            Row(reviewer_id="r3", asin="A2", overall=3.0),
            Row(reviewer_id="r4", asin="A3", overall=1.0),
            Row(reviewer_id="r5", asin="A4", overall=2.0),
            Row(reviewer_id="r6", asin="A5", overall=5.0),
            Row(reviewer_id="r7", asin="A6", overall=2.0),
            Row(reviewer_id="r8", asin="A7", overall=1.0),
        ]
    )
    products_df = spark.createDataFrame(
        [("A1", "Acme"), ("A2", "Acme"), ("A3", ""), ("A4", " "), ("A5", None), ("A6", "  ")],
        "asin string, brand string",
    )
    by_brand = {r.brand: r.rating_avg for r in rel.avg_rating_by_brand(reviews_df, products_df).collect()}
    assert by_brand == {"Acme": 4.0, "  ": 2.0}
    by_item = {r.asin: r.rating_avg for r in rel.avg_rating_by_item(reviews_df).collect()}
    assert by_item["A1"] == 4.5


def test_rating_merge_is_order_independent_and_idempotent(spark):
    cols = "user_id long, item_id long, rating double, ts long"
    a = spark.createDataFrame([(1, 10, 3.0, 5), (1, 11, 4.0, 1)], cols)
    b = spark.createDataFrame([(1, 10, 2.0, 5), (1, 10, 5.0, 4), (2, 10, 1.0, 9)], cols)
    one = rel.current_ratings(a.unionByName(b))
    ab = rel.merge_rating_batch(rel.current_ratings(a), b)
    ba = rel.merge_rating_batch(rel.current_ratings(b), a)
    twice = rel.merge_rating_batch(ab, b)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(one) == rows(ab) == rows(ba) == rows(twice)
    assert (1, 10, 3.0, 5) in rows(one)


def test_dense_index_is_gapless(spark):
    df = spark.createDataFrame([(x,) for x in [5, 2**62 + 3, 7, 5, -1]], "user_id long")
    got = sorted((r.id, r.idx) for r in rel.dense_index(df, "user_id").collect())
    assert got == [(-1, 0), (5, 1), (7, 2), (2**62 + 3, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_rated_by_category_matches_sql(spark, folder):
    from affinity.plans import reviews

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(reviews.category_best_rated(spark, folder), "category_best_rated", folder)
