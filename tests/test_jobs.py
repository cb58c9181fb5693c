"""File-based jobs: inputs written from the tables in the site's formats,
read back through the jobs, compared with the table-based analyses."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from affinity import jobs
from affinity.plans import itemsets as itemset_plan
from affinity.plans import reviews as review_plan
from affinity.sources import files
from tests.helpers import spark_rows


def _csv(df, path):
    df.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    return path


def test_review_jobs_round_trip(spark, sf001, scratch):
    rv = os.path.join(scratch, "reviews")
    pr = os.path.join(scratch, "products")
    spark.read.parquet(os.path.join(sf001, "reviews.parquet")).write.json(rv)
    spark.read.parquet(os.path.join(sf001, "products.parquet")).write.json(pr)
    out = os.path.join(scratch, "items")
    jobs.item_averages(spark, rv, out)
    with pytest.raises(Exception):
        jobs.item_averages(spark, rv, out)
    got = spark.read.option("header", True).schema("asin string, rating_avg double").csv(out)
    assert spark_rows(got) == spark_rows(review_plan.item_rating_averages(spark, sf001))
    bout = os.path.join(scratch, "brands")
    jobs.brand_averages(spark, rv, pr, bout)
    got = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("brand string, rating_avg double")
        .csv(bout)
    )
    assert spark_rows(got) == spark_rows(review_plan.brand_rating_averages(spark, sf001))


def test_itemset_job_reads_visit_csv(spark, sf001, scratch):
    visits = _csv(spark.read.parquet(os.path.join(sf001, "interactions.parquet")), os.path.join(scratch, "visits"))
    found = jobs.frequent_itemsets(spark, "1", visits, 12, os.path.join(scratch, "report"))
    assert spark_rows(found) == spark_rows(itemset_plan.frequent_itemsets_by_user(spark, sf001, 12))
    with pytest.raises(ValueError):
        jobs.frequent_itemsets(spark, "3", visits, 12, os.path.join(scratch, "r3"))


def test_rating_table_upsert_is_idempotent(spark, sf001, scratch):
    ratings = spark.read.parquet(os.path.join(sf001, "ratings.parquet"))
    first, second = ratings.randomSplit([0.5, 0.5], seed=3)
    p1 = _csv(first, os.path.join(scratch, "r1"))
    p2 = _csv(second, os.path.join(scratch, "r2"))
    tables = [f"file://{scratch}/table{i}" for i in range(3)]
    jobs.rating_table(spark, p1, tables[0])
    jobs.rating_table(spark, p2, tables[1], tables[0])
    again = jobs.rating_table(spark, p2, tables[2], tables[1])
    from affinity.operators.relational import current_ratings

    assert spark_rows(again.select("user_id", "item_id", "rating", "ts")) == spark_rows(current_ratings(ratings))


def test_malformed_rating_line_fails(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("user_id,item_id,rating,ts\n1,2,3.0,4\n1,2,oops\n")
    with pytest.raises(Exception):
        files.read_ratings(spark, path).collect()
    with pytest.raises(Exception):
        files.read_ratings(spark, path).select("user_id", "item_id").collect()


def test_rating_files_with_any_header(spark, scratch):
    for name, header in (("a.csv", "user_id,item_id,rating,ts"), ("b.csv", "userId,movieId,rating,timestamp")):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(f"{header}\n1,9223372036854775807,3.5,4\n")
    got = files.read_ratings(spark, os.path.join(scratch, "*.csv"))
    assert spark_rows(got) == [(1, 2**63 - 1, 3.5, 4)] * 2


def test_prediction_job_writes_lines(spark, sf001, scratch):
    ratings = _csv(spark.read.parquet(os.path.join(sf001, "ratings.parquet")), os.path.join(scratch, "ratings"))
    holdout = _csv(spark.read.parquet(os.path.join(sf001, "holdout.parquet")), os.path.join(scratch, "holdout"))
    pairs_out = os.path.join(scratch, "pairs")
    jobs.similar_items(spark, ratings, pairs_out, threshold=0.2)
    out = os.path.join(scratch, "pred")
    preds = jobs.item_based(spark, ratings, holdout, pairs_out, out)
    lines = spark.read.schema("user_id long, item_id long, prediction double").csv(out)
    assert lines.count() == preds.count() > 0
    assert lines.where(F.col("prediction").isNull()).count() == 0


def test_unknown_job_prints_usage():
    with pytest.raises(SystemExit) as stop:
        jobs.main(["no-such-job"])
    assert stop.value.code == 2


@pytest.mark.parametrize("line", ["1,2,x,4", "1,2.5,3,4", "1,,3,4", " 1,2,3,4", "1,2,3", "1,2,3,4,5", "1,99999999999999999999,3,4", "1,2,3d,4"])
def test_a_malformed_field_fails_whatever_is_selected(spark, scratch, line):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write(f"user_id,item_id,rating,ts\n1,2,3.0,4\n{line}\n")
    for columns in (["user_id"], ["ts"], ["user_id", "item_id", "rating", "ts"]):
        with pytest.raises(Exception):
            files.read_ratings(spark, path).select(*columns).collect()
    with pytest.raises(Exception):
        files.read_ratings(spark, path).count()


def test_recommendation_job_writes_lines(spark, sf0001, scratch):
    ratings = _csv(spark.read.parquet(os.path.join(sf0001, "ratings.parquet")), os.path.join(scratch, "ratings"))
    found = jobs.recommend(spark, ratings, os.path.join(scratch, "out"))
    lines = spark.read.schema("user_id long, rank int, item_id long, score double").csv(os.path.join(scratch, "out"))
    assert spark_rows(lines) == spark_rows(found) and found.count() > 0
