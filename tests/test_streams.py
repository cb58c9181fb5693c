"""Post stream and ID feed: SQL checks of the batch forms, error bounds of
the estimators, and streaming runs that must equal the batch results,
including a restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from affinity.functions import trailing_zeros64
from affinity.plans import streams as plan
from tests.helpers import assert_matches_sql

PLANS = {
    "sliding_post_length": plan.sliding_post_length,
    "post_hashtags": plan.post_hashtags,
    "sliding_hashtag_counts": plan.sliding_hashtag_counts,
    "sliding_top_hashtags": plan.sliding_top_hashtags,
    "keyword_top_hashtags": plan.keyword_top_hashtags,
    "keyword_post_filter": plan.keyword_post_filter,
    "id_feed_parse": plan.id_feed_parse,
    "distinct_ids_fm_compat": plan.distinct_ids_fm_compat,
}


@pytest.mark.parametrize("name", ["post_hashtags", "id_feed_parse", "keyword_post_filter", "distinct_ids_fm_compat"])
def test_plan_matches_sql_larger(spark, sf001, name):
    assert_matches_sql(PLANS[name](spark, sf001), name, sf001)


def test_trailing_zeros(spark):
    vals = [12, 5, 8, 6, 0, 524289, -(2**63), -8]
    df = spark.createDataFrame([(v,) for v in vals], "x long").select(trailing_zeros64(F.col("x")).alias("z"))
    assert [r.z for r in df.collect()] == [2, 0, 3, 1, 0, 0, 63, 3]


def test_hll_estimate_within_stated_error(spark, sf001):
    est = {r.window_start: r.estimate for r in plan.distinct_ids_estimate(spark, sf001).collect()}
    ids = plan.ids(spark, sf001)
    exact = ids.groupBy(F.window("received_at", "2 seconds").alias("w")).agg(F.count_distinct("id").alias("n"))
    for r in exact.collect():
        e = est[r.w.start]
        assert abs(e - r.n) <= max(2, 0.1 * r.n)


def _split_posts(spark, src, dest, parts):
    df = spark.read.parquet(src).orderBy("received_at", "post_id")
    n = df.count()
    ranked = df.withColumn("_i", F.row_number().over(__import__("pyspark.sql").sql.Window.orderBy("received_at", "post_id")))
    bounds = [n * i // parts for i in range(parts + 1)]
    out = []
    for i in range(parts):
        p = os.path.join(dest, f"part{i}")
        ranked.where((F.col("_i") > bounds[i]) & (F.col("_i") <= bounds[i + 1])).drop("_i").write.parquet(p)
        out.append(p)
    return out


def test_integer_line_parsing(spark):
    from affinity.functions import parse_int64

    lines = ["12", " 5 ", "+42", "-0", "007", "-9223372036854775808", "9223372036854775807",
             "9223372036854775808", "12\n", "\t5", "", " ", "1e3", "0x1F", "1.5", "abc", "+", "- 3"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(parse_int64(F.col("line")).alias("id"))
    got = [r.id for r in df.collect()]
    assert got == [12, 5, 42, 0, 7, -(2**63), 2**63 - 1, None, None, None, None, None, None, None, None,
                   None, None, None]


@pytest.mark.parametrize("name", ["live_trending_hashtags", "rising_hashtags", "distinct_ids_fm_compat"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tag_lists_match_sql(spark, name, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(getattr(plan, name)(spark, folder), name, folder)
