"""Distributed helpers: global rank, prefix sums and the hot-key split join
against plain single-partition computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from affinity.operators.scale import global_rank, hot_keys, prefix_sums, split_hot_join


def test_global_rank_is_total_and_gapless(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    got = sorted((r.k, r.rank) for r in global_rank(df, [F.col("k")], partitions=7).collect())
    assert got == [(k, k + 1) for k in range(1000)]


def test_prefix_sums_match_running_sums(spark):
    df = spark.range(0, 500).select(F.col("id").alias("c"), (F.col("id") % 3).alias("x"), F.lit(1).alias("y"))
    out = prefix_sums(df, "c", {"x": "sx", "y": "sy"}, partitions=5).orderBy("c").collect()
    running = 0
    for r in out:
        running += r.c % 3
        assert r.sx == running and r.sy == r.c + 1


def test_split_hot_join_equals_plain_join(spark):
    # A skewed key: one key holds half of all rows.
    rows = [(0, i) for i in range(300)] + [(k % 40 + 1, k) for k in range(300)]
    left = spark.createDataFrame(rows, "key long, a long")
    right = spark.createDataFrame(rows, "key long, b long")
    hot = hot_keys(left, "key", block=50)
    assert [tuple(r) for r in hot.collect()] == [(0, 6)]
    plain = sorted(tuple(r) for r in left.join(right, "key").collect())
    joined = split_hot_join(left, right, "key", "a", hot).select("key", "a", "b")
    assert sorted(tuple(r) for r in joined.collect()) == plain
    # The hot key's 90,000 pairs are made in several tasks.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = split_hot_join(left, right, "key", "a", hot).where("key = 0").groupBy(F.spark_partition_id()).count()
        assert tasks.count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_joins_to_totals_can_be_split(spark):
    """Both sides of the join come straight from a shuffle or a stored table, so
    Spark may split a partition that one user fills."""
    from affinity.operators.relational import leave_one_out_means

    rows = [(0 if i % 3 else i, i, float(i % 5)) for i in range(900)]
    means = leave_one_out_means(spark.createDataFrame(rows, "user_id long, item_id long, rating double"))
    assert "Aggregate" not in means._jdf.queryExecution().optimizedPlan().toString()
    assert means.count() == 900
