"""Basket mining: SQL checks, the two miners against each other, the report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from affinity.operators import itemsets as its
from affinity.plans import itemsets as plan
from affinity.sources.reports import read_report, write_itemset_report
from tests.helpers import spark_rows

PLANS = {
    "user_baskets": plan.user_baskets,
    "item_baskets": plan.item_baskets,
    "frequent_single_items": plan.frequent_single_items,
    "candidate_pair_support": plan.candidate_pair_support,
    "apriori_candidates": plan.apriori_candidates,
    "frequent_itemsets_by_user": plan.frequent_itemsets_by_user,
    "frequent_itemsets_by_item": plan.frequent_itemsets_by_item,
    "frequent_brand_sets": plan.frequent_brand_sets,
}


def _fixture_baskets(spark):
    rows = [("u1", "a"), ("u1", "b"), ("u1", "c"), ("u2", "a"), ("u2", "b"),
            ("u3", "a"), ("u3", "c"), ("u4", "b"), ("u4", "c"), ("u4", "b")]
    return its.basket_rows(spark.createDataFrame(rows, "user_id string, item_id string"), "user")


@pytest.mark.parametrize("method", ["fpgrowth", "son"])
def test_worked_example(spark, method):
    got = spark_rows(its.frequent_itemsets(_fixture_baskets(spark), 2, method))
    assert sorted(got) == [(("a",), 1, 3), (("a", "b"), 2, 2), (("a", "c"), 2, 2), (("b",), 1, 3),
                           (("b", "c"), 2, 2), (("c",), 1, 3)]


@pytest.mark.parametrize("chunks", [1, 2, 3])
def test_son_equals_fpgrowth_for_any_chunking(spark, sf001, chunks):
    bsk = plan.visit_rows(spark, sf001, "user")
    fp = spark_rows(its.frequent_itemsets(bsk, 12, "fpgrowth"))
    son = spark_rows(its.frequent_itemsets(bsk, 12, "son", chunks=chunks))
    assert fp == son and len(fp) > 0


def test_son_local_candidates_cover_frequent_sets(spark, sf001):
    local = {r.items.__repr__() for r in plan.son_local_candidates(spark, sf001, 12).collect()}
    freq = {r.items.__repr__() for r in plan.frequent_itemsets_by_user(spark, sf001, 12).collect()}
    assert freq <= local


def test_pairs_of_a_split_basket_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(its, "hot_keys", lambda rows, key, real=its.hot_keys: real(rows, key, block=50))
    rows = spark.range(300).select(F.lit("big").alias("basket_id"), F.format_string("i%03d", "id").alias("item"))
    rows = rows.union(spark.createDataFrame([("small", "i001"), ("small", "i002")], rows.schema))
    counts = {(r.item_a, r.item_b): r.support for r in its.all_pairs_of_frequent_items(rows, 1).collect()}
    assert len(counts) == 300 * 299 // 2 and counts.pop(("i001", "i002")) == 2 and set(counts.values()) == {1}


@pytest.mark.parametrize("chunks", [2, 4])
def test_son_uses_the_chunks_it_is_given(spark, sf001, monkeypatch, chunks):
    seen = []
    monkeypatch.setattr(its, "chunked", lambda bsk, n, real=its.chunked: seen.append(n) or real(bsk, n))
    plan.son_local_candidates(spark, sf001, chunks=chunks).collect()
    assert seen == [chunks]


def test_association_rules_equal_counting(spark, sf001):
    baskets = [set(r["items"]) for r in plan.user_baskets(spark, sf001).collect()]
    rules = plan.visit_association_rules(spark, sf001, support=8, confidence=0.4).collect()
    assert rules and len({(tuple(r.antecedent), r.consequent) for r in rules}) == len(rules)
    count = lambda items: sum(items <= b for b in baskets)
    for r in rules:
        before, both = count(set(r.antecedent)), count({*r.antecedent, r.consequent})
        share = count({r.consequent}) / len(baskets)
        assert r.antecedent == sorted(r.antecedent) and r.support == both >= 8
        assert abs(r.confidence - both / before) < 1e-12 and abs(r.lift - both / before / share) < 1e-9
    pairs = {(a, b) for basket in baskets for a in basket for b in basket if a != b}
    items = {a: count({a}) for a, _ in pairs}
    want = {(a, b) for a, b in pairs if items[a] >= 8 and items[b] >= 8 and (n := count({a, b})) >= 8 and n / items[a] >= 0.4}
    assert want == {(r.antecedent[0], r.consequent) for r in rules if len(r.antecedent) == 1}


def test_report_format(spark, scratch):
    found = its.frequent_itemsets(_fixture_baskets(spark), 2)
    out = os.path.join(scratch, "report")
    write_itemset_report(found, out)
    assert read_report(spark, out) == "('a'),('b'),('c')\n\n('a','b'),('a','c'),('b','c')\n"


def test_unknown_case_is_an_error(spark):
    with pytest.raises(ValueError):
        its.basket_rows(spark.createDataFrame([("u", "i")], "user_id string, item_id string"), "basket")


def test_visit_rules_round_their_default_support_down(spark, monkeypatch):
    """149 made-up baskets: a pair that two of them hold is a rule."""
    rows = spark.range(149).select(F.format_string("u%d", "id").alias("basket_id"), F.explode(F.when(F.col("id") < 2, F.array(F.lit("a"), F.lit("b"))).otherwise(F.array(F.format_string("i%d", "id")))).alias("item"))
    monkeypatch.setattr(plan, "visit_rows", lambda *a: rows)
    assert sorted((r.antecedent, r.consequent, r.support) for r in plan.visit_association_rules(spark, "").collect()) == [(["a"], "b", 2), (["b"], "a", 2)]


def test_visit_recommendations_equal_trying_every_rule(spark, sf001):
    baskets = {r.user_id: set(r["items"]) for r in plan.user_baskets(spark, sf001).collect()}
    rules = [(set(r.antecedent), r.consequent, r.confidence) for r in plan.visit_association_rules(spark, sf001).collect()]
    want = []
    for user, items in baskets.items():
        offers = {}
        for before, then, confidence in rules:
            if before <= items and then not in items:
                offers[then] = max(confidence, offers.get(then, 0))
        best = sorted(offers.items(), key=lambda x: (-x[1], x[0]))[:10]
        want += [(user, rank, item, confidence) for rank, (item, confidence) in enumerate(best, 1)]
    assert rules and sorted(tuple(r) for r in plan.visit_recommendations(spark, sf001).collect()) == sorted(want)


def test_local_candidates_of_stated_chunks(spark, sf001):
    """Single items and pairs, counted chunk by chunk."""
    from collections import Counter
    from itertools import combinations

    chunk = {r.user_id: r.c for r in plan.user_baskets(spark, sf001).select("user_id", F.pmod(F.xxhash64("user_id"), F.lit(2)).alias("c")).collect()}
    baskets = {r.user_id: r["items"] for r in plan.user_baskets(spark, sf001).collect()}
    support, counts, sizes = max(6, len(baskets) // 50), Counter(), Counter(chunk.values())
    for user, items in baskets.items():
        counts.update((chunk[user], s) for k in (1, 2) for s in combinations(items, k))
    want = {s for (c, s), n in counts.items() if n * len(baskets) >= support * sizes[c]}
    got = plan.son_local_candidates(spark, sf001).collect()
    assert got and {tuple(r["items"]) for r in got if r.size < 3} == want and len(got) == len({tuple(r["items"]) for r in got})
