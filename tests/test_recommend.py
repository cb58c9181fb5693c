"""Rating prediction: SQL checks, worked examples in both rule sets, and
properties of the factorisation and the evaluation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.operators import cf, metrics, topk
from affinity.operators.relational import current_ratings
from affinity.plans import recommend as plan

PLANS = {
    "pearson_user_weights": plan.pearson_user_weights,
    "pearson_item_weights": plan.pearson_item_weights,
    "top_user_neighbours": plan.top_user_neighbours,
    "user_based_predictions": plan.user_based_predictions,
    "user_based_evaluation": plan.user_based_evaluation,
    "item_based_predictions": plan.item_based_predictions,
    "item_based_predictions_exact_pairs": plan.item_based_predictions_exact_pairs,
    "item_based_evaluation": plan.item_based_evaluation,
}


TRAIN = "user_id long, item_id long, rating double"


def _fixture4(spark):
    train = spark.createDataFrame(
        [(0, 0, 5.0), (0, 1, 3.0), (0, 2, 4.0), (1, 0, 3.0), (1, 1, 1.0), (1, 2, 2.0), (1, 3, 1.0),
         (2, 0, 1.0), (2, 1, 5.0), (2, 2, 3.0), (2, 3, 3.0)],
        TRAIN,
    )
    targets = spark.createDataFrame([(0, 3, 4.0)], TRAIN)
    return train, targets


def _one(df):
    return round(df.collect()[0]["prediction"], 6)


def test_user_based_worked_example(spark):
    train, targets = _fixture4(spark)
    assert _one(cf.predict_user_based(train, targets)) == 3.5
    assert _one(cf.predict_user_based_compat(train, targets)) == 3.2


def test_item_based_worked_example(spark):
    train, targets = _fixture4(spark)
    pairs = spark.createDataFrame([(0, 3), (1, 3), (2, 3)], "a long, b long")
    assert _one(cf.predict_item_based(train, targets, pairs)) == 1.0
    assert _one(cf.predict_item_based_compat(train, targets, pairs)) == 2.0


def test_top_k_cut_and_compat_rules(spark):
    grid = {0: [4, 5, 5, 3, 4, 1, 2, 3, 1], 1: [2, 1, 3, 1, 2, 3, 4, 5, 2], 2: [None, 2, 5, 4, 5, 1, 3, 2, 1]}
    rows = [(u, i, float(v[u])) for i, v in grid.items() for u in range(9) if v[u] is not None]
    train = spark.createDataFrame(rows, TRAIN)
    targets = spark.createDataFrame([(0, 2, 4.0)], TRAIN)
    top = cf.top_user_neighbours(train, targets)
    assert sorted(r.neighbour_id for r in top.collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert _one(cf.predict_user_based(train, targets)) == 4.214286
    assert _one(cf.predict_user_based_compat(train, targets)) == 2.95


@pytest.mark.parametrize("held", [1, 50, 1_000_000])
def test_weights_are_summed_without_joining_ratings(spark, monkeypatch, capsys, held):
    """Made-up ratings: 30 users, one without any rating, and 12 items."""
    monkeypatch.setattr(cf, "HELD", held)
    monkeypatch.setattr(cf, "PART", 80)
    monkeypatch.setattr(cf, "LEAST_PARTS", 1)
    r = np.random.default_rng(5)
    rated = {(int(u), int(i)): float(r.integers(2, 11)) / 2 for u, i in zip(r.integers(0, 29, 220), r.integers(0, 12, 220))}
    train = spark.createDataFrame([(*k, v) for k, v in rated.items()], TRAIN)

    def weight(a, b):
        both = [(rated[a, i], rated[b, i]) for i in range(12) if (a, i) in rated and (b, i) in rated]
        x, y = np.array(both).T if both else (np.zeros(1), np.zeros(1))
        return len(both), round(float(np.corrcoef(x, y)[0, 1]), 9) + 0.0 if x.std() and y.std() else 0.0

    pairs = cf.pearson_all_pairs(train)
    want = {(a, b): weight(a, b) for a in range(29) for b in range(a + 1, 29) if weight(a, b)[0]}
    assert {(p.a, p.b): (p.n_common, round(p.weight, 9) + 0.0) for p in pairs.collect()} == want
    asked = [(0, 3), (4, 3), (4, 5), (29, 3), (7, 99)]
    targets = spark.createDataFrame([(u, i, 4.0) for u, i in asked], TRAIN)
    for higher in (False, True):
        found = cf.user_candidates(train, targets, higher)
        want = sorted((u, i, v, rated[v, i], weight(u, v)[1]) for u, i in asked for v in range(29) if (v, i) in rated and (v > u if higher else v != u))
        assert sorted((*c[:4], round(c.weight, 9) + 0.0) for c in found.collect()) == want
        pairs.explain()
        found.explain()
    assert "Join" not in capsys.readouterr().out


def test_rescale_maps_extremes(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 2.0), (1, 2, 1.0, 3.0), (1, 3, 1.0, 4.0)], "user_id long, item_id long, rating double, raw double")
    got = sorted(r.prediction for r in cf.rescale(df).collect())
    assert got == [0.0, 2.5, 5.0]


def test_histogram_always_has_five_buckets(spark):
    df = spark.createDataFrame([(1, 1, 4.0, 4.5), (1, 2, 1.0, 5.0), (1, 3, 3.0, None)], "user_id long, item_id long, rating double, prediction double")
    rows = metrics.error_histogram(df).orderBy("bucket").collect()
    assert [(r.bucket, r.n) for r in rows] == [(0, 1), (1, 0), (2, 0), (3, 0), (4, 1)]
    assert round(rows[0].rmse, 6) == round(((0.25 + 16) / 2) ** 0.5, 6)


def test_als_predictions_are_rescaled_and_cover_known_targets(spark, sf001):
    from affinity.operators import relational as rel
    from affinity.plans.ratings import load_split

    preds = plan.als_predictions(spark, sf001)
    train, targets = load_split(spark, sf001)
    known = rel.known_flags(targets, train).where("user_known and item_known").count()
    rows = preds.collect()
    assert len(rows) == known
    vals = [r.prediction for r in rows]
    assert min(vals) == 0.0 and max(vals) == 5.0
    hist = plan.als_evaluation(spark, sf001).collect()
    assert sum(r.n for r in hist) == known


def test_als_recovers_a_planted_low_rank_matrix(spark):
    import random

    rng = random.Random(3)
    u = [[rng.uniform(0.5, 1.5) for _ in range(2)] for _ in range(60)]
    v = [[rng.uniform(0.5, 1.5) for _ in range(2)] for _ in range(40)]
    cells = [(a, b, sum(x * y for x, y in zip(u[a], v[b]))) for a in range(60) for b in range(40)]
    rng.shuffle(cells)
    test, train = cells[:200], cells[200:]
    tr = spark.createDataFrame(train, TRAIN)
    te = spark.createDataFrame(test, TRAIN)
    raw = cf.predict_als(tr, te, rank=2, iterations=15, reg=0.01)
    err = raw.select(F.sqrt(F.avg((F.col("raw") - F.col("rating")) ** 2)).alias("e")).collect()[0].e
    assert err < 0.05


def test_comparison_rows(spark, sf001):
    rows = {r.method: r for r in plan.recommender_comparison(spark, sf001).collect()}
    assert set(rows) == {"user_based", "item_based", "als"}
    ub = plan.user_based_evaluation(spark, sf001).collect()
    assert rows["user_based"].n_scored == sum(r.n for r in ub)
    assert round(rows["user_based"].rmse, 9) == round(ub[0].rmse, 9)


@pytest.mark.parametrize("slice_, block, k", [(1 << 20, 1024, 10), (64, 16, 3), (7, 4, 60)])
def test_top_products_equal_scoring_everything(spark, monkeypatch, slice_, block, k):
    """Made-up factors: long and short ones, zeros, equal items, users without any rating."""
    monkeypatch.setattr(topk, "SLICE", slice_)
    monkeypatch.setattr(topk, "BLOCK", block)
    r = np.random.default_rng(3)
    users, items = (r.normal(size=(n, 3)).astype(np.float32) * r.choice([0, 0.1, 1, 9], (n, 1)).astype(np.float32) for n in (90, 200))
    items[50:60] = items[10]
    rated = {(int(u), int(i)) for u, i in zip(r.integers(0, 80, 3000), r.integers(0, 200, 3000))} | {(5, i) for i in range(198)}
    frame = lambda f: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(f)], "id int, features array<float>").repartition(3)
    got = topk.top_products(frame(users), frame(items), spark.createDataFrame(sorted(rated), "user long, item long"), k).collect()
    want = []
    for u, own in enumerate(users):
        scores = np.zeros(len(items), np.float32)
        for a, b in zip(own, items.T):
            scores += a * b
        best = sorted((-float(s), i) for i, s in enumerate(scores) if (u, i) not in rated)[:k]
        want += [(u, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_recommendations_are_the_best_unrated_items(spark, sf0001):
    ratings = current_ratings(spark.read.parquet(f"{sf0001}/ratings.parquet"))
    rated = {(r.user_id, r.item_id) for r in ratings.collect()}
    model, users, items = cf.fit_factors(ratings)
    pairs = users.crossJoin(items).select("user_id", "item_id", F.col("uidx").cast("int"), F.col("iidx").cast("int"))
    scores = {}
    for r in model.transform(pairs).collect():
        if (r.user_id, r.item_id) not in rated:
            scores.setdefault(r.user_id, []).append((-r.prediction, r.item_id))
    want = sorted((u, rank, i, -s) for u, offers in scores.items() for rank, (s, i) in enumerate(sorted(offers)[:10], 1))
    got = sorted(map(tuple, plan.user_recommendations(spark, sf0001).collect()))
    assert [g[:2] for g in got] == [w[:2] for w in want] and np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-5)
    assert not {(g[0], g[2]) for g in got} & rated


def test_hit_rates_equal_making_every_list(spark, sf0001):
    ratings = current_ratings(spark.read.parquet(f"{sf0001}/ratings.parquet")).collect()
    own = {}
    for r in ratings:
        own.setdefault(r.user_id, []).append((r.ts, r.item_id))
    last = {u: max(pairs)[1] for u, pairs in own.items() if len(pairs) > 1}
    rest = [(u, i) for u, pairs in own.items() for _, i in pairs if last.get(u) != i]
    order = [i for i, _ in sorted(Counter(i for _, i in rest).items(), key=lambda x: (-x[1], x[0]))]
    seen = {}
    for u, i in rest:
        seen.setdefault(u, set()).add(i)
    hits = sum(i in [x for x in order if x not in seen[u]][:10] for u, i in last.items())
    got = {r.method: (r.n_users, r.n_hits, r.hit_rate) for r in plan.recommendation_hit_rates(spark, sf0001).collect()}
    assert got["popular"] == (len(last), hits, hits / len(last)) and got["factorisation"][0] == len(last)


def test_copies_grow_with_the_ratings():
    copied = [n * (cf.parts_for(n) + 1) for n in (4_000_000, 24_000_000)]
    assert copied[1] == 6 * copied[0]
