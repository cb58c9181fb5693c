"""Graph analytics: SQL checks, the seven-vertex worked example in both
modularity modes, and brute-force checks of paths and betweenness."""

from __future__ import annotations

import os
import random
from collections import deque

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from affinity.operators import graph as g
from affinity.sources.reports import read_report, write_community_report


FIXTURE = [(1, 2), (1, 3), (2, 3), (2, 4), (4, 5), (4, 6), (4, 7), (5, 6), (6, 7)]
SWEEP = [
    (1, 2, 4, 2, 0.364198, 0.293210),
    (2, 2, 3, 2, 0.364198, 0.314815),
    (3, 1, 2, 3, 0.216049, 0.216049),
    (4, 4, 7, 3, 0.216049, 0.259259),
    (5, 4, 5, 3, 0.216049, 0.293210),
    (6, 4, 6, 4, 0.055556, 0.148148),
    (7, 6, 7, 5, 0.006173, 0.104938),
    (8, 5, 6, 6, -0.067901, 0.052469),
    (9, 1, 3, 7, -0.154321, 0.0),
]


@pytest.fixture(scope="module")
def fixture_edges(spark):
    return spark.createDataFrame(FIXTURE, "src long, dst long")


def test_worked_example_sweep(spark, fixture_edges):
    order = g.removal_order(g.edge_betweenness(fixture_edges)).orderBy("position").collect()
    assert [(r.src, r.dst, r.betweenness) for r in order] == [
        (2, 4, 12.0), (2, 3, 5.0), (1, 2, 5.0), (4, 7, 4.5), (4, 5, 4.5), (4, 6, 4.0),
        (6, 7, 1.5), (5, 6, 1.5), (1, 3, 1.0)]
    sweep = g.modularity_sweep(fixture_edges).orderBy("cut").collect()
    got = [(r.cut, r.removed_src, r.removed_dst, r.n_parts, round(r.modularity, 6), round(r.modularity_compat, 6))
           for r in sweep]
    assert got == SWEEP
    assert g.best_cut(g.modularity_sweep(fixture_edges)) == 1
    assert g.best_cut(g.modularity_sweep(fixture_edges), compat=True) == 2


@pytest.mark.parametrize("compat", [False, True])
def test_worked_example_communities(spark, fixture_edges, scratch, compat):
    members = g.communities(fixture_edges, compat=compat)
    out = os.path.join(scratch, "communities")
    write_community_report(members, out)
    assert read_report(spark, out) == "[1,2,3]\n[4,5,6,7]\n"


def _brandes(adj):
    """Plain single-machine Brandes for checking small graphs."""
    bc = {}
    paths = {}
    for s in adj:
        dist, sigma, order, preds = {s: 0}, {s: 1.0}, [], {s: []}
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    sigma[w] = 0.0
                    preds[w] = []
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        for v in dist:
            paths[(s, v)] = (dist[v], sigma[v])
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in preds[w]:
                c = sigma[v] / sigma[w] * (1 + delta[w])
                e = (min(v, w), max(v, w))
                bc[e] = bc.get(e, 0.0) + c
                delta[v] += c
    return {e: x / 2 for e, x in bc.items()}, paths


def _brute_sweep(order, vertices):
    """Single-machine sweep for checking: components by union-find after
    each cut, modularity as exact fractions in both definitions."""
    from fractions import Fraction

    m = len(order)
    deg = {v: 0 for v in vertices}
    for a, b in order:
        deg[a] += 1
        deg[b] += 1
    results = []
    for c in range(1, m + 1):
        parent = {v: v for v in vertices}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in order[c:]:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        label = {v: find(v) for v in vertices}
        cur = dict(deg)
        for a, b in order[:c]:
            cur[a] -= 1
            cur[b] -= 1
        e, dsum, ksum, ssum = {}, {}, {}, {}
        for a, b in order:
            if label[a] == label[b]:
                e[label[a]] = e.get(label[a], 0) + 1
        for v in vertices:
            p = label[v]
            dsum[p] = dsum.get(p, 0) + deg[v]
            ksum[p] = ksum.get(p, 0) + cur[v]
            ssum[p] = ssum.get(p, 0) + cur[v] * cur[v]
        parts = set(label.values())
        q = sum(Fraction(e.get(p, 0), m) - Fraction(dsum[p], 2 * m) ** 2 for p in parts)
        qc = Fraction(1, 2 * m) * sum(e.get(p, 0) - Fraction(ksum[p] ** 2 - ssum[p], 4 * m) for p in parts)
        results.append((c, len(parts), q, qc, label))
    return results


@pytest.mark.parametrize("block", [9, 10_000])
def test_sweep_in_blocks_matches_brute_force(spark, block):
    """A star, a ring, a long path and separate pairs, removed in a shuffled order; small
    blocks take rounds and halvings, a large one takes neither."""
    edges = [(0, i) for i in range(1, 12)] + [(i, i + 1) for i in range(1, 11)] + [(1, 11)]
    edges += [(i, i + 1) for i in range(11, 30)] + [(40, 41), (42, 43)]
    random.Random(5).shuffle(edges)
    ranked = spark.createDataFrame([(i + 1, *e) for i, e in enumerate(edges)], "position long, src long, dst long")
    got = {r.cut: r for r in g.modularity_sweep(ranked.select("src", "dst"), ranked, block).collect()}
    brute = _brute_sweep(edges, sorted({v for e in edges for v in e}))
    assert len(got) == len(brute)
    for c, n_parts, q, qc, _ in brute:
        assert (got[c].removed_src, got[c].removed_dst, got[c].n_parts) == (*edges[c - 1], n_parts)
        assert got[c].numerator == q * 4 * len(edges) ** 2
        assert got[c].numerator_compat == qc * 8 * len(edges) ** 2
    cuts = g.separating_cuts(ranked, block)
    assert cuts.where("cut = position").count() == 35 - 3  # vertices less parts


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    assert g.shortest_paths(edges).count() == 0
    assert g.edge_betweenness(edges).count() == 0
    assert g.communities(edges).count() == 0


@pytest.mark.parametrize("small", [0, 20, 10_000])
def test_components_of_long_paths_take_few_rounds(spark, monkeypatch, small):
    """A path of 1,000 vertices, a ring, a star and a loop."""
    paths = [(i, i + 1) for i in range(1000, 2000)] + [(i, i + 1) for i in range(50)] + [(50, 0)] + [(3000, i) for i in range(2500, 2600)] + [(7, 7)]
    written = []
    monkeypatch.setattr(g, "stored", lambda df, real=g.stored: written.append(1) or real(df))
    edges = spark.createDataFrame([(a, b) if i % 2 else (b, a) for i, (a, b) in enumerate(paths)], "src long, dst long")
    got = {r.vertex: r.component for r in g.connected_components(edges, small=small).collect()}
    assert got == {v: 1000 if 1000 <= v <= 2000 else 0 if v <= 50 else 2500 for v in got} and len(got) == 1001 + 51 + 101
    assert len(written) <= 2 * 16


def test_searches_in_tasks_and_by_joins_agree(spark, monkeypatch):
    rng = random.Random(3)
    pairs = sorted({tuple(sorted(rng.sample(range(40), 2))) for _ in range(60)})
    edges = spark.createDataFrame(pairs, "src long, dst long")
    monkeypatch.setattr(g, "STEPS_HELD", 400)
    monkeypatch.setattr(g, "STEPS_PER_TASK", 1000)
    rounded = lambda df: sorted((*r[:-1], round(r[-1], 6)) for r in df.collect())
    assert rounded(g.edge_betweenness(edges)) == rounded(g.edge_betweenness(edges, batch=15, searched=0))
    roots = spark.createDataFrame([(pairs[0][0],), (99,)], "root long")  # 99 has no edge
    for some in (None, roots):
        assert rounded(g.shortest_paths(edges, some)) == rounded(g.shortest_paths(edges, some, batch=15, searched=0))
    assert (99, 99, 0, 1.0) in rounded(g.shortest_paths(edges, roots))


class _Counted:
    """An array that counts how many of its values are read."""

    def __init__(self, values):
        self.values, self.read = values, 0

    def __len__(self):
        return len(self.values)

    def __getitem__(self, at):
        self.read += np.size(at)
        return self.values[at]


def test_search_does_not_follow_the_edges_that_lead_back():
    """All of 80 vertices are linked with each other, and one more with the last of them."""
    edges = [(a, b) for a in range(80) for b in range(a)] + [(79, 80)]
    rows = pa.RecordBatch.from_pylist([{"src": a, "dst": b} for a, b in edges + [(0, None)]])
    graph = g._Searches(iter([rows]))
    graph.v = _Counted(graph.v)
    distance, paths, levels = graph.search(graph.batches[0])
    assert distance.tolist() == [0] + [1] * 79 + [2] and paths.tolist() == [1.0] * 81
    assert [len(edge) for edge, _, _ in levels] == [79, 1, 0]
    assert graph.v.read < 2 * 80


@pytest.mark.parametrize("step_cost, hub", [(1000, 0), (1000, 3), (1000, 1000), (2, 3)])
def test_levels_summed_over_all_edges_match_single_steps(monkeypatch, step_cost, hub):
    """Each root on its own and step by step, against all together, level by level."""
    rng = random.Random(5)
    edges = sorted({tuple(sorted(rng.sample(range(60), 2))) for _ in range(150)}) + [(70, 71), (71, 72)]
    roots = sorted({v for edge in edges for v in edge}) + [99]

    def searched(cost, held):
        monkeypatch.setattr(g, "STEP_COST", cost)
        monkeypatch.setattr(g, "ROOTS_HELD", held)
        monkeypatch.setattr(g, "HUB", hub)
        rows = pa.RecordBatch.from_pylist([{"src": a, "dst": b} for a, b in edges + [(r, None) for r in roots]])
        assert len(g._Searches(iter([rows])).batches) == -(-len(roots) // held)
        paths, credit = {}, dict.fromkeys(edges, 0.0)
        for batch in g._paths_in_task(iter([rows])):
            paths |= {(r["root"], r["vertex"]): (r["distance"], r["n_paths"]) for r in batch.to_pylist()}
        for batch in g._credits_in_task(iter([rows])):
            for r in batch.to_pylist():
                credit[r["src"], r["dst"]] += r["c"]
        return paths, credit

    paths, credit = searched(0, 1)
    got_paths, got_credit = searched(step_cost, 50)
    assert got_paths == paths and got_credit == pytest.approx(credit)


def test_every_share_of_the_roots_has_a_task_of_its_own(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)], "src long, dst long")
    monkeypatch.setattr(g, "STEPS_PER_TASK", 1000)
    dealt = g._search_tasks(edges, g.vertices(edges).withColumnRenamed("vertex", "root"), 100)
    tasks = dealt.applyInArrow(lambda rows: pa.table({"rows": [rows.num_rows]}), "rows long")
    used = [r.p for r in tasks.select(F.spark_partition_id().alias("p")).collect()]
    assert len(used) == 21 and len(set(used)) == 21
