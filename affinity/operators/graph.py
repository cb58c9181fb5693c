"""Graph analytics on an undirected, unweighted edge list ``src < dst``.

* ``co_rating_graph`` links users sharing at least ``min_common`` items,
  found by exact prefix filtering (no all-pairs expansion of popular items).
* ``shortest_paths`` and ``edge_betweenness`` deal the roots to tasks, each of which
  searches the graph from its roots (Brandes, 2001). A graph too large for a task's
  memory is searched by joins instead:
* a level-synchronous breadth-first search from many
  roots at once: each level is one join of the frontier with the adjacency,
  an aggregation of path counts and an anti-join with the previous two
  levels (in an undirected graph a neighbour of level d lies in d-1, d or
  d+1). Roots run in batches to bound the state.
  Dependencies are then added up level by level from the deepest level back to
  the roots, again as joins.
* ``connected_components`` contracts the graph in a logarithmic number of rounds.
* ``modularity_sweep`` scores the parts after removing the first c ranked edges for
  every c at once. It puts the edges back in reverse order: at most V - 1 of them, a
  spanning forest, join two parts, and each edge changes every sum by an amount that
  the parts at its ends decide. The sums are added up over all cuts at the end.

Loops checkpoint their state in the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators import similarity as sim
from affinity.operators.scale import checkpoint, global_rank, prefix_sums, stored

DEC = "decimal(38,0)"
# The most edges that one task of the modularity sweep holds at a time.
EDGES_PER_TASK = 500_000
# The most edges of a graph that a task searches in its memory, about 50 bytes each.
EDGES_SEARCHED = 5_000_000
# Steps along an edge that are held at a time and that make up a task, and the most
# tasks, each of which is sent the edges.
STEPS_HELD = 32_000_000
STEPS_PER_TASK = 200_000_000
SEARCH_TASKS = 96
# The most roots searched at a time, the degree above which a vertex's neighbours are
# summed on their own, and the cost of following one edge from one root, against that of
# summing over all edges, for each edge.
ROOTS_HELD = 64
HUB = 64
STEP_COST = 6


def _square(column: str) -> Column:
    """A whole number's square, exact beyond 64 bits."""
    return F.col(column).cast("decimal(19,0)") * F.col(column).cast("decimal(19,0)")


# ---------------------------------------------------------------- building


def co_rating_graph(ratings: DataFrame, min_common: int = 7) -> DataFrame:
    """Edges ``src < dst, n_common`` between users whose distinct item sets
    share at least ``min_common`` items."""
    mem = sim.memberships(ratings, "user_id", "item_id")
    if sim.crowded(mem):
        cands = sim.prefix_candidates(mem, F.lit(min_common))
        shared = sim.overlap_counts(mem, cands).where(F.col("n_shared") >= min_common)
    else:
        shared = sim.sets_sharing(mem, lambda n_shared, n_a, n_b: n_shared >= min_common)
    return shared.select(
        F.col("a").alias("src"), F.col("b").alias("dst"), F.col("n_shared").alias("n_common")
    )


def directed(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: ``u, v`` (plus any extra columns)."""
    extra = [c for c in edges.columns if c not in ("src", "dst")]
    fwd = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), *extra)
    back = edges.select(F.col("dst").alias("u"), F.col("src").alias("v"), *extra)
    return fwd.unionByName(back)


def vertices(edges: DataFrame) -> DataFrame:
    return directed(edges).select(F.col("u").alias("vertex")).distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Neighbours (ascending) and degree per vertex."""
    return (
        directed(edges)
        .groupBy(F.col("u").alias("vertex"))
        .agg(F.array_sort(F.collect_list("v")).alias("neighbours"))
        .select("vertex", F.size("neighbours").cast("long").alias("degree"), "neighbours")
    )


def degrees(edges: DataFrame) -> DataFrame:
    return directed(edges).groupBy(F.col("u").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))


# ---------------------------------------------------------------- components


def _merge_in_one_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    into: dict = {}

    def root(v):
        into.setdefault(v, v)
        while into[v] != v:
            into[v] = v = into[into[v]]
        return v

    for batch in batches:
        for u, v in zip(batch["src"].tolist(), batch["dst"].tolist()):
            low, high = sorted((root(u), root(v)))
            into[high] = low
    yield pd.DataFrame({"from": list(into), "into": [root(v) for v in into]})


def connected_components(edges: DataFrame, verts: DataFrame | None = None, small: int = 10_000) -> DataFrame:
    """``vertex, component``: the smallest vertex reachable from each vertex.
    ``verts`` adds isolated vertices as singletons.

    Each round ranks the vertices by a fresh hash, merges every vertex into the
    first of its closed neighbourhood and keeps the edges between what is left, so
    the graph shrinks by a constant factor and a long path takes few rounds. Once at
    most ``small`` edges are left, one task merges the rest."""
    left = stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    merges: list[DataFrame] = []
    while (n_edges := left.count()) > small:
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(merges)), c).alias("h"), F.col(c).alias("id"))
        first = directed(left).groupBy("u").agg(F.min(rank("v")).alias("near"))
        merge = stored(first.select(F.col("u").alias("from"), F.least("near", rank("u"))["id"].alias("into")))
        merges.append(merge)
        for end in ("src", "dst"):
            left = left.join(merge, F.col(end) == F.col("from")).drop(end, "from").withColumnRenamed("into", end)
        left = stored(left.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    if n_edges:
        kind = left.schema["src"].dataType.simpleString()
        merges.append(stored(left.coalesce(1).mapInPandas(_merge_in_one_task, f"from {kind}, into {kind}")))
    if verts is None:
        verts = vertices(edges)
    labels = verts.select("vertex", F.col("vertex").alias("root")).distinct()
    for merge in merges:
        labels = labels.join(merge, F.col("root") == F.col("from"), "left").select("vertex", F.coalesce("into", "root").alias("root"))
    labels = stored(labels)
    least = stored(labels.groupBy("root").agg(F.min("vertex").alias("component")))
    return labels.join(least, "root").select("vertex", "component")


# ---------------------------------------------------------------- searches in a task


class _Searches:
    """Shortest paths from some roots of the graph that one task was sent: rows
    ``src, dst`` are edges, rows without ``dst`` are roots. Several roots are searched at
    a time: what is known of a vertex and each of them lies side by side."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(list(batches))
        is_root = table.column("dst").is_null()
        edges = table.filter(table.column("dst").is_valid())
        src, dst = (edges.column(c).to_numpy() for c in ("src", "dst"))
        roots = table.filter(is_root).column("src").to_numpy()
        self.ids, codes = np.unique(np.concatenate((src, dst, roots)), return_inverse=True)
        a, b, roots = np.split(codes, [len(src), 2 * len(src)])
        u, v = np.concatenate((a, b)), np.concatenate((b, a))
        order = np.lexsort((v, u))
        self.u, self.v = u[order], v[order]
        self.degree = np.bincount(u, minlength=len(self.ids))
        self.first = np.cumsum(self.degree) - self.degree
        each = min(ROOTS_HELD, max(1, STEPS_HELD // (len(u) + len(self.ids))))
        self.batches = [np.sort(roots)[i : i + each] for i in range(0, len(roots), each)]
        # Vertices by falling degree: the hubs, then those that have a k-th edge, for every k.
        self.falling = np.argsort(-self.degree, kind="stable")
        degree, first = self.degree[self.falling], self.first[self.falling]
        hubs = int(np.count_nonzero(degree > HUB))
        self.hubs = [slice(x, x + n) for x, n in zip(first[:hubs].tolist(), degree[:hubs].tolist())]
        self.kth = [first[hubs : np.count_nonzero(degree > k)] + k for k in range(degree[hubs:].max(initial=0))]

    def sums(self, values: np.ndarray, start: np.ndarray | None = None, credit: np.ndarray | None = None) -> np.ndarray:
        """For each vertex (row) the sum of its neighbours' rows. With ``start``, each edge's
        ``credit`` grows by the product of ``start`` at its one end and ``values`` at the other."""
        total = np.zeros_like(values)
        if start is not None:
            start = start[self.falling]
        for row, edge in enumerate(self.hubs):
            near = values.take(self.v[edge], axis=0)
            near.sum(axis=0, out=total[row])
            if start is not None:
                credit[edge] += near @ start[row]
        for edge in self.kth:
            near, rows = values.take(self.v[edge], axis=0), slice(len(self.hubs), len(self.hubs) + len(edge))
            total[rows] += near
            if start is not None:
                credit[edge] += np.einsum("ij,ij->i", near, start[rows])
        out = np.empty_like(total)
        out[self.falling] = total
        return out

    def search(self, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Distance (-1: not reached) and number of shortest paths for each vertex and
        root, at vertex * roots + root, and per level its steps as (edge, from, to);
        the edge may be listed in either direction. Of a level that was summed over all
        edges the steps are None."""
        n = len(roots)
        distance, paths = np.full(len(self.ids) * n, -1, np.int32), np.zeros(len(self.ids) * n)
        last = np.zeros(len(self.ids) * n, np.int64)
        level = roots * n + np.arange(n)
        distance[level], paths[level] = 0, 1.0
        levels: list = []
        left = n * len(self.v)  # edges at vertices that are not reached yet
        while len(level):
            ahead = self.degree[level // n].sum()
            left -= ahead
            if min(ahead, left) * STEP_COST > n * len(self.v):
                found = self.sums(np.where(distance == len(levels), paths, 0.0).reshape(-1, n)).reshape(-1)
                level = np.flatnonzero((distance < 0) & (found > 0))
                paths[level] = found[level]
                levels.append(None)
                distance[level] = len(levels)
                continue
            # Most edges of the widest level lead back. Then the few vertices that are still
            # left look for it instead; to find them, every vertex is read once.
            back = left + len(distance) < ahead
            near = np.flatnonzero(distance < 0) if back else level
            vertex, root = np.divmod(near, n)
            steps = self.degree[vertex]
            edge = np.repeat(self.first[vertex] - (np.cumsum(steps) - steps), steps) + np.arange(steps.sum())
            far = self.v[edge] * n + np.repeat(root, steps)
            new = np.flatnonzero(distance[far] == len(levels) if back else distance[far] < 0)
            edge, near, far = edge[new], np.repeat(near, steps)[new], far[new]
            start, to = (far, near) if back else (near, far)
            np.add.at(paths, to, paths[start])
            levels.append((edge, start, to))
            distance[to] = len(levels)
            last[to] = np.arange(len(to))
            level = to[last[to] == np.arange(len(to))]
        return distance, paths, levels

    def add_credits(self, roots: np.ndarray, credit: np.ndarray) -> None:
        """Add to each edge's ``credit`` its share of the shortest paths from the roots."""
        distance, paths, levels = self.search(roots)
        below = np.zeros(len(paths))
        for d in reversed(range(len(levels))):
            if levels[d] is None:
                start = np.where(distance == d, paths, 0.0)
                share = np.divide(1.0 + below, paths, out=np.zeros(len(paths)), where=distance == d + 1)
                start, share = start.reshape(-1, len(roots)), share.reshape(-1, len(roots))
                below += (start * self.sums(share, start, credit)).reshape(-1)
            else:
                edge, start, to = levels[d]
                share = paths[start] / paths[to] * (1.0 + below[to])
                np.add.at(below, start, share)
                np.add.at(credit, edge, share)


def _paths_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    graph = _Searches(batches)
    for roots in graph.batches:
        distance, paths, _ = graph.search(roots)
        at = np.flatnonzero(distance >= 0)
        vertex, root = np.divmod(at, len(roots))
        columns = [graph.ids[roots[root]], graph.ids[vertex], distance[at], paths[at]]
        yield pa.RecordBatch.from_pydict(dict(zip(("root", "vertex", "distance", "n_paths"), columns)))


def _credits_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    graph = _Searches(batches)
    credit = np.zeros(len(graph.u))
    for roots in graph.batches:
        graph.add_credits(roots, credit)
    used = np.flatnonzero(credit)
    u, v = graph.ids[graph.u[used]], graph.ids[graph.v[used]]
    yield pa.RecordBatch.from_pydict({"src": np.minimum(u, v), "dst": np.maximum(u, v), "c": credit[used]})


def _search_tasks(edges: DataFrame, roots: DataFrame, n_edges: int):
    """The roots dealt to tasks of their own, each with a copy of the edges."""
    tasks = min(SEARCH_TASKS, 1 + 2 * n_edges * roots.count() // STEPS_PER_TASK)
    copies = edges.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "src", "dst")
    dealt = roots.select(F.pmod(F.xxhash64("root"), F.lit(tasks)).cast("int").alias("task"), F.col("root").alias("src"), F.lit(None).cast("long").alias("dst"))
    return copies.unionByName(dealt).repartitionById(tasks, F.col("task")).groupBy("task")


# ---------------------------------------------------------------- searches by joins


def _bfs_levels(edges: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Checkpointed BFS levels ``root, vertex, distance, n_paths``."""
    adj = directed(edges).select("u", "v")
    level = checkpoint(
        roots.select(
            F.col("root"),
            F.col("root").alias("vertex"),
            F.lit(0).alias("distance"),
            F.lit(1.0).alias("n_paths"),
        )
    )
    levels = [level]
    prev = None
    d = 0
    while not level.isEmpty():
        reached = (
            level.join(adj, level.vertex == adj.u)
            .groupBy("root", F.col("v").alias("vertex"))
            .agg(F.sum("n_paths").alias("n_paths"))
        )
        seen = level.select("root", "vertex")
        if prev is not None:
            seen = seen.unionByName(prev.select("root", "vertex"))
        d += 1
        nxt = checkpoint(
            reached.join(seen, ["root", "vertex"], "left_anti").select(
                "root", "vertex", F.lit(d).alias("distance"), "n_paths"
            )
        )
        prev, level = level, nxt
        levels.append(level)
    return levels[:-1]


def _root_batches(verts: DataFrame, roots: DataFrame | None, batch: int | None) -> list[DataFrame]:
    rs = (verts.select(F.col("vertex").alias("root")) if roots is None else roots.select("root")).distinct()
    if batch is None:
        return [rs]
    n = rs.count()
    k = max(1, -(-n // batch))
    if k == 1:
        return [rs]
    tagged = checkpoint(rs.withColumn("_b", F.pmod(F.xxhash64("root"), F.lit(k))))
    return [tagged.where(F.col("_b") == i).drop("_b") for i in range(k)]


def shortest_paths(
    edges: DataFrame, roots: DataFrame | None = None, batch: int | None = None, searched: int = EDGES_SEARCHED
) -> DataFrame:
    """Distance and number of shortest paths from each root to every
    reachable vertex, the root included (distance 0, one path). Graphs of more than
    ``searched`` edges are searched by joins, from ``batch`` roots at a time."""
    n_edges = edges.count()
    if n_edges <= searched:
        (every,) = _root_batches(vertices(edges), roots, None)
        return _search_tasks(edges, every, n_edges).applyInArrow(_paths_in_task, "root long, vertex long, distance int, n_paths double")
    out = None
    for rs in _root_batches(vertices(edges), roots, batch):
        for lvl in _bfs_levels(edges, rs):
            out = lvl if out is None else out.unionByName(lvl)
    if out is None:
        return edges.sparkSession.createDataFrame([], "root long, vertex long, distance int, n_paths double")
    return out.select("root", "vertex", F.col("distance").cast("int"), F.col("n_paths").cast("double"))


def _credits_by_joins(edges: DataFrame, batch: int | None) -> DataFrame | None:
    adj = directed(edges).select("u", "v")
    credits = None
    for rs in _root_batches(vertices(edges), None, batch):
        levels = _bfs_levels(edges, rs)
        below = None  # (root, vertex, n_paths, dep) of the level underneath
        for d in range(len(levels) - 1, 0, -1):
            child = levels[d].select("root", F.col("vertex").alias("w"), F.col("n_paths").alias("sw"))
            if below is None:
                child = child.withColumn("dep", F.lit(0.0))
            else:
                child = child.join(
                    below.select("root", F.col("vertex").alias("w"), "dep"), ["root", "w"], "left"
                ).withColumn("dep", F.coalesce("dep", F.lit(0.0)))
            parent = levels[d - 1].select("root", F.col("vertex").alias("p"), F.col("n_paths").alias("sp"))
            links = child.join(adj, child.w == adj.u).select("root", "w", "sw", "dep", F.col("v").alias("p"))
            share = links.join(parent, ["root", "p"]).select(
                "root",
                "p",
                F.least("p", "w").alias("src"),
                F.greatest("p", "w").alias("dst"),
                (F.col("sp") / F.col("sw") * (F.lit(1.0) + F.col("dep"))).alias("c"),
            )
            # One pass feeds both aggregates: credit per edge (summed over
            # roots) and dependency per (root, parent).
            both = checkpoint(
                share.groupingSets([["root", "p"], ["src", "dst"]], "root", "p", "src", "dst").agg(
                    F.sum("c").alias("c"), F.grouping_id().alias("_g")
                )
            )
            per_edge = both.where(F.col("src").isNotNull()).select("src", "dst", "c")
            credits = per_edge if credits is None else credits.unionByName(per_edge)
            below = both.where(F.col("root").isNotNull()).select("root", F.col("p").alias("vertex"), F.col("c").alias("dep"))
        if credits is not None:  # one running total, however many batches there are
            credits = stored(credits.groupBy("src", "dst").agg(F.sum("c").alias("c")))
    return credits


def edge_betweenness(edges: DataFrame, batch: int | None = None, searched: int = EDGES_SEARCHED) -> DataFrame:
    """Shortest-path betweenness of every edge: over unordered vertex pairs,
    the fraction of shortest paths through the edge (not normalised). Graphs of more
    than ``searched`` edges are searched by joins, from ``batch`` roots at a time."""
    n_edges = edges.count()
    if n_edges <= searched:
        roots = vertices(edges).select(F.col("vertex").alias("root"))
        credits = stored(_search_tasks(edges, roots, n_edges).applyInArrow(_credits_in_task, "src long, dst long, c double"))
    else:
        credits = _credits_by_joins(edges, batch)
    base = edges.select("src", "dst")
    if credits is None:
        return base.withColumn("betweenness", F.lit(0.0))
    total = credits.groupBy("src", "dst").agg((F.sum("c") / F.lit(2.0)).alias("betweenness"))
    return base.join(total, ["src", "dst"], "left").select(
        "src", "dst", F.coalesce("betweenness", F.lit(0.0)).alias("betweenness")
    )


def removal_order(scores: DataFrame) -> DataFrame:
    """Positions 1..m: betweenness rounded to 9 places descending, then src
    descending, then dst descending."""
    return global_rank(
        scores.select("src", "dst", "betweenness"),
        [F.desc(F.round("betweenness", 9)), F.desc("src"), F.desc("dst")],
        rank_col="position",
    ).select("position", "src", "dst", "betweenness")


# ---------------------------------------------------------------- sweep


def _bottlenecks_in_one_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = pd.concat(list(batches)).sort_values("p", ascending=False)
    codes, _ = pd.factorize(pd.concat([edges["a"], edges["b"]]))
    a, b = codes[: len(edges)], codes[len(edges) :]
    n = int(codes.max()) + 1
    # ``near`` finds a part quickly; ``up`` keeps every vertex below the part that took
    # it in, which was never the smaller one, so no vertex is deep.
    near, up, at, size = list(range(n)), np.arange(n), np.zeros(n, "int64"), [1] * n

    def root(v):
        while near[v] != v:
            near[v] = v = near[near[v]]
        return v

    for u, v, p in zip(a.tolist(), b.tolist(), edges["p"].tolist()):
        small, large = sorted((root(u), root(v)), key=size.__getitem__)
        if small != large:
            near[small] = up[small] = large
            at[small] = p
            size[large] += size[small]
    cut = edges["cut"].to_numpy().copy()
    while (apart := np.flatnonzero(a != b)).size:
        u, v = a[apart], b[apart]
        first = at[u] > at[v]
        cut[apart] = np.minimum(cut[apart], np.where(first, at[u], at[v]))
        a[apart], b[apart] = np.where(first, up[u], u), np.where(first, v, up[v])
    yield pd.DataFrame({"position": edges["p"], "cut": cut})


def separating_cuts(ranked: DataFrame, block: int = EDGES_PER_TASK) -> DataFrame:
    """``position, src, dst, cut``: removing the edges ranked 1..cut is the first cut that
    parts the two ends of an edge. The edges with ``cut = position`` are the spanning
    forest of the edges removed last: they alone decide the parts at every cut.

    Boruvka rounds: every part takes its last-removed edge to another part. The way
    between two vertices breaks at the earliest-removed edge that their own parts took
    until they met (King, 1997). At most ``block`` remaining edges are left to one task."""
    never = ranked.select(F.count(F.lit(1)) + 1).first()[0]
    left = stored(ranked.select(F.col("position").alias("p"), F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(never).cast("long").alias("cut")))
    found = []
    while (n_left := left.count()) > block:
        taken = stored(left.select("p", F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(F.max("p").alias("took")))
        merging = left.join(taken.select(F.col("took").alias("p")).distinct(), "p")
        parts = connected_components(merging.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        parts = stored(taken.join(parts, F.col("v") == F.col("vertex")).select("v", "took", "component"))
        for end in ("a", "b"):
            left = left.join(parts, F.col(end) == F.col("v")).select(
                "p", F.col("component").alias(end), F.least("cut", "took").alias("cut"), "b" if end == "a" else "a"
            )
        left = stored(left)
        found.append(left.where(F.col("a") == F.col("b")).select(F.col("p").alias("position"), "cut"))
        left = left.where(F.col("a") != F.col("b"))
    if n_left:
        found.append(left.coalesce(1).mapInPandas(_bottlenecks_in_one_task, "position long, cut long"))
    if not found:
        return ranked.select("position", "src", "dst", F.col("position").alias("cut"))
    return stored(ranked.select("position", "src", "dst").join(reduce(DataFrame.unionByName, found), "position"))


def _sums_in_block(edges: pd.DataFrame) -> pd.DataFrame:
    edges = edges.sort_values("p", ascending=False)
    into: dict = {}
    degree = dict(zip(edges["a"], edges["da"])) | dict(zip(edges["b"], edges["db"]))
    inside = dict(zip(edges["a"], edges["na"])) | dict(zip(edges["b"], edges["nb"]))

    def root(v):
        into.setdefault(v, v)
        while into[v] != v:
            into[v] = v = into[into[v]]
        return v

    rows = []
    for p, a, b in zip(edges["p"].tolist(), edges["a"].tolist(), edges["b"].tolist()):
        a, b = root(a), root(b)
        if a == b:
            rows.append((p, degree[a], 0, inside[a], 0))
        else:
            rows.append((p, degree[a], degree[b], inside[a], inside[b]))
            into[b] = a
            degree[a] += degree[b]
            inside[a] += inside[b]
        inside[a] += 1
    return pd.DataFrame(rows, columns=["p", "da", "db", "na", "nb"])


def part_sums(cuts: DataFrame, block: int = EDGES_PER_TASK) -> DataFrame:
    """``p, da, db, na, nb`` for each edge, put back in reverse order of removal: the
    degree sums of the parts at its two ends, and the edges already inside them. An edge
    within one part has zeros for the second.

    Edges are dealt to blocks of neighbouring positions. To know what a block starts
    from, the positions are halved again and again: the parts that the later-removed half
    forms are the vertices of the other half. All halves of a level are one graph, in which
    numbers 2i and 2i+1 keep them apart. Each block is then one bounded task."""
    m = cuts.count()
    levels = max(0, (-(-m // block) - 1).bit_length())
    number = global_rank(degrees(cuts), [F.col("vertex")], "id").select("vertex", "id", "degree")
    number = stored(number)
    nodes = number.select("id", F.col("degree").alias("d"), F.lit(0).cast("long").alias("n"))
    edges = cuts.select(
        F.col("position").alias("p"), "src", "dst", (F.col("cut") == F.col("position")).alias("forest"),
        F.floor((F.lit(m) - F.col("position")) / F.lit(block)).cast("int").alias("k"),
    )
    for end, name in (("src", "a"), ("dst", "b")):
        edges = edges.join(number.select(F.col("vertex").alias(end), F.col("id").alias(name)), end).drop(end)
    for level in reversed(range(levels)):
        edges = stored(edges.withColumn("low", F.shiftright("k", level).bitwiseAND(F.lit(1))))
        high = edges.where(F.col("low") == 0)
        parts = stored(connected_components(high.where("forest").select(F.col("a").alias("src"), F.col("b").alias("dst"))))
        part = lambda c: F.coalesce("component", c)
        added = high.select(F.col("a").alias("id"), F.lit(0).cast("long").alias("d"), F.lit(1).cast("long").alias("n"))
        merged = (
            nodes.unionByName(added).groupBy("id").agg(F.sum("d").alias("d"), F.sum("n").alias("n"))
            .join(parts, F.col("id") == F.col("vertex"), "left")
            .groupBy((part("id") * 2 + 1).alias("id")).agg(F.sum("d").alias("d"), F.sum("n").alias("n"))
        )
        for end in ("a", "b"):
            moved = F.when(F.col("low") == 0, F.col(end) * 2).otherwise(part(end) * 2 + 1)
            edges = edges.join(parts, F.col(end) == F.col("vertex"), "left").withColumn(end, moved).drop("vertex", "component")
        edges = stored(edges.drop("low"))
        used = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        nodes = stored(nodes.withColumn("id", F.col("id") * 2).unionByName(merged).join(used, "id", "left_semi"))
    for end in ("a", "b"):
        edges = edges.join(nodes.select(F.col("id").alias(end), F.col("d").alias(f"d{end}"), F.col("n").alias(f"n{end}")), end)
    return edges.drop("forest").groupBy("k").applyInPandas(_sums_in_block, "p long, da long, db long, na long, nb long")


def modularity_sweep(edges: DataFrame, ranked: DataFrame | None = None, block: int = EDGES_PER_TASK) -> DataFrame:
    """Per cut c = 1..m: the removed edge, number of parts, modularity with
    original degrees (``modularity``) and with degrees after removal
    (``modularity_compat``), and their exact integer numerators over
    4m^2 and 8m^2 for comparing cuts."""
    if ranked is None:
        ranked = removal_order(edge_betweenness(edges))
    return _sweep(separating_cuts(checkpoint(ranked), block), block)


def _sweep(cuts: DataFrame, block: int) -> DataFrame:
    """Put the edges back one by one, from the last removed: the edge ranked p changes the
    sums of all cuts below p, so each sum runs from cut m down to 0."""
    m = cuts.count()
    names = ["e_in", "n_parts", "sum_d2", "sum_k2", "sum_sq"]

    def changes(df: DataFrame, cut: Column, **values: Column) -> DataFrame:
        zero = F.lit(0)
        return df.select(cut.cast("long").alias("c"), *[values.get(n, zero).cast(DEC).alias(n) for n in names])

    big = lambda c: F.col(c).cast("decimal(19,0)")
    after = (F.col("na") + F.col("nb") + 1).cast("decimal(19,0)")
    inside = (after * after).cast(DEC) - _square("na").cast(DEC) - _square("nb").cast(DEC)
    sums = changes(
        part_sums(cuts, block), F.col("p") - 1, sum_d2=(big("da") * big("db")).cast(DEC) * F.lit(2), sum_k2=inside * F.lit(4)
    )
    whole = changes(
        degrees(cuts).agg(F.count(F.lit(1)).alias("v"), F.sum(_square("degree")).alias("d2")), F.lit(m), n_parts=F.col("v"), sum_d2=F.col("d2")
    )
    joined = changes(cuts, F.col("cut") - 1, e_in=F.lit(1), n_parts=F.when(F.col("cut") == F.col("position"), -1).otherwise(0))
    # The x-th edge put back at a vertex raises its squared degree by 2x - 1.
    back = Window.partitionBy("u").orderBy(F.desc("position"))
    ends = directed(cuts.select("src", "dst", "position")).withColumn("x", F.row_number().over(back))
    squares = changes(ends, F.col("position") - 1, sum_sq=F.col("x") * 2 - 1)
    per_cut = reduce(DataFrame.unionByName, [sums, whole, joined, squares]).groupBy("c").agg(*[F.sum(n).alias(f"_{n}") for n in names])
    table = prefix_sums(per_cut.withColumn("_back", F.lit(m) - F.col("c")), "_back", {f"_{n}": n for n in names})
    four_m = F.lit(4 * m).cast(DEC)
    num = four_m * F.col("e_in") - F.col("sum_d2")
    num_compat = four_m * F.col("e_in") - F.col("sum_k2") + F.col("sum_sq")
    return table.join(cuts.select(F.col("position").alias("c"), F.col("src").alias("removed_src"), F.col("dst").alias("removed_dst")), "c").select(
        F.col("c").alias("cut"),
        "removed_src",
        "removed_dst",
        F.col("n_parts").cast("long").alias("n_parts"),
        (num.cast("double") / F.lit(4.0 * m * m)).alias("modularity"),
        (num_compat.cast("double") / F.lit(8.0 * m * m)).alias("modularity_compat"),
        num.alias("numerator"),
        num_compat.alias("numerator_compat"),
    )


def modularity(
    edges: DataFrame, members: DataFrame, removed: DataFrame | None = None, compat: bool = False
) -> DataFrame:
    """Score one partition ``vertex, community`` of the graph ``edges``.

    Default (Newman): sum over parts of e/m - (D/2m)^2 with e the edges of
    ``edges`` inside the part and D the sum of original degrees. With
    ``compat``: (1/2m) * sum over parts of [e - (K^2 - S)/(4m)], K and S the
    sum and sum of squares of degrees after deleting the ``removed`` edges.
    One row: ``modularity, numerator`` (numerator over 4m^2, or 8m^2)."""
    m = edges.count()
    lab = members.select("vertex", "community")
    inside = (
        edges.select("src", "dst")
        .join(lab.select(F.col("vertex").alias("src"), F.col("community").alias("c1")), "src")
        .join(lab.select(F.col("vertex").alias("dst"), F.col("community").alias("c2")), "dst")
        .where(F.col("c1") == F.col("c2"))
        .groupBy(F.col("c1").alias("community"))
        .agg(F.count(F.lit(1)).alias("e"))
    )
    deg = degrees(edges)
    if compat:
        gone = (
            degrees(removed).select("vertex", F.col("degree").alias("gone"))
            if removed is not None
            else deg.select("vertex", F.lit(0).alias("gone")).limit(0)
        )
        deg = deg.join(gone, "vertex", "left").select(
            "vertex", (F.col("degree") - F.coalesce("gone", F.lit(0))).alias("degree")
        )
    per_part = (
        lab.join(deg, "vertex", "left")
        .withColumn("degree", F.coalesce("degree", F.lit(0)))
        .groupBy("community")
        .agg(F.sum("degree").alias("k"), F.sum(_square("degree")).alias("s"))
        .join(inside, "community", "left")
        .withColumn("e", F.coalesce("e", F.lit(0)))
    )
    four_m = F.lit(4 * m).cast(DEC)
    k = F.col("k").cast(DEC)
    if compat:
        term = four_m * F.col("e").cast(DEC) - k * k + F.col("s").cast(DEC)
        scale = 8.0 * m * m
    else:
        term = four_m * F.col("e").cast(DEC) - k * k
        scale = 4.0 * m * m
    return per_part.agg(F.sum(term).alias("numerator")).select(
        (F.col("numerator").cast("double") / F.lit(scale)).alias("modularity"), "numerator"
    )


def parts_at_cut(cuts: DataFrame, cut: int) -> DataFrame:
    """``vertex, community`` after removing the edges ranked 1..cut, from the spanning
    forest among ``separating_cuts``."""
    kept = cuts.where((F.col("cut") == F.col("position")) & (F.col("position") > cut))
    return connected_components(kept.select("src", "dst"), vertices(cuts)).withColumnRenamed("component", "community")


def best_cut(sweep: DataFrame, compat: bool = False) -> int:
    """The smallest cut whose modularity equals the highest, compared on
    exact integer numerators."""
    col = "numerator_compat" if compat else "numerator"
    row = sweep.orderBy(F.desc(col), F.asc("cut")).select("cut").first()
    return int(row["cut"]) if row is not None else 0


def communities(edges: DataFrame, compat: bool = False, ranked: DataFrame | None = None) -> DataFrame:
    """Component partition at the cut of highest modularity."""
    if ranked is None:
        ranked = removal_order(edge_betweenness(edges))
    cuts = separating_cuts(checkpoint(ranked))
    return parts_at_cut(cuts, best_cut(checkpoint(_sweep(cuts, EDGES_PER_TASK)), compat))
