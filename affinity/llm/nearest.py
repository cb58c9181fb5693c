"""Exact top-k search by inner product with KD-trees.

Vectors are dealt to shards of bounded size, and each shard is split at medians into
a KD-tree with tight bounding boxes. A box bounds the inner product of a query with
everything inside it, so leaves are visited from the best bound down until no bound
reaches the query's k-th score. Queries first search one shard; the k-th score found
there goes with them to all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.scale import checkpoint

SHARD, BLOCK, LEAF = 2048, 2048, 128
NONE = -(1 << 62)


def leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: halves at the median of the widest dimension, until a part is
    small or all its vectors are equal."""
    out, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        width = np.ptp(vectors[rows], axis=0) if len(rows) > LEAF and vectors.shape[1] else np.zeros(1)
        if not width.any():
            out += [rows[i : i + LEAF] for i in range(0, len(rows), LEAF)]
            continue
        order = rows[np.argsort(vectors[rows, width.argmax()], kind="stable")]
        todo += [order[: len(order) // 2], order[len(order) // 2 :]]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` and ``b``."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return (a.astype(object) @ b.T.astype(object)).astype(np.int64)


def top_k(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` vectors of a shard for each query, among those
    that score at least ``floor``; unused places have the score ``NONE``."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    parts = leaves(vectors)
    high, low = (np.array([f(vectors[p], axis=0) for p in parts]) for f in (np.max, np.min))
    bounds = products(np.maximum(queries, 0), high) + products(np.minimum(queries, 0), low)
    visit = np.argsort(-bounds, axis=1, kind="stable")
    best_ids, best = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), NONE)
    every = np.arange(len(queries))
    for turn in range(len(parts)):
        leaf = visit[:, turn]
        open_ = np.flatnonzero(bounds[every, leaf] >= np.maximum(best[:, -1], floor))
        if not len(open_):
            break
        for part in np.unique(leaf[open_]):
            asked = open_[leaf[open_] == part]
            rows = parts[part]
            scores = products(queries[asked], vectors[rows])
            scores[(ids[rows] == query_ids[asked, None]) | (scores < floor[asked, None])] = NONE
            all_scores = np.concatenate((best[asked], scores), 1)
            all_ids = np.concatenate((best_ids[asked], np.broadcast_to(ids[rows], scores.shape)), 1)
            chosen = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[asked], best_ids[asked] = np.take_along_axis(all_scores, chosen, 1), np.take_along_axis(all_ids, chosen, 1)
    return best_ids, best


def _matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def search(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best inner products of every query row with all other rows.

    Components x become floor(scale * x). Needs vec_id and embedding; ``is_query`` is
    the condition that marks queries. Returns query_id, rank (from 1), vec_id and
    score, ties to the smaller vec_id, and fewer rows where there are fewer vectors.
    Vectors that are null or hold null or non-finite components take no part, and
    vectors of different length don't meet. Rows with the query's vec_id are the
    query's own. Other columns are not read."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    coded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", coded.alias("code"), is_query.alias("asks"), F.size("embedding").alias("width"))
    rows = checkpoint(rows)
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-n_queries // BLOCK))
    deal = lambda number, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(number)).cast("int")
    rows = rows.withColumn("shard", deal(shards, 1)).withColumn("block", deal(blocks, 2))
    key = ["width", "shard", "block"]

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            width = left.column("width")[0].as_py()
            asked = right.column("q_query_id").to_numpy()
            ids, scores = top_k(left.column("vec_id").to_numpy(), _matrix(left, "code", width), asked, _matrix(right, "q_code", width), right.column("q_floor").to_numpy(), k)
            real = scores != NONE
            found = [np.repeat(asked, real.sum(1)), ids[real], scores[real]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    def run(queries: DataFrame, data: DataFrame) -> DataFrame:
        asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
        return data.groupBy(*key).cogroup(asked.groupBy(*[f"q_{c}" for c in key])).applyInArrow(find, "query_id long, vec_id long, score long")

    every_block = rows.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "code", "width", "block")
    # Each block of queries starts in one shard.
    start = F.pmod(F.col("block"), F.lit(shards))
    home = run(queries.withColumn("shard", start).withColumn("floor", F.lit(NONE)), every_block.where(F.col("shard") == start))
    home = checkpoint(home)
    floor = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
    others = queries.join(checkpoint(floor), "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(NONE)))
    others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != start)
    found = home.unionByName(run(others, every_block.where(F.col("shard") != start)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
