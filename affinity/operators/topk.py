"""Recommendations: the unrated items with the highest predicted ratings.

A factorisation predicts a rating as the inner product of a user's and an item's factors,
which is at most the product of their lengths. So items are looked at from the longest
down, and a user is done as soon as no item that is left could reach their list. The
result is exact, and nobody's factors meet all items one by one in a join.

Items are sent to the tasks in slices of ``SLICE``. Only users who are not done after one
slice are written for the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.scale import global_rank, stored

#: Items in one broadcast, in one block of scores, and users scored together.
SLICE, BLOCK, USERS = 1 << 20, 1024, 512
_EMPTY = np.iinfo(np.int64).min


def _keys(scores: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Integers that order by score, then by smaller item; items are below 2**31."""
    bits = (scores + np.float32(0)).view(np.int32).astype(np.int64)
    return ((bits ^ ((bits >> 31) & 0x7FFFFFFF)) << 32) | (0xFFFFFFFF - items)


def _scores(keys: np.ndarray) -> np.ndarray:
    bits = keys >> 32
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int32).view(np.float32)


def best_in_slice(users: np.ndarray, rated: list[np.ndarray], best: np.ndarray, items: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Merge a slice of items, longest first, into the sorted keys ``best`` of each user.
    ``rated`` has each user's items, which are left out."""
    k = best.shape[1]
    by_id = np.argsort(items)
    owner = np.repeat(np.arange(len(users)), [len(r) for r in rated])
    taken = np.concatenate(rated) if rated else items[:0]
    at = np.minimum(np.searchsorted(items, taken, sorter=by_id), len(items) - 1)
    place = by_id[at]
    known = items[place] == taken
    order = np.argsort(place[known], kind="stable")
    owner, place = owner[known][order], place[known][order]
    # Scores are rounded to 32 bits, so the bound gets some room.
    length = np.linalg.norm(users.astype(float), axis=1) * (1 + 1e-5) + 1e-30
    longest = np.linalg.norm(factors[::BLOCK].astype(float), axis=1)
    open_users = np.arange(len(users))
    for block, low in enumerate(range(0, len(items), BLOCK)):
        worst = best[open_users, 0]
        open_users = open_users[(worst == _EMPTY) | (length[open_users] * longest[block] >= _scores(worst))]
        if not len(open_users):
            break
        part = slice(low, low + BLOCK)
        scores = np.zeros((len(open_users), len(items[part])), np.float32)
        for u, i in zip(users[open_users].T, factors[part].T):  # in the order of the model's own sums
            scores += u[:, None] * i[None, :]
        keys = _keys(scores, items[part])
        a, b = np.searchsorted(place, (low, low + BLOCK))
        row = np.searchsorted(open_users, owner[a:b])
        here = np.append(open_users, -1)[row] == owner[a:b]
        keys[row[here], place[a:b][here] - low] = _EMPTY
        merged = np.concatenate((best[open_users], keys), axis=1)
        best[open_users] = np.sort(np.partition(merged, -k, axis=1)[:, -k:], axis=1)
    return best


def top_products(users: DataFrame, items: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """For each user the ``k`` items, except ``rated`` ones, with the largest inner products.

    ``users`` and ``items`` have id (below 2**31) and features, ``rated`` has user and item.
    Returns user, rank (from 1), item and score; ties go to the smaller item."""
    square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    ranked = stored(global_rank(items.select("id", "features", F.sqrt(square).alias("length")), [F.desc("length"), F.col("id")], "place", start=0))
    n_items = ranked.count()
    lists = rated.groupBy(F.col("user").alias("id")).agg(F.collect_list(F.col("item").cast("int")).alias("rated"))
    todo = users.join(lists, "id", "left").selectExpr(
        "CAST(id AS INT) id", "CAST(features AS ARRAY<FLOAT>) features", "coalesce(rated, CAST(array() AS ARRAY<INT>)) rated",
        "CAST(array() AS ARRAY<INT>) items", "CAST(array() AS ARRAY<FLOAT>) scores",
    )
    schema, done = todo.schema, []
    for low in range(0, n_items, SLICE):
        part = ranked.where((F.col("place") >= low) & (F.col("place") < low + SLICE)).sort("place").toArrow().combine_chunks()
        factors = np.array(part.column("features").chunk(0).flatten(), np.float32).reshape(part.num_rows, -1)
        sent = users.sparkSession.sparkContext.broadcast((part.column("id").to_numpy().astype(np.int64), factors))

        def merge(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, factors = sent.value
            for whole in batches:
                for start in range(0, whole.num_rows, USERS):
                    batch = whole.slice(start, USERS)
                    own = np.array(batch.column("features").flatten(), np.float32).reshape(batch.num_rows, -1)
                    best = np.full((batch.num_rows, k), _EMPTY)
                    lists = {c: [np.array(x, t) for x in batch.column(c).to_pylist()] for c, t in (("rated", np.int64), ("items", np.int64), ("scores", np.float32))}
                    for row, old, scores in zip(best, lists["items"], lists["scores"]):
                        row[k - len(old) :] = _keys(scores, old)[::-1]
                    found = [row[row != _EMPTY][::-1] for row in best_in_slice(own, lists["rated"], best, ids, factors)]
                    kept = [pa.array([0xFFFFFFFF - (keys & 0xFFFFFFFF) for keys in found], pa.list_(pa.int32())), pa.array([_scores(keys) for keys in found], pa.list_(pa.float32()))]
                    yield pa.record_batch([*map(batch.column, ("id", "features", "rated")), *kept], schema.names)

        merged = stored(todo.mapInArrow(merge, schema))
        if low + SLICE >= n_items:
            done.append(merged)
            break
        # Whoever could still score more with an item as long as the last one goes on.
        reach = F.sqrt(square) * float(part.column("length")[-1].as_py()) * (1 + 1e-5)
        going = (F.size("scores") < k) | (reach >= F.col("scores")[k - 1])
        done.append(merged.where(~going))
        todo = merged.where(going)
        if todo.isEmpty():
            break
    lists = (reduce(DataFrame.unionByName, done) if done else todo).select(F.col("id").alias("user"), F.posexplode(F.arrays_zip("items", "scores")).alias("place", "one"))
    return lists.select("user", (F.col("place") + 1).alias("rank"), F.col("one.items").alias("item"), F.col("one.scores").cast("double").alias("score"))
