"""Collaborative filtering: Pearson weights, neighbourhood predictors and
matrix factorisation.

Training frames have ``user_id, item_id, rating`` with one row per pair;
target frames have ``user_id, item_id, rating`` (the held-out rating).

Pearson weights are computed from the six sums n, sx, sy, sxy, sxx, syy
as ``(n*sxy - sx*sy) / sqrt((n*sxx - sx^2) * (n*syy - sy^2))``. With whole
and half stars every term is exact in doubles, so a zero variance is an
exact zero and gives weight 0. Predictors compute weights only for the
pairs their targets need, derived from the targets first.

Weights between users (or all items) are summed inside tasks: the users are dealt to
parts, and each task gets the ratings of two parts. So what two users share is never a
row of a join; only their weight leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from affinity.operators.relational import item_stats, leave_one_out_means, user_stats
from affinity.operators.scale import global_rank, stored
from affinity.operators.topk import top_products

TIE_DIGITS = 9
# The ratings in one part, the least number of parts, and the shared ratings that are
# held at a time. Every rating is copied once for each part that it meets, so parts are as
# large as a task can hold twice.
PART = 4_000_000
LEAST_PARTS = 6
HELD = 1_000_000


def _pearson_from_sums() -> Column:
    n, sx, sy = F.col("n_common"), F.col("sx"), F.col("sy")
    num = n * F.col("sxy") - sx * sy
    var_x = n * F.col("sxx") - sx * sx
    var_y = n * F.col("syy") - sy * sy
    den = var_x * var_y
    return F.when(den > 0, num / F.sqrt(den)).otherwise(F.lit(0.0))


def _sums(pairs_with_values: DataFrame, keys: list[str]) -> DataFrame:
    return pairs_with_values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )


def _weights(n: np.ndarray, sx: np.ndarray, sy: np.ndarray, sxy: np.ndarray, sxx: np.ndarray, syy: np.ndarray) -> np.ndarray:
    """``_pearson_from_sums`` of arrays."""
    den = (n * sxx - sx * sx) * (n * syy - sy * sy)
    return np.divide(n * sxy - sx * sy, np.sqrt(np.maximum(den, 0)), out=np.zeros(len(n)), where=~(den <= 0))


class _Raters:
    """The raters on one side of a task: ``id``, how many ratings each has (``size``),
    and one after the other the ratings of what they rated (``over``). A missing rating is
    a shared one that adds nothing to the sums (``value``)."""

    def __init__(self, rows: pa.Table):
        self.id = rows.column("id").combine_chunks()
        ratings = rows.column("ratings").combine_chunks()
        self.size = ratings.value_lengths().to_numpy()
        self.end = np.cumsum(self.size)
        self.over, self.rating = (ratings.flatten().field(c) for c in ("o", "r"))
        self.value = self.rating.fill_null(0.0).to_numpy()


def _codes(*arrays: pa.Array) -> list[np.ndarray]:
    """The values of all arrays as numbers from 0, equal ones alike."""
    codes = pa.concat_arrays(arrays).dictionary_encode().indices.to_numpy()
    return np.split(codes, np.cumsum([len(x) for x in arrays])[:-1])


def _lookup(codes: np.ndarray, held_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of ``held_codes``, and where each of ``codes`` begins in it and how often
    it is there."""
    held = np.bincount(held_codes, minlength=codes.max(initial=-1) + 1)
    return np.argsort(held_codes, kind="stable"), (np.cumsum(held) - held)[codes], held[codes]


def _places(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each of ``first``, ``n`` of them."""
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _shared_ratings(one: _Raters, two: _Raters, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """``(i, j, n_common, weight)`` of every rater i of one side and j of the other that
    rated something in common, ascending. ``wanted`` leaves only those pairs, given as
    ascending i * (raters of the other side) + j."""
    width = len(two.id)
    code, other = _codes(one.over, two.over)
    order, first, found = _lookup(code, other)
    rater, value = np.repeat(np.arange(width), two.size)[order], two.value[order]
    until = np.concatenate(([0], np.cumsum(found)))[np.concatenate(([0], one.end))]
    start = 0
    while width and start < len(one.id):
        # A rater shares at most all ratings of the other side, so whole ones fit.
        stop = max(start + 1, int(np.searchsorted(until, until[start] + HELD, "right")) - 1)
        if wanted is not None:
            stop = min(stop, start + 1 + 16 * HELD // width)
        part = slice(one.end[start] - one.size[start], one.end[stop - 1])
        n = found[part]
        at = _places(first[part], n)
        keys = np.repeat(np.repeat(np.arange(stop - start) * width, one.size[start:stop]), n) + rater[at]
        x, y = np.repeat(one.value[part], n), value[at]
        if wanted is not None:
            low, high = np.searchsorted(wanted, (start * width, stop * width))
            needed = np.zeros((stop - start) * width, bool)
            needed[wanted[low:high] - start * width] = True
            needed = needed[keys]
            keys, x, y = keys[needed], x[needed], y[needed]
        if len(keys):
            order = np.argsort(keys)
            keys, x, y = keys[order], x[order], y[order]
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            count = np.diff(new, append=len(keys))
            sums = [np.add.reduceat(v, new) for v in (x, y, x * y, x * x, y * y)]
            yield keys[new] // width + start, keys[new] % width, count, _weights(count, *sums)
        start = stop


def _sides(batches: Iterator[pa.RecordBatch]) -> list[pa.Table]:
    rows = pa.Table.from_batches(list(batches))
    return [rows.filter(pc.equal(rows.column("side"), side)) for side in (0, 1)]


def _weights_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    left, right = _sides(batches)
    one, two = _Raters(left), _Raters(right)
    for i, j, n, weight in _shared_ratings(one, two):
        pairs = pa.RecordBatch.from_pydict({"a": one.id.take(pa.array(i)), "b": two.id.take(pa.array(j)), "n_common": n, "weight": weight})
        if left.column("i")[0] == left.column("j")[0]:  # a part meets itself
            pairs = pairs.filter(pc.less(pairs.column("a"), pairs.column("b")))
        yield pairs


def _raters(train: DataFrame, key: str, over: str) -> DataFrame:
    """``id, ratings``: one row per rater."""
    rating = F.struct(F.col(over).alias("o"), F.col("rating").cast("double").alias("r"))
    known = train.where(F.col(key).isNotNull() & F.col(over).isNotNull())
    return stored(known.groupBy(F.col(key).alias("id")).agg(F.collect_list(rating).alias("ratings")))


def parts_for(n_ratings: int) -> int:
    return max(LEAST_PARTS, -(-n_ratings // PART))


def _parts(raters: DataFrame) -> int:
    return parts_for(raters.agg(F.sum(F.size("ratings"))).first()[0] or 0)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _meetings(one: DataFrame, two: DataFrame, n: int) -> GroupedData:
    """Both sides grouped by part ``i`` of one and ``j`` of the other. The rows are few for
    the work they make, so ``n`` groups are spread over more tasks than their size asks for."""
    return one.unionByName(two).repartition(2 * n, "i", "j").groupBy("i", "j")


def pearson_all_pairs(train: DataFrame, by: str = "user") -> DataFrame:
    """Weights of every pair of users (by='user') or items (by='item') that
    co-rated something: ``a, b, n_common, weight`` with a < b."""
    key, over = ("user_id", "item_id") if by == "user" else ("item_id", "user_id")
    raters = _raters(train, key, over)
    parts = _parts(raters)
    one = raters.select("id", "ratings", F.lit(0).alias("side"), _part(parts).alias("i")).withColumn("j", F.explode(F.sequence("i", F.lit(parts - 1))))
    two = raters.select("id", "ratings", F.lit(1).alias("side"), _part(parts).alias("j")).withColumn("i", F.explode(F.sequence(F.lit(0), "j")))
    kind = raters.schema["id"].dataType.simpleString()
    pairs = _meetings(one, two, parts * parts).applyInArrow(_weights_in_task, f"a {kind}, b {kind}, n_common long, weight double")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n_common", "weight")


def pearson_for_pairs(train: DataFrame, pairs: DataFrame, by: str = "user") -> DataFrame:
    """Weights of the given ordered pairs ``a, b`` only (either order).

    The pairs are matched to a's ratings, then to b's ratings of the same
    co-rating key, so only needed pairs are ever expanded."""
    key, over = ("user_id", "item_id") if by == "user" else ("item_id", "user_id")
    a_rows = train.select(F.col(key).alias("a"), F.col(over).alias("o"), F.col("rating").alias("x"))
    b_rows = train.select(F.col(key).alias("b"), F.col(over).alias("o"), F.col("rating").alias("y"))
    expanded = pairs.select("a", "b").distinct().join(a_rows, "a").join(b_rows, ["b", "o"])
    return _sums(expanded, ["a", "b"]).select("a", "b", "n_common", _pearson_from_sums().alias("weight"))


def clamp(c: Column, low: float = 1.0, high: float = 5.0) -> Column:
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


# ---------------------------------------------------------------- user-based


def _candidates_in_task(batches: Iterator[pa.RecordBatch], fits: Callable) -> Iterator[pa.RecordBatch]:
    left, right = _sides(batches)
    one, two = _Raters(left), _Raters(right)
    items = left.column("targets").combine_chunks()
    wanted, rated = _codes(items.flatten(), two.over)
    order, first, n = _lookup(wanted, rated)
    at = order[_places(first, n)]
    target = np.repeat(np.arange(len(wanted)), n)
    user = np.repeat(np.arange(len(one.id)), items.value_lengths().to_numpy())[target]
    other = np.repeat(np.arange(len(two.id)), two.size)[at]
    good = fits(two.id.take(pa.array(other)), one.id.take(pa.array(user))).to_numpy(zero_copy_only=False)
    at, target, user, other = at[good], target[good], user[good], other[good]
    pairs, pair = np.unique(user * len(two.id) + other, return_inverse=True)
    weights = np.zeros(len(pairs))
    for i, j, _, weight in _shared_ratings(one, two, pairs):
        weights[np.searchsorted(pairs, i * len(two.id) + j)] = weight
    columns = [one.id.take(pa.array(user)), items.flatten().take(pa.array(target)), two.id.take(pa.array(other)), two.rating.take(pa.array(at)), weights[pair]]
    yield from pa.table(dict(zip(("user_id", "item_id", "v", "r_vi", "weight"), columns))).to_batches(max_chunksize=HELD)


def user_candidates(train: DataFrame, targets: DataFrame, higher_only: bool = False) -> DataFrame:
    """For each target (u, i): every other user v with a training rating of
    i, with r(v, i) and w(u, v) (0 if the pair co-rated nothing).
    ``higher_only`` keeps v > u."""
    raters = _raters(train, "user_id", "item_id")
    wanted = targets.where("user_id IS NOT NULL").groupBy(F.col("user_id").alias("id")).agg(F.collect_list("item_id").alias("targets"))
    none = F.array().cast(raters.schema["ratings"].dataType)
    users = stored(wanted.join(raters, "id", "left").withColumn("ratings", F.coalesce("ratings", none)))
    rows, columns = _parts(users), _parts(raters)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one = users.select("id", "ratings", "targets", F.lit(0).alias("side"), _part(rows).alias("i"), each(columns).alias("j"))
    two = raters.select("id", "ratings", F.lit(None).cast(users.schema["targets"].dataType).alias("targets"), F.lit(1).alias("side"), each(rows).alias("i"), _part(columns).alias("j"))
    fits = pc.greater if higher_only else pc.not_equal

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _candidates_in_task(batches, fits)

    user, item = (train.schema[c].dataType.simpleString() for c in ("user_id", "item_id"))
    return _meetings(one, two, rows * columns).applyInArrow(candidates, f"user_id {user}, item_id {item}, v {user}, r_vi double, weight double")


def _with_loo_mean(df: DataFrame, train: DataFrame, v: str) -> DataFrame:
    """Add the mean of the other ratings of user ``v``, who rated the item."""
    loo = leave_one_out_means(train).select(F.col("user_id").alias(v), "item_id", "loo_mean")
    return df.join(loo, [v, "item_id"])


def top_user_neighbours(train: DataFrame, targets: DataFrame, k: int = 7) -> DataFrame:
    """Up to k neighbours per target with non-zero weight, ranked by |w|
    (rounded to 9 places) descending, then neighbour descending."""
    cands = user_candidates(train, targets).where(F.col("weight") != 0)
    w = Window.partitionBy("user_id", "item_id").orderBy(
        F.desc(F.round(F.abs("weight"), TIE_DIGITS)), F.desc("v")
    )
    top = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return _with_loo_mean(top, train, "v").select(
        "user_id",
        "item_id",
        F.col("rank").cast("int"),
        F.col("v").alias("neighbour_id"),
        "weight",
        F.col("r_vi").alias("neighbour_rating"),
        "loo_mean",
    )


def _fallback_user_based(df: DataFrame, train: DataFrame) -> DataFrame:
    """Attach user mean, item mean and the global mean, each missing mean
    replaced by the global mean, and the fallback 0.4*item + 0.6*user."""
    g = train.agg(F.avg("rating").alias("g")).collect()[0]["g"]
    gm = F.lit(g if g is not None else 0.0)
    out = (
        df.join(user_stats(train).select("user_id", "user_mean"), "user_id", "left")
        .join(item_stats(train).select("item_id", "item_mean"), "item_id", "left")
        .withColumn("user_mean", F.coalesce("user_mean", gm))
        .withColumn("item_mean", F.coalesce("item_mean", gm))
    )
    return out.withColumn("fallback", F.lit(0.4) * F.col("item_mean") + F.lit(0.6) * F.col("user_mean"))


def predict_user_based(train: DataFrame, targets: DataFrame, k: int = 7) -> DataFrame:
    """``mean(u) + sum w*(r(v,i) - loo(v,i)) / sum |w|`` over the top-k
    neighbours; clamped to [1, 5]; no neighbours falls back to
    0.4*item mean + 0.6*user mean."""
    top = top_user_neighbours(train, targets, k)
    raw = top.groupBy("user_id", "item_id").agg(
        (F.sum(F.col("weight") * (F.col("neighbour_rating") - F.col("loo_mean"))) / F.sum(F.abs("weight"))).alias("dev")
    )
    df = _fallback_user_based(targets.join(raw, ["user_id", "item_id"], "left"), train)
    pred = F.when(F.col("dev").isNull(), F.col("fallback")).otherwise(clamp(F.col("user_mean") + F.col("dev")))
    return df.select("user_id", "item_id", "rating", pred.alias("prediction"))


def compat_bound(raw: Column, fallback: Column) -> Column:
    """Compatibility bounding: a raw value below 0 becomes 1 and
    above 4.8 becomes 5; every raw value from 0 to 4.8, and a missing one, is
    replaced by the fallback, itself bounded (below 0 to 1, above 5 to 5)."""
    r = F.round(raw, TIE_DIGITS)
    fb = F.when(fallback < 0, F.lit(1.0)).when(fallback > 5, F.lit(5.0)).otherwise(fallback)
    return (
        F.when(raw.isNull(), fb)
        .when(r < 0, F.lit(1.0))
        .when(r > 4.8, F.lit(5.0))
        .otherwise(fb)
    )


def predict_user_based_compat(train: DataFrame, targets: DataFrame, k: int = 7) -> DataFrame:
    """User-based prediction under the compatibility rule set: only users
    with a higher ID are neighbours; the weighted sum is used only with more
    than k candidates, otherwise the user's mean; every neighbour is centred
    on the leave-one-out mean of the highest-ID candidate; neighbours with
    equal weight all take the rating of the highest-ID one among them; and
    the discard-and-fallback bounding of ``compat_bound``."""
    cands = user_candidates(train, targets, higher_only=True).where(F.col("weight") != 0)
    per_target = Window.partitionBy("user_id", "item_id")
    wkey = F.round(F.col("weight"), TIE_DIGITS)
    cands = (
        cands.withColumn("n_cands", F.count(F.lit(1)).over(per_target))
        .withColumn("highest", F.max("v").over(per_target))
        .withColumn("tie_rating", F.max_by("r_vi", "v").over(Window.partitionBy("user_id", "item_id", wkey)))
    )
    ranked = cands.withColumn(
        "rank",
        F.row_number().over(per_target.orderBy(F.desc(F.round(F.abs("weight"), TIE_DIGITS)), F.desc("v"))),
    ).where(F.col("rank") <= k)
    agg = _with_loo_mean(ranked, train, "highest").groupBy("user_id", "item_id").agg(
        F.max("n_cands").alias("n_cands"),
        (F.sum(F.col("weight") * (F.col("tie_rating") - F.col("loo_mean"))) / F.sum(F.abs("weight"))).alias("dev"),
    )
    df = _fallback_user_based(targets.join(agg, ["user_id", "item_id"], "left"), train)
    raw = (
        F.when(F.col("n_cands").isNull(), F.lit(None).cast("double"))
        .when(F.col("n_cands") > k, F.col("user_mean") + F.col("dev"))
        .otherwise(F.col("user_mean"))
    )
    return df.select("user_id", "item_id", "rating", compat_bound(raw, F.col("fallback")).alias("prediction"))


# ---------------------------------------------------------------- item-based


def both_directions(pairs: DataFrame) -> DataFrame:
    """``a, b`` pairs mirrored so each item finds all its partners."""
    p = pairs.select("a", "b")
    return p.unionByName(p.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def item_based_raw(train: DataFrame, targets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``sum w(i,j) r(u,j) / sum |w(i,j)|`` over every partner j of i that
    u rated; NULL with no such j or a zero denominator."""
    partners = both_directions(pairs).select(F.col("a").alias("item_id"), F.col("b").alias("j"))
    rated = train.select("user_id", F.col("item_id").alias("j"), F.col("rating").alias("r_uj"))
    terms = targets.select("user_id", "item_id").join(partners, "item_id").join(rated, ["user_id", "j"])
    weights = pearson_for_pairs(
        train, terms.select(F.col("item_id").alias("a"), F.col("j").alias("b")), "item"
    ).select(F.col("a").alias("item_id"), F.col("b").alias("j"), "weight")
    with_w = terms.join(weights, ["item_id", "j"], "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    return with_w.groupBy("user_id", "item_id").agg(
        F.try_divide(F.sum(F.col("weight") * F.col("r_uj")), F.sum(F.abs("weight"))).alias("raw")
    )


def _item_fallback(df: DataFrame, train: DataFrame) -> DataFrame:
    g = train.agg(F.avg("rating").alias("g")).collect()[0]["g"]
    gm = F.lit(g if g is not None else 0.0)
    return df.join(item_stats(train).select("item_id", "item_mean"), "item_id", "left").withColumn(
        "fallback", F.coalesce("item_mean", gm)
    )


def predict_item_based(train: DataFrame, targets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Item-based prediction clamped to [1, 5]; a missing value falls back
    to the item's training mean, else the global mean."""
    raw = item_based_raw(train, targets, pairs)
    df = _item_fallback(targets.join(raw, ["user_id", "item_id"], "left"), train)
    pred = F.when(F.col("raw").isNull(), F.col("fallback")).otherwise(clamp(F.col("raw")))
    return df.select("user_id", "item_id", "rating", pred.alias("prediction"))


def predict_item_based_compat(train: DataFrame, targets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Item-based prediction with the discard-and-fallback bounding."""
    raw = item_based_raw(train, targets, pairs)
    df = _item_fallback(targets.join(raw, ["user_id", "item_id"], "left"), train)
    return df.select("user_id", "item_id", "rating", compat_bound(F.col("raw"), F.col("fallback")).alias("prediction"))


# ---------------------------------------------------------------- ALS


def fit_factors(
    train: DataFrame, rank: int = 3, iterations: int = 10, reg: float = 0.5, seed: int = 1, checkpoint_interval: int = 5
) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Explicit-feedback ALS on dense 32-bit indices, with the tables that map user_id to
    uidx and item_id to iidx."""
    users = global_rank(train.select("user_id").distinct(), [F.col("user_id")], "uidx", start=0)
    items = global_rank(train.select("item_id").distinct(), [F.col("item_id")], "iidx", start=0)
    indexed = train.join(users, "user_id").join(items, "item_id").select(
        F.col("uidx").cast("int"), F.col("iidx").cast("int"), "rating"
    )
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        seed=seed,
        userCol="uidx",
        itemCol="iidx",
        ratingCol="rating",
        coldStartStrategy="drop",
        checkpointInterval=checkpoint_interval,
    )
    return als.fit(indexed), users, items


def predict_als(train: DataFrame, targets: DataFrame, **settings: float) -> DataFrame:
    """Predict targets with ``fit_factors``; those whose user or item has no
    training rows are dropped. ``raw`` is the model's score."""
    model, users, items = fit_factors(train, **settings)
    tgt = targets.join(users, "user_id").join(items, "item_id").select(
        "user_id", "item_id", "rating", F.col("uidx").cast("int"), F.col("iidx").cast("int")
    )
    return model.transform(tgt).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("double").alias("raw")
    )


def recommend_items(train: DataFrame, k: int = 10, **settings: float) -> DataFrame:
    """The ``k`` items with the highest predicted rating among those that a user has not
    rated: user_id, rank (from 1), item_id and score. Ties go to the smaller item_id; users
    with fewer such items get them all."""
    model, users, items = fit_factors(train, **settings)
    rated = train.join(users, "user_id").join(items, "item_id").select(F.col("uidx").alias("user"), F.col("iidx").alias("item"))
    best = top_products(model.userFactors, model.itemFactors, rated, k)
    named = best.join(users, F.col("user") == F.col("uidx")).join(items, F.col("item") == F.col("iidx"))
    return named.select("user_id", F.col("rank").cast("int"), "item_id", "score")


def rescale(predictions: DataFrame, top: float = 5.0) -> DataFrame:
    """``top * (raw - min) / (max - min)`` over all rows; NULL when every raw
    score is equal. The two extremes are scalars taken to the driver."""
    ext = predictions.agg(F.min("raw").alias("lo"), F.max("raw").alias("hi")).collect()[0]
    lo, hi = ext["lo"], ext["hi"]
    if lo is None or hi is None or hi == lo:
        pred = F.lit(None).cast("double")
    else:
        pred = F.lit(top) * (F.col("raw") - F.lit(lo)) / F.lit(hi - lo)
    return predictions.select("user_id", "item_id", "rating", pred.alias("prediction"))
