"""Set-similarity search between items, each item being the set of users
who rated it (rating values ignored).

Inputs are membership DataFrames ``sid, elem`` (set id, element), one row per
distinct membership. Outputs are pairs ``a < b``.

* Exact search above a threshold deals the sets to parts and counts the shared
  elements of every two parts in one task, so only the pairs that reach the
  threshold leave it. Where elements are so common that counting would not end,
  prefix filtering (Bayardo et al. 2007) comes first: elements are ordered rarest
  first, and two sets that reach the threshold must share an element among the
  first few of either set, so a very common element creates no candidates; each
  candidate is then verified exactly.
* Min-hash signatures and band matching find candidates for Jaccard search.
* Random-hyperplane signatures with sorted-permutation neighbour search
  (Charikar 2002; Ravichandran et al. 2005) find candidates for cosine search.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.relational import dense_index
from affinity.operators.scale import checkpoint, global_rank, hot_keys, split_hot_join, stored

EPS = 1e-9

# Default min-hash functions (a, b) of h(x) = (a * x + b) mod m over dense
# user indices x, m being the number of users: h1 = 3x + 13, h2 = 7x + 11.
MINHASH_COEFFICIENTS = ((3, 13), (7, 11))

# The memberships in one part of the sets, the least number of parts, and the
# shared elements that are counted at a time. Every set is copied once for each part, so
# parts are as large as a task can hold twice: then the copies grow with the input alone
# until there are more than the least number of parts.
PART = 4_000_000
LEAST_PARTS = 6
COUNTED = 2_000_000
# With more co-members than this per membership, prefix filtering comes first.
CROWDED = 10_000


def memberships(df: DataFrame, set_col: str, elem_col: str) -> DataFrame:
    """Distinct (sid, elem) rows."""
    return df.select(F.col(set_col).alias("sid"), F.col(elem_col).alias("elem")).distinct()


def set_sizes(mem: DataFrame) -> DataFrame:
    return stored(mem.groupBy("sid").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- counting


def packed_sets(mem: DataFrame) -> DataFrame:
    """``sid, n, elems``: one row per set with its size and its elements."""
    return stored(
        mem.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.count(F.lit(1)).alias("n"), F.collect_list("elem").alias("elems"))
    )


def _shared_elements(
    sizes: np.ndarray, elems: np.ndarray, other_sizes: np.ndarray, other_elems: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """How many elements each set shares with each of the others, as (set, other,
    count) of those that share any. At most about ``COUNTED`` are held at a time."""
    width = len(other_sizes)
    order = np.argsort(other_elems, kind="stable")
    holders = np.repeat(np.arange(width), other_sizes)[order]
    held = np.bincount(other_elems, minlength=elems.max(initial=-1) + 1)
    first, found = (np.cumsum(held) - held)[elems], held[elems]
    row, until = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(found)
    start, rest, rest_counts = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    while start < len(elems):
        done = until[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(until, done + COUNTED, "right")))
        n = found[start:stop]
        at = np.repeat(first[start:stop] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        keys = np.sort(np.repeat(row[start:stop] * width, n) + holders[at])
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[new], np.diff(new, append=len(keys))
        if len(rest):  # of a set that was begun before
            keys, into = np.unique(np.concatenate((rest, keys)), return_inverse=True)
            counts = np.bincount(into, np.concatenate((rest_counts, counts))).astype(np.int64)
        whole = len(keys)
        if stop < len(elems) and row[stop] == row[stop - 1]:
            whole = np.searchsorted(keys, row[stop] * width)
        rest, rest_counts = keys[whole:], counts[whole:]
        yield keys[:whole] // width, keys[:whole] % width, counts[:whole]
        start = stop


def _meet(left: DataFrame, right: DataFrame, by: list[str], enough: Callable, within: int | None = None) -> DataFrame:
    """Pairs ``a, b, n_shared, n_a, n_b`` of a set on the left and one on the right with
    the same ``by``, whose number of shared elements is ``enough(n_shared, n_a, n_b)``.
    The right one's ``place`` is the later one, by at most ``within``; sets in the same
    place meet once."""
    kind = left.schema["sid"].dataType.simpleString()

    def count(one: pa.Table, two: pa.Table) -> pa.Table:
        sid, n, place, lists = ([t.column(p + c).combine_chunks() for p, t in zip(("", "r_"), (one, two))] for c in ("sid", "n", "place", "elems"))
        n, place = [x.to_numpy() for x in n], [x.to_numpy() for x in place]
        sizes = [pc.list_value_length(x).to_numpy() for x in lists]
        codes = pa.concat_arrays([x.flatten() for x in lists]).dictionary_encode().indices.to_numpy()
        cut, found = sizes[0].sum(), []
        for a, b, shared in _shared_elements(sizes[0], codes[:cut], sizes[1], codes[cut:]):
            apart = place[1][b] - place[0][a]
            good = (apart >= 0) & enough(shared, n[0][a], n[1][b])
            if within is not None:
                good &= apart <= within
            a, b, shared, apart = a[good], b[good], shared[good], apart[good]
            once = (apart > 0) | pc.less(sid[0].take(pa.array(a)), sid[1].take(pa.array(b))).to_numpy(zero_copy_only=False)
            found.append((a[once], b[once], shared[once]))
        a, b, shared = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        columns = [sid[0].take(pa.array(a)), sid[1].take(pa.array(b)), shared, n[0][a], n[1][b]]
        return pa.table(dict(zip(("l", "r", "n_shared", "n_l", "n_r"), columns)))

    right = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    met = left.groupBy(*by).cogroup(right.groupBy(*[f"r_{c}" for c in by])).applyInArrow(count, f"l {kind}, r {kind}, n_shared long, n_l long, n_r long")
    ordered = F.col("l") < F.col("r")
    return met.select(
        F.least("l", "r").alias("a"), F.greatest("l", "r").alias("b"), "n_shared",
        F.when(ordered, F.col("n_l")).otherwise(F.col("n_r")).alias("n_a"),
        F.when(ordered, F.col("n_r")).otherwise(F.col("n_l")).alias("n_b"),
    )


def crowded(mem: DataFrame) -> bool:
    """Whether the sets' elements are too common to count all that they share."""
    held = mem.groupBy("elem").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total, pairs = held.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    return bool(total) and pairs / total > CROWDED


def parts_for(n_memberships: int) -> int:
    return max(LEAST_PARTS, -(-n_memberships // PART))


def sets_sharing(mem: DataFrame, enough: Callable) -> DataFrame:
    """Every pair a < b with an element in common whose number of shared elements is
    ``enough(n_shared, n_a, n_b)``: ``a, b, n_shared, n_a, n_b``."""
    sets = packed_sets(mem)
    parts = parts_for(sets.agg(F.sum("n")).first()[0] or 0)
    dealt = sets.withColumn("place", F.pmod(F.xxhash64("sid"), F.lit(parts)).cast("int"))
    left = dealt.withColumn("i", F.col("place")).withColumn("j", F.explode(F.sequence("place", F.lit(parts - 1))))
    right = dealt.withColumn("j", F.col("place")).withColumn("i", F.explode(F.sequence(F.lit(0), "place")))
    return _meet(left, right, ["i", "j"], enough)


# ---------------------------------------------------------------- verification


def overlap_counts(mem: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact shared-element counts for candidate pairs ``a, b`` (a < b).

    Each pair is expanded over the elements of its smaller set and matched
    against the memberships of the other set with an equi-join on (set,
    element), so a very large set paired with small ones costs only the
    small sets' sizes."""
    sizes = set_sizes(mem)
    sized = _with_sizes(pairs.select("a", "b"), sizes)
    oriented = sized.select(
        "a",
        "b",
        F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(F.col("b")).alias("_small"),
        F.when(F.col("n_a") <= F.col("n_b"), F.col("b")).otherwise(F.col("a")).alias("_large"),
    )
    left = oriented.join(mem.select(F.col("sid").alias("_small"), "elem"), "_small")
    right = mem.select(F.col("sid").alias("_large"), "elem")
    return left.join(right, ["_large", "elem"]).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_shared")
    )


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    return pairs.join(
        sizes.select(F.col("sid").alias("a"), F.col("n").alias("n_a")), "a"
    ).join(sizes.select(F.col("sid").alias("b"), F.col("n").alias("n_b")), "b")


# ---------------------------------------------------------------- prefix filter


def _ranked_elements(mem: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Memberships with each set's elements ordered rarest first
    (element frequency, then element), as position ``pos`` 1..n.

    Elements get one global rank (a distributed sort), ranks are cut into
    buckets of ``bucket_width``, and a set's position is the count of its
    elements in earlier buckets plus the order inside the bucket. Every
    window therefore holds at most ``bucket_width`` rows, or one row per
    bucket, so a very large set is not sorted by a single task."""
    freq = mem.groupBy("elem").agg(F.count(F.lit(1)).alias("freq"))
    order = global_rank(freq, [F.col("freq"), F.col("elem")], rank_col="g").select("elem", "g")
    ranked = mem.join(order, "elem").withColumn("bkt", F.floor((F.col("g") - 1) / F.lit(bucket_width)))
    counts = ranked.groupBy("sid", "bkt").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("sid").orderBy("bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("sid", "bkt", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("sid", "bkt").orderBy("g")
    return (
        ranked.join(offsets, ["sid", "bkt"])
        .withColumn("pos", F.col("_before") + F.row_number().over(inside))
        .drop("bkt", "_before", "g")
    )


def prefix_candidates(mem: DataFrame, min_overlap: Column, max_ratio: float | None = None) -> DataFrame:
    """Pairs a < b sharing an element within both sets' prefixes.

    ``min_overlap`` is an expression of ``n`` (the set size) giving the least
    overlap any qualifying pair can have with that set; the prefix holds
    ``n - min_overlap + 1`` elements. ``max_ratio`` optionally bounds
    n_large / n_small (length filter)."""
    sizes = set_sizes(mem)
    ranked = _ranked_elements(mem).join(sizes, "sid")
    prefix = ranked.where(
        (min_overlap >= 1) & (F.col("pos") <= F.col("n") - min_overlap + F.lit(1))
    ).select("sid", "elem", "n")
    prefix = checkpoint(prefix)
    left = prefix.select(F.col("sid").alias("a"), "elem", F.col("n").alias("n_a"))
    right = prefix.select(F.col("sid").alias("b"), "elem", F.col("n").alias("n_b"))
    cond = F.col("a") < F.col("b")
    if max_ratio is not None:
        cond = cond & (
            F.greatest("n_a", "n_b") <= F.least("n_a", "n_b") * F.lit(max_ratio) + F.lit(EPS)
        )
    joined = split_hot_join(left, right, "elem", "a", hot_keys(prefix, "elem"))
    return joined.where(cond).select("a", "b").distinct()


def jaccard_pairs(mem: DataFrame, threshold: float) -> DataFrame:
    """Every pair a < b with Jaccard >= threshold (exact):
    ``a, b, n_shared, n_union, similarity``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    t = F.lit(threshold)
    # J >= t implies overlap >= t * |x| for either set.
    if crowded(mem):
        min_overlap = F.ceil(F.col("n") * t - F.lit(EPS))
        cands = prefix_candidates(mem, min_overlap, max_ratio=1.0 / threshold)
        scored = _with_sizes(overlap_counts(mem, cands), set_sizes(mem))
    else:
        scored = sets_sharing(mem, lambda shared, n_a, n_b: shared >= threshold * (n_a + n_b - shared) - EPS)
    return (
        scored.withColumn("n_union", F.col("n_a") + F.col("n_b") - F.col("n_shared"))
        .withColumn("similarity", F.col("n_shared") / F.col("n_union"))
        .where(F.col("similarity") >= t)
        .select("a", "b", "n_shared", "n_union", "similarity")
    )


def _reaches_cosine(threshold: float) -> Callable:
    return lambda shared, n_a, n_b: shared >= threshold * np.sqrt(n_a * n_b.astype(float)) - EPS


def cosine_pairs(mem: DataFrame, threshold: float) -> DataFrame:
    """Every pair a < b of binary vectors with cosine >= threshold (exact):
    ``a, b, n_shared, similarity``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    t = F.lit(threshold)
    # cos >= t implies |y| >= t^2 |x| and overlap >= t^2 * |x|.
    if crowded(mem):
        min_overlap = F.ceil(F.col("n") * t * t - F.lit(EPS))
        cands = prefix_candidates(mem, min_overlap, max_ratio=1.0 / (threshold * threshold))
        scored = _with_sizes(overlap_counts(mem, cands), set_sizes(mem))
    else:
        scored = sets_sharing(mem, _reaches_cosine(threshold))
    return (
        scored.withColumn("similarity", F.col("n_shared") / F.sqrt(F.col("n_a") * F.col("n_b")))
        .where(F.col("similarity") >= t)
        .select("a", "b", "n_shared", "similarity")
    )


def cooccurrence_counts(mem: DataFrame) -> DataFrame:
    """Shared-element counts of every pair of sets with at least one shared
    element (a < b). The work is the sum over elements of their squared set
    counts, which is the size of the answer's support."""
    mem = checkpoint(mem)
    left = mem.select(F.col("sid").alias("a"), "elem")
    right = mem.select(F.col("sid").alias("b"), "elem")
    joined = split_hot_join(left, right, "elem", "a", hot_keys(mem, "elem"))
    return joined.where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared"))


def top_jaccard_neighbours(mem: DataFrame, k: int = 10) -> DataFrame:
    """For each set, its k most similar sets by Jaccard among those sharing
    an element; ties by the smaller neighbour. ``sid, rank, neighbour,
    similarity``."""
    sizes = set_sizes(mem)
    scored = _with_sizes(cooccurrence_counts(mem), sizes).withColumn(
        "similarity", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    )
    both = scored.select(F.col("a").alias("sid"), F.col("b").alias("neighbour"), "similarity").unionByName(
        scored.select(F.col("b").alias("sid"), F.col("a").alias("neighbour"), "similarity")
    )
    w = Window.partitionBy("sid").orderBy(F.desc("similarity"), F.asc("neighbour"))
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sid", F.col("rank").cast("int"), "neighbour", "similarity")
    )


# ---------------------------------------------------------------- min-hash


def minhash_signatures(
    mem: DataFrame, coefficients=MINHASH_COEFFICIENTS, modulus: int | None = None
) -> DataFrame:
    """Per set, ``h_k = min over elements x of (a_k * x' + b_k) mod m`` where
    x' is the element's dense index 0..m-1 and m the element count.
    Returns ``sid, signature array<long>`` plus ``h1, h2, ...`` columns."""
    idx = dense_index(mem, "elem", "x").select(F.col("id").alias("elem"), "x")
    m = modulus if modulus is not None else idx.count()
    m = max(int(m), 1)
    hashed = mem.join(idx, "elem")
    aggs = [
        F.min(F.pmod(F.lit(a) * F.col("x") + F.lit(b), F.lit(m))).alias(f"h{i + 1}")
        for i, (a, b) in enumerate(coefficients)
    ]
    sig = hashed.groupBy("sid").agg(*aggs)
    names = [f"h{i + 1}" for i in range(len(coefficients))]
    return sig.withColumn("signature", F.array(*names))


def raw_minhash_signatures(mem: DataFrame, prime: int, coefficients: list[tuple[int, int]]) -> DataFrame:
    """Per set, ``min over raw 64-bit elements x of (a_k * x + c_k) mod p``,
    evaluated exactly in 38-digit decimals so nothing overflows."""
    dec = "decimal(38,0)"
    x = F.col("elem").cast(dec)
    aggs = [
        F.min(F.pmod(F.lit(a).cast(dec) * x + F.lit(c).cast(dec), F.lit(prime).cast(dec)).cast("long")).alias(f"h{i}")
        for i, (a, c) in enumerate(coefficients)
    ]
    sig = mem.groupBy("sid").agg(*aggs)
    return sig.select("sid", F.array(*[f"h{i}" for i in range(len(coefficients))]).alias("signature"))


def band_candidates(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """Pairs a < b whose signatures agree on all ``rows`` values of at least
    one of ``bands`` bands; ``band_match`` is the first such band (1-based)."""
    banded = signatures.select(
        "sid",
        F.posexplode(
            F.array(*[F.slice("signature", j * rows + 1, rows) for j in range(bands)])
        ).alias("band", "bucket"),
    )
    # One exact string key per (band, bucket) so hot buckets can be split.
    bucket_key = F.concat_ws(":", F.col("band").cast("string"), F.array_join(F.col("bucket"), ","))
    banded = checkpoint(banded.select("sid", "band", bucket_key.alias("_bb")))
    left = banded.select(F.col("sid").alias("a"), "band", "_bb")
    right = banded.select(F.col("sid").alias("b"), "_bb")
    return (
        split_hot_join(left, right, "_bb", "a", hot_keys(banded, "_bb"))
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg((F.min("band") + F.lit(1)).cast("int").alias("band_match"))
    )


def verify_jaccard(mem: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Exact Jaccard of candidate pairs, keeping those >= threshold. It is at most the
    smaller size over the larger, so only pairs of like sizes are compared."""
    sizes = set_sizes(mem)
    alike = F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= F.lit(threshold - EPS)
    pairs = _with_sizes(pairs.select("a", "b").distinct(), sizes).where(alike)
    scored = _with_sizes(overlap_counts(mem, pairs), sizes)
    return (
        scored.withColumn(
            "similarity", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
        )
        .where(F.col("similarity") >= F.lit(threshold))
        .select("a", "b", "similarity")
    )


def random_coefficients(n: int, prime: int, seed: int = 7) -> list[tuple[int, int]]:
    """``n`` hash coefficient pairs (a in 1..p-1, c in 0..p-1) from a seed."""
    rng = random.Random(seed)
    return [(rng.randrange(1, prime), rng.randrange(0, prime)) for _ in range(n)]


# ---------------------------------------------------------------- cosine LSH


def hyperplane_signatures(mem: DataFrame, bits: int = 50, seed: int = 17) -> DataFrame:
    """Random-hyperplane bit signature of each set's 0/1 vector: bit j is
    set when the sum over its elements of a pseudo-random +-1 (a hash of
    seed, j and the element) is positive. Packed into a long (bits <= 62)."""
    if not 1 <= bits <= 62:
        raise ValueError("bits must be in 1..62")
    # Dealt by set first, so that its bits are summed where its elements are.
    per_bit = mem.repartition("sid").select("sid", "elem", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("bit"))
    sign = F.when(F.xxhash64(F.lit(seed), "bit", "elem") >= 0, F.lit(1)).otherwise(F.lit(-1))
    dots = per_bit.groupBy("sid", "bit").agg(F.sum(sign).alias("dot"))
    return dots.groupBy("sid").agg(
        F.sum(
            F.when(F.col("dot") > 0, F.expr("shiftleft(CAST(1 AS BIGINT), bit)")).otherwise(F.lit(0).cast("long"))
        ).alias("sig")
    )


def _permuted(sig: Column, perm: list[int]) -> Column:
    terms = [
        F.shiftleft(F.shiftright(sig, j).bitwiseAND(F.lit(1).cast("long")), p)
        for j, p in enumerate(perm)
    ]
    out = terms[0]
    for t in terms[1:]:
        out = out.bitwiseOR(t)
    return out


def sorted_neighbour_pairs(
    mem: DataFrame, signatures: DataFrame, threshold: float, bits: int = 50, neighbours: int = 200, permutations: int = 9, seed: int = 23
) -> DataFrame:
    """Pairs a < b with cosine >= threshold that lie within ``neighbours`` positions of
    each other in the order of signatures under some random bit permutation.

    All permutations are ranked in one distributed global sort on
    (permutation, permuted signature, item); items are grouped into blocks of
    ``neighbours`` consecutive ranks. Each block meets itself and the next block of
    the same permutation together with the elements of its sets, so a task holds
    three blocks, and only pairs that reach the threshold leave it."""
    rng = random.Random(seed)
    perms = []
    for _ in range(permutations):
        perm = list(range(bits))
        rng.shuffle(perm)
        perms.append(perm)
    keyed = signatures.select(
        "sid",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("perm"), _permuted(F.col("sig"), perm).alias("key")) for i, perm in enumerate(perms)])
        ).alias("pk"),
    ).select("sid", "pk.perm", "pk.key")
    ranked = global_rank(keyed, [F.col("perm"), F.col("key"), F.col("sid")], rank_col="place").select(
        "sid", "perm", "place", F.floor(F.col("place") / F.lit(neighbours)).alias("blk")
    )
    left = ranked.join(packed_sets(mem), "sid")
    right = left.withColumn("blk", F.explode(F.array(F.col("blk"), F.col("blk") - F.lit(1))))
    near = _meet(left, right, ["perm", "blk"], _reaches_cosine(threshold), neighbours)
    return (
        near.distinct()
        .withColumn("similarity", F.col("n_shared") / F.sqrt(F.col("n_a") * F.col("n_b")))
        .where(F.col("similarity") >= F.lit(threshold))
        .select("a", "b", "similarity")
    )


# ---------------------------------------------------------------- accuracy


def similar_by_hyperplanes(mem: DataFrame, threshold: float = 0.5, bits: int = 50, neighbours: int = 200, permutations: int = 9) -> DataFrame:
    """Random-hyperplane signatures, sorted-permutation neighbours, then exact
    cosine >= threshold."""
    return sorted_neighbour_pairs(mem, hyperplane_signatures(mem, bits), threshold, bits, neighbours, permutations)


def pair_metrics(found: DataFrame, truth: DataFrame) -> DataFrame:
    """tp, fp, fn, precision and recall of an unordered pair set."""
    def norm(df):
        return df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()

    f = norm(found).withColumn("_f", F.lit(True))
    t = norm(truth).withColumn("_t", F.lit(True))
    joined = f.join(t, ["a", "b"], "full_outer")
    counts = joined.agg(
        F.count_if(F.col("_f").isNotNull() & F.col("_t").isNotNull()).alias("tp"),
        F.count_if(F.col("_f").isNotNull() & F.col("_t").isNull()).alias("fp"),
        F.count_if(F.col("_f").isNull() & F.col("_t").isNotNull()).alias("fn"),
    )
    return counts.select(
        F.col("tp").cast("long"),
        F.col("fp").cast("long"),
        F.col("fn").cast("long"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )

