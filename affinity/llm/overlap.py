"""Groups of documents whose word shingles overlap (n-gram Jaccard join).

A document is the set of its distinct five-word shingles. Shingles are hashed
into groups, and the counts per group make the document a point. The coordinate
minima of two points, summed, bound the size of their sets' intersection, so an
R-tree over points rules out most pairs; the rest are verified on the sets.

Steps: (1) documents with equal sets collapse to one; (2) banded min-hashes
bring possible partners into blocks, where an R-tree search with the bound links
them to clusters; (3) each cluster's texts meet once, a second search verifies
pairs exactly, and the verified links give the connected groups. Within a block
or cluster, pairs that are already connected are not looked at again, and only
links that connect something are emitted.

No task holds a whole block or cluster (``connect``): large ones are dealt to parts,
and a few members that every part gets connect them. Only members that are still
apart from the largest group then meet the others, part by part. So a large group of
near-copies costs little more than its own size.

Two documents at the threshold of 0.75 miss every common block with a
probability of 3e-10; closer ones with less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.columns import keeps_columns
from affinity.llm.textbytes import FOLDED, flat, hash_spans, mix, small_batches, spans, whole_groups
from affinity.operators.graph import connected_components
from affinity.operators.scale import broadcast_if_small, checkpoint, numbered, stored

WORDS = 5
GROUPS = 128
BANDS, ROWS = 40, 3
#: Most points of a block, and most texts of a cluster, that one search starts from.
BLOCK, CLUSTER = 1024, 64
#: Members of a large block or cluster that all its parts get, about.
HUBS = 4
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, end to end, and their number in
    each. With fewer than five words the whole text is one shingle."""
    data, offsets = flat(texts)
    starts, ends, counts = spans(data, offsets)
    words = hash_spans(data, starts, ends, FOLDED)
    n = max(0, len(words) - WORDS + 1)
    windows = np.zeros(n, np.uint64)
    for k in range(WORDS):
        windows = (windows + words[k : k + n]) * _FOLD
    windows = mix(windows)
    sets, first = [], np.cumsum(counts) - counts
    for low, size in zip(first.tolist(), counts.tolist()):
        if size >= WORDS:
            found = np.sort(windows[low : low + size - WORDS + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        else:
            whole = np.full(min(size, 1), size, np.uint64)
            for k in range(low, low + size):
                whole = (whole ^ words[k : k + 1]) * _FOLD
            sets.append(mix(whole))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(s) for s in sets], np.int64)


def points(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Counts per group of each set. They are halved, rounded up, until they fit
    a byte; the last column holds the number of halvings."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * GROUPS + (shingles % np.uint64(GROUPS)).astype(np.int64), minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    out = np.zeros((len(sizes), GROUPS + 1), np.uint8)
    if len(sizes):
        halved = np.ceil(np.log2(np.maximum(counts.max(1), 255) / 255)).astype(np.int64)
        out[:, :GROUPS] = (counts + (1 << halved[:, None]) - 1) >> halved[:, None]
        out[:, GROUPS] = halved
    return out


def band_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One key per band and set: the hash of the band's min-hashes."""
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    keys = np.zeros((len(sizes), BANDS), np.uint64)
    if len(full):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for f, factor in enumerate(_FACTORS):
            keys[full, f // ROWS] = (keys[full, f // ROWS] + np.minimum.reduceat(short * factor, starts)) * _FOLD
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


class Links:
    """Union-find over the points of one search, with the links that joined two groups."""

    def __init__(self, groups: np.ndarray):
        self.group, self.made = groups, []

    def join(self, a: int, b: int) -> None:
        x, y = self.group[a], self.group[b]
        if x != y:
            self.group[self.group == max(x, y)] = min(x, y)
            self.made.append((a, b))


def search(vectors: np.ndarray, sizes: np.ndarray, same: Callable[[int, int], bool] | None = None, side: np.ndarray | None = None, label: np.ndarray | None = None, leaf: int = 32, fan: int = 8) -> list[tuple[int, int]]:
    """Join points with themselves through an R-tree; returns links that connect all
    pairs whose bound (and ``same``, where given) allows a similarity of 0.75.

    Points are packed into leaves by size and direction; a node keeps the largest
    coordinates and smallest size below it. Two nodes are compared further only if
    their bound allows a link and they are not one group already. Points with equal
    ``label`` are one group from the start. Unless ``side`` is 0 only pairs of
    different sides are looked at."""
    if side is not None and not side.any():
        side = None
    if len(sizes) < 2 or (side is not None and (side == side[0]).all()):
        return []
    if len(sizes) == 2 and (label is None or label[0] != label[1]):  # the usual case
        shared = np.minimum(vectors[0], vectors[1]).sum()
        return [(0, 1)] if 7 * shared >= 3 * sizes.sum() and (same is None or same(0, 1)) else []
    lean = vectors @ np.where(np.arange(vectors.shape[1]) % 2, 1, -1)
    order = np.lexsort((lean, sizes))
    vectors, sizes = vectors[order], sizes[order]
    links = Links(np.arange(len(sizes)) if label is None else np.unique(label[order], return_inverse=True)[1])
    sides = None if side is None else side[order]
    low = [np.arange(0, len(sizes), leaf)]
    boxes, least = [np.maximum.reduceat(vectors, low[0])], [np.minimum.reduceat(sizes, low[0])]
    while len(low[-1]) > 1:
        at = np.arange(0, len(low[-1]), fan)
        low.append(low[-1][at])
        boxes.append(np.maximum.reduceat(boxes[-1], at))
        least.append(np.minimum.reduceat(least[-1], at))
    span = lambda level, i: slice(low[level][i], low[level][i + 1] if i + 1 < len(low[level]) else len(sizes))
    todo = [(len(low) - 1, 0, 0)]
    while todo:
        level, i, j = todo.pop()
        a, b = span(level, i), span(level, j)
        first = links.group[a.start]
        if 7 * np.minimum(boxes[level][i], boxes[level][j]).sum() < 3 * (least[level][i] + least[level][j]) or ((links.group[a] == first).all() and (links.group[b] == first).all()):
            continue
        if level:
            below = len(low[level - 1])
            kids = lambda k: range(k * fan, min((k + 1) * fan, below))
            todo += [(level - 1, x, y) for x in kids(i) for y in kids(j) if x <= y]
            continue
        shared = np.minimum(vectors[a, None], vectors[None, b]).sum(2)
        near = 7 * shared >= 3 * (sizes[a, None] + sizes[None, b])
        near &= links.group[a, None] != links.group[None, b]
        if sides is not None:
            near &= sides[a, None] != sides[None, b]
        x, y = np.nonzero(near)
        closest = np.argsort(-shared[x, y] / (sizes[a][x] + sizes[b][y]), kind="stable")
        for p, q in zip((x[closest] + a.start).tolist(), (y[closest] + b.start).tolist()):
            if links.group[p] != links.group[q] and (same is None or same(int(order[p]), int(order[q]))):
                links.join(p, q)
    return [(int(order[p]), int(order[q])) for p, q in links.made]


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS + 1)
    return raw[:, :GROUPS].astype(np.int32) << raw[:, GROUPS:].astype(np.int32)


def _edges(pairs: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([p[0] for p in pairs], kind), pa.array([p[1] for p in pairs], kind)], ["src", "dst"])


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        shingles, sizes = shingle_sets(batch.column("text"))
        keys, vectors = band_keys(shingles, sizes), points(shingles, sizes)
        signs = signatures(shingles, sizes)
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes), pa.array(signs[0].view(np.int64)), pa.array(signs[1].view(np.int64)),
             pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64())), pa.array([v.tobytes() for v in vectors], pa.binary())],
            ["doc_id", "n_shingles", "sign_a", "sign_b", "keys", "point"],
        )


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set; equal sets have equal sums."""
    ends = np.cumsum(sizes)
    sums = []
    for values in (mix(shingles ^ _FOLD), mix(shingles + _FOLD)):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        sums.append(total[ends] - total[ends - sizes])
    return sums[0], sums[1]


def overlap_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that
    links of similarity 0.75 or more reach from it, itself included.

    Null and empty texts have no shingles and are linked with nothing. Every input
    row gets a row; rows that share a doc_id count as one document in links. Other
    columns are not read."""
    kind = docs.schema["doc_id"].dataType
    name = kind.simpleString()
    profiles = checkpoint(docs.select("doc_id", "text").mapInArrow(_profile, f"doc_id {name}, n_shingles long, sign_a long, sign_b long, keys array<long>, point binary"))
    sign = ["n_shingles", "sign_a", "sign_b"]
    full = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = checkpoint(full.groupBy(*sign).agg(F.min(F.struct("doc_id", "keys", "point")).alias("one")).select(*sign, "one.*"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[tuple] = set()
        for group in whole_groups(batches, "part"):
            keys, ids = group.column("part").to_numpy(), group.column("doc_id").to_pylist()
            side, label = group.column("side").to_numpy(), group.column("label").to_numpy()
            sizes, vectors = group.column("n_shingles").to_numpy(), _unpack(group.column("point"))
            edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            pairs = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                pairs += [tuple(sorted((ids[a + x], ids[a + y]))) for x, y in search(vectors[a:b], sizes[a:b], None, side[a:b], label[a:b])]
            fresh = set(pairs) - told
            if len(told) > 100_000:
                told.clear()
            told |= fresh
            yield _edges(sorted(fresh), group.schema.field("doc_id").type)

    def possible(parts: DataFrame) -> DataFrame:
        placed = parts.join(classes.select("doc_id", "n_shingles", "point"), "doc_id")
        return placed.repartition("part").sortWithinPartitions("part").mapInArrow(near, f"src {name}, dst {name}")

    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    held = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    clusters = checkpoint(connected_components(connect(stored(keyed.join(held, "key")), BLOCK, possible)))
    links = verified_links(docs, classes, clusters)
    groups = connected_components(links).withColumnRenamed("component", "component_id")
    labels = checkpoint(classes.select(*sign, "doc_id").join(groups, F.col("doc_id") == F.col("vertex"), "left").select(*[F.col(c).alias(f"_{c}") for c in sign], F.coalesce("component_id", "doc_id").alias("component_id")))
    match = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    for c in sign:
        match = match & (F.col(c) == F.col(f"_{c}"))
    return profiles.select("doc_id", *sign).join(labels, match, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def connect(members: DataFrame, most: int, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect, within each key, all pairs that ``find`` would link.

    ``members`` has doc_id, key and n, the key's number of rows. ``find`` gets doc_id,
    part, side and label, and links the documents of each part; no part has many more
    than twice ``most`` rows. Keys with more rows are dealt to parts that share a few
    hubs. If these links leave a key in several groups, the members outside its
    largest one meet all others, again in parts."""
    numbers = lambda n: F.sequence(F.lit(0), n - 1)
    deal = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), n).cast("int")
    members = members.withColumn("tiles", F.ceil(F.col("n") / most).cast("int"))
    hub = (F.col("tiles") > 1) & (deal(1, F.col("n")) < HUBS)
    tile = F.explode(F.when(hub, numbers(F.col("tiles"))).otherwise(F.array(deal(2, F.col("tiles")))))
    first = members.withColumn("tile", tile).select("doc_id", F.xxhash64("key", "tile").alias("part"), F.lit(0).alias("side"), F.xxhash64("doc_id").alias("label"))
    links = stored(find(first))
    large = stored(members.where("tiles > 1"))
    if large.isEmpty():
        return links
    groups = connected_components(links)
    large = stored(large.join(groups, F.col("doc_id") == F.col("vertex"), "left").select("doc_id", "key", "tiles", F.xxhash64(F.coalesce("component", "doc_id")).alias("label")))
    sizes = large.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("all")).withColumn("apart", F.col("all") - F.col("main.n"))
    main = stored(main.where("apart > 0").select("key", F.col("main.label").alias("main"), F.ceil(F.col("apart") / most).cast("int").alias("others")))
    if main.isEmpty():
        return links
    split = large.join(broadcast_if_small(main), "key")
    apart = split.where("label != main").withColumn("other", deal(3, F.col("others"))).withColumn("tile", F.explode(numbers(F.col("tiles")))).withColumn("side", F.lit(1))
    every = split.withColumn("other", F.explode(numbers(F.col("others")))).withColumn("tile", deal(2, F.col("tiles"))).withColumn("side", F.lit(2))
    second = apart.unionByName(every).select("doc_id", F.xxhash64("key", "tile", "other").alias("part"), "side", "label")
    return links.unionByName(stored(find(second)))


def verified_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links between the documents of each cluster, checked on their sets."""
    name = docs.schema["doc_id"].dataType.simpleString()
    sizes = stored(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n")))
    members = clusters.join(sizes, "component").select(F.col("vertex").alias("doc_id"), F.col("component").alias("key"), "n")
    signs = classes.select("doc_id", F.col("sign_a").alias("_a"), F.col("sign_b").alias("_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "part"):
            group = group.combine_chunks()
            text = group.column("text").combine_chunks()
            keys, ids = group.column("part").to_numpy(), group.column("doc_id").to_pylist()
            side, label = group.column("side").to_numpy(), group.column("label").to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            pairs = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                shingles, sizes = shingle_sets(text.slice(a, b - a))
                signs = signatures(shingles, sizes)
                # A doc_id that is repeated with another text is not the one meant here.
                right = np.flatnonzero((signs[0].view(np.int64) == group.column("_a")[a:b].to_numpy()) & (signs[1].view(np.int64) == group.column("_b")[a:b].to_numpy()))
                if len(right) < 2:
                    continue
                ends = np.cumsum(sizes)
                sets = [shingles[ends[i] - sizes[i] : ends[i]] for i in right]
                raw = points(shingles, sizes)[right]
                vectors = raw[:, :GROUPS].astype(np.int32) << raw[:, GROUPS:].astype(np.int32)

                def same(x: int, y: int) -> bool:
                    small, large = sorted((sets[x], sets[y]), key=len)
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    return bool(7 * np.count_nonzero(large[at] == small) >= 3 * (len(small) + len(large)))

                pairs += [(ids[a + right[x]], ids[a + right[y]]) for x, y in search(vectors, sizes[right], same, side[a:b][right], label[a:b][right])]
            yield _edges(pairs, group.schema.field("doc_id").type)

    def check(parts: DataFrame) -> DataFrame:
        wanted = stored(parts.join(signs, "doc_id"))
        texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
        return texts.repartition("part").sortWithinPartitions("part").mapInArrow(verify, f"src {name}, dst {name}")

    return connect(stored(members), CLUSTER, check)


@keeps_columns
def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near-copies: of each group one row with the smallest
    doc_id stays. Rows count by themselves, also if their doc_id is null or repeated."""
    rows = numbered(docs)
    groups = overlap_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
