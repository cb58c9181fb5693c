"""Distributed helpers for work that would otherwise need one task.

* ``global_rank`` numbers rows 1..n in a total order without funnelling the
  data through one partition: a range shuffle sorts, a reliable checkpoint
  pins the partitions, and only one count per partition travels to a small
  offsets table.
* ``checkpoint`` cuts the lineage of iterative jobs in the shared checkpoint
  folder, so a lost executor costs at most one iteration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet below the checkpoint folder and read again.
    Unlike a checkpoint the result carries no constraints of its old plan; in long
    loops those multiply until planning takes longer than the work."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """The same rows, stored with a number each, which stays when they are read again."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
    start: int = 1,
) -> DataFrame:
    """Number all rows start, start+1, ... in the given total order.

    The order must be total (include a unique key) for the numbering to be
    deterministic. Work per task is bounded by the range partition size;
    the offsets table has one row per partition and is broadcast.
    """
    n = partitions or _num_partitions(df)
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pinned = checkpoint(sorted_df)
    local = (
        pinned.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(start))
        .drop("_pid", "_mid", "_local", "_offset")
    )


def prefix_sums(
    df: DataFrame,
    order_col: str,
    columns: dict[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """Running sums, in ascending ``order_col`` (unique) over the whole
    table, of each input column into its output column (``columns`` maps
    input to output). Computed per range partition plus per-partition
    offsets instead of one unpartitioned window."""
    n = partitions or _num_partitions(df)
    pinned = checkpoint(df.repartitionByRange(n, order_col))
    with_pid = pinned.withColumn("_pid", F.spark_partition_id())
    totals = with_pid.groupBy("_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in columns])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in columns],
    )
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = with_pid.join(F.broadcast(offsets), "_pid")
    for c, o in columns.items():
        out = out.withColumn(o, F.col(f"_off_{c}") + F.sum(c).over(w))
    return out.drop("_pid", *[f"_off_{c}" for c in columns])


def prefix_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Running sum of one column; see ``prefix_sums``."""
    return prefix_sums(df, order_col, {value_col: out_col}, partitions)


def hot_keys(df: DataFrame, key: str, block: int = 20_000) -> DataFrame:
    """Keys with more than ``block`` rows, and the number of blocks (``_parts``)
    that each needs. The rule looks at the key alone, never at the table's size."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block)
    return stored(counts.select(key, F.ceil(F.col("_n") / block).cast("int").alias("_parts")))


def split_hot_join(left: DataFrame, right: DataFrame, key: str, salt_from: str, hot: DataFrame) -> DataFrame:
    """Inner equi-join on ``key`` in which each hot key's rows on the left are
    dealt to its blocks (by a hash of ``salt_from``) and its rows on the right are
    copied to every block. Other keys join as usual. The output is the same as
    ``left.join(right, key)``, but no task gets more than a block of a key's left
    rows."""
    if hot.isEmpty():
        return left.join(right, key)
    hot = broadcast_if_small(hot)
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(hot, key, "left").withColumn("_block", F.pmod(F.xxhash64(salt_from), parts).cast("int")).drop("_parts")
    copied = right.join(hot, key, "left").withColumn("_block", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [key, "_block"]).drop("_block")


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a pinned table for a broadcast join if it has at most ``max_rows``
    rows; a larger one is returned as it is and joins by a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
