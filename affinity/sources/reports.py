"""Text reports written as ordered text lines.

The itemset report's format puts all itemsets of one size on one line, so
each line is assembled by one task per size; the community report writes
one line per community. Both are sorted by a range shuffle and written in
order, so part files concatenated in name order are the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.scale import global_rank


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """Report lines: an itemset prints as ``('a','b')``; itemsets of one size
    share a line, joined by commas in string order; sizes ascend and an
    empty line separates them."""
    quoted = F.array_join(
        F.transform(F.array_sort("items"), lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ","
    )
    shown = itemsets.select(
        F.size("items").alias("size"),
        F.array_sort("items").alias("items"),
    ).select("size", F.struct("items", F.concat(F.lit("("), quoted, F.lit(")")).alias("text")).alias("s"))
    lines = shown.groupBy("size").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("s")), lambda x: x["text"]), ",").alias("line")
    )
    n_sizes = lines.count()
    ranked = global_rank(lines, [F.col("size")], rank_col="_rank")
    return ranked.select(
        "_rank",
        F.when(F.col("_rank") < n_sizes, F.concat("line", F.lit("\n"))).otherwise(F.col("line")).alias("value"),
    )


def write_itemset_report(itemsets: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_lines_in_order(itemset_lines(itemsets), path, mode)


def betweenness_lines(scores: DataFrame) -> DataFrame:
    """``(src,dst,score)`` lines ordered by src then dst."""
    return scores.orderBy("src", "dst").select(
        F.concat(
            F.lit("("),
            F.col("src").cast("string"),
            F.lit(","),
            F.col("dst").cast("string"),
            F.lit(","),
            F.col("betweenness").cast("string"),
            F.lit(")"),
        ).alias("value")
    )


def community_lines(members: DataFrame) -> DataFrame:
    """``[1,2,3]`` per community, members ascending, lines ordered by their
    first member. ``members`` has columns vertex and community (its smallest
    member)."""
    grouped = members.groupBy("community").agg(F.array_sort(F.collect_list("vertex")).alias("m"))
    ranked = global_rank(grouped, [F.col("community")], rank_col="_rank")
    return ranked.select(
        "_rank",
        F.concat(F.lit("["), F.array_join(F.transform("m", lambda x: x.cast("string")), ","), F.lit("]")).alias("value"),
    )


def write_lines_in_order(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``(_rank, value)`` rows as text lines in rank order."""
    (
        lines.repartitionByRange("_rank")
        .sortWithinPartitions("_rank")
        .select("value")
        .write.mode(mode)
        .text(path)
    )


def write_community_report(members: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_lines_in_order(community_lines(members), path, mode)


def read_report(spark, path: str) -> str:
    """Concatenate a written report's part files in order (for checks)."""
    import glob
    import os

    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    text = []
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            text.append(fh.read())
    return "".join(text)
