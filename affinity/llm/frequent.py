"""Which rows of a table of counts are few enough to send to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest count ``n``, 1 or a higher power of two, that at most ``most`` rows reach."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    held, power = 0, max(sizes, default=-1) + 1
    while power and held + sizes.get(power - 1, 0) <= most:
        power -= 1
        held += sizes.get(power, 0)
    return 1 << power
