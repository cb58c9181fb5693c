"""Let operators add columns of their own beside whatever columns a table has."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

#: The columns that operators on documents read.
READ = ("doc_id", "text", "source")


def keeps_columns(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give the other columns neutral names while ``work`` runs on a table of documents, so
    that none has the name of a column that it adds. The result has the old names again."""

    @wraps(work)
    def safe(docs: DataFrame, *args, **options) -> DataFrame:
        plain = docs.toDF(*[name if name in READ else f"column{i}" for i, name in enumerate(docs.columns)])
        return work(plain, *args, **options).toDF(*docs.columns)

    return safe
