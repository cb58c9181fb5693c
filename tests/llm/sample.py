"""Small invented documents, odd rows among them, shared by the tests."""

from __future__ import annotations

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators use for their own results.
    T.StructField("size", T.StringType()), T.StructField("start", T.StringType()), T.StructField("target", T.StringType()),
])

WORDS = "the of and river stone Market light over quiet winter paper don't we're 12 3.5 café naïve straße | ### \n \t".split(" ")


def rows(n: int = 120, seed: int = 5) -> list[tuple]:
    r = random.Random(seed)
    texts = [" ".join(r.choice(WORDS) + r.choice(["", "", "ly", "s"]) for _ in range(r.randrange(1, 400))) for _ in range(n - 12)]
    texts += [None, "", "   \n\t ", "one", "two words", texts[0], texts[0], "x" * 5000, "a b " * 3000, "　中文 字", "é" * 50, "end\n\n"]
    return [(i, t, None if i % 17 == 0 else "en", None if i % 13 == 0 else f"src{i % 3 if i % 2 else 0}", None, "x", None, "y") for i, t in enumerate(texts)]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(5)
