"""File readers and writers for the batch jobs.

Readers always declare their schema, so no job pays for an inference pass and
malformed CSV lines fail the job (``FAILFAST``) instead of turning into NULLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.sources.tables import HOLDOUT, PRODUCTS, RATINGS, REVIEWS

#: How whole and decimal numbers are written in files.
NUMBERS = {"long": r"\A[+-]?[0-9]+\z", "double": r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"}

PAIRS = T.StructType(
    [T.StructField("item_a", T.LongType()), T.StructField("item_b", T.LongType())]
)
SCORED_PAIRS = T.StructType(PAIRS.fields + [T.StructField("similarity", T.DoubleType())])


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema (reviews or product metadata)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, REVIEWS)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, PRODUCTS)


def read_ratings(spark: SparkSession, path: str, has_timestamp: bool = True) -> DataFrame:
    """Rating CSV with a header line per file, whatever it says. Fields are read
    by position: ``user_id,item_id,rating,ts`` or, for held-out ratings, the
    first three only. A line with another field count or a value of another
    type fails the read, also when only some columns are used: a filter over all
    fields, which no optimizer drops, checks them."""
    schema = RATINGS if has_timestamp else HOLDOUT
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    lines = spark.read.schema(text).option("header", True).option("mode", "FAILFAST").option("columnPruning", False).csv(path)
    good = [F.coalesce(F.regexp_like(f.name, F.lit(NUMBERS[f.dataType.typeName()])) & F.col(f.name).try_cast(f.dataType).isNotNull(), F.lit(False)) for f in schema]
    problem = F.concat(F.lit("malformed rating line: "), F.concat_ws(",", *schema.names))
    checked = lines.where(F.when(reduce(Column.__and__, good), F.lit(True)).otherwise(F.raise_error(problem).cast("boolean")))
    return checked.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Headed visit CSV; the first two fields are kept as exact strings
    (no trimming), named user_id and item_id."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    first, second = raw.columns[0], raw.columns[1]
    return raw.select(F.col(first).alias("user_id"), F.col(second).alias("item_id"))


def read_pairs(spark: SparkSession, path: str, scored: bool = True) -> DataFrame:
    """Headerless item pairs: ``a,b,score`` from a similarity job, or
    ``a,b`` ground truth."""
    return (
        spark.read.schema(SCORED_PAIRS if scored else PAIRS)
        .option("header", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", one_file_by: str | None = None) -> None:
    """Headed CSV. Spaces are kept as they are (the writer would trim them by
    default). ``one_file_by`` names a column to sort one single file by; one task
    writes it, which is meant for small reports only."""
    out = df.repartition(1).sortWithinPartitions(one_file_by) if one_file_by else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_triples(df: DataFrame, cols: list[str], path: str, mode: str = "overwrite") -> None:
    """Headerless ``a,b,value`` lines sorted by the first two columns. The
    global sort is a range shuffle, so part files hold consecutive ranges."""
    df.select(*cols).orderBy(cols[0], cols[1]).write.mode(mode).option("header", False).csv(path)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column text DataFrame (already ordered) as text lines."""
    lines.write.mode(mode).text(path)
