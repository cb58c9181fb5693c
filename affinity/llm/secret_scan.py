"""Find credentials in texts and judge them by who owns them.

Candidates are found with regular expressions. Their values' hashes are counted over
the whole corpus by distinct source and document: an example key from some manual
is copied widely, a live credential stays with one owner. Everything runs as column
expressions and SQL aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.columns import keeps_columns
from affinity.operators.scale import checkpoint, numbered

#: kind: pattern, group of the value, fewest characters of the value. Matches are
#: taken from the left without overlap, and those with shorter values are dropped.
CERTAIN = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Less certain kinds count only while their value is owner-specific.
LIKELY = {
    "bearer": (r"[bB]earer\x20+([A-Za-z0-9+/_.=-]+)", 1, 20),
    "prefixed": (r"(?:ghp|gho|ghs|xoxb|xoxp|sk|pk|rk)[_-][A-Za-z0-9_-]+", 0, 24),
}
#: A value in more sources or more documents than this is a copied example.
OWNERS = 2
DOCUMENTS = 10


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches in a text as structs of start and end (in characters), kind,
    and a hash of the value.

    The pieces between matches give the positions: a match begins behind all
    earlier pieces and matches."""
    whole, parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(whole.alias("m"), F.slice(parts, 1, F.size(whole)).alias("gap"), values.alias("v"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.xxhash64(x["v"]).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["v"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    none = F.expr("cast(array() as array<struct<start: int, end: int, kind: string, value: bigint>>)")
    # Texts without a match, nearly all, skip the second pass.
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(zipped, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])).otherwise(none)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, row, and ``certain`` and ``likely`` arrays of spans (start,
    end, kind, value hash). ``likely`` keeps only owner-specific values. Null and
    empty texts have none. Every input row gets a row; other columns are not read."""
    text = F.coalesce("text", F.lit(""))
    gather = lambda kinds: F.concat(*[matches(text, k, *p) for k, p in kinds.items()])
    found = docs.select("doc_id", "source", gather(CERTAIN).alias("certain"), gather(LIKELY).alias("likely"))
    found = checkpoint(found.withColumn("row", F.monotonically_increasing_id()))
    owners = value_owners(found)
    candidates = found.where(F.size("likely") > 0).select("row", F.explode("likely").alias("span"))
    own = candidates.join(owners.where(~F.col("copied")), F.col("span.value") == F.col("value"))
    own = own.groupBy("row").agg(F.collect_list("span").alias("own"))
    return found.join(own, "row", "left").select("doc_id", "row", "certain", F.coalesce("own", F.slice("likely", 1, 0)).alias("likely"))


def value_owners(found: DataFrame) -> DataFrame:
    """Per candidate value: the number of documents and distinct sources that hold it,
    and whether it is a widely copied example. A document counts once, however often it
    repeats a value. Copies are counted before they are shuffled by value."""
    spans = F.concat("certain", "likely")
    values = found.select("source", F.explode(F.array_distinct(F.transform(spans, lambda s: s["value"]))).alias("value"))
    held = values.groupBy("value", "source").agg(F.count(F.lit(1)).alias("documents"))
    owners = held.groupBy("value").agg(F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("sources"))
    return checkpoint(owners.withColumn("copied", (F.col("sources") > OWNERS) | (F.col("documents") > DOCUMENTS)))


def all_spans(found: DataFrame) -> Column:
    """Certain and likely spans in the order of their starts, then of their kinds."""
    order = F.array(*map(F.lit, [*CERTAIN, *LIKELY]))
    key = lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    return F.array_sort(F.transform(F.concat(found["certain"], found["likely"]), key))


@keeps_columns
def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced by ``mark``. Overlapping spans
    are masked as one. Null texts stay null. Every input row gives one row."""
    rows = numbered(docs)
    found = find_secrets(rows.select(F.col("_row").alias("doc_id"), "source", "text"))
    spans = found.select(F.col("doc_id").alias("_row"), all_spans(found).alias("_spans")).where(F.size("_spans") > 0)

    def cut(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    joined = rows.join(checkpoint(spans), "_row", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(docs.columns)
