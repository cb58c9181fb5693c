"""Match URLs against host and path rules.

Each URL is expanded into expressions, a suffix of its host joined to a prefix of
its path, at the depths that occur in the rules. Expressions meet the rules in an
equi-join on a short hash prefix; matches are confirmed on the full digest and on
the text, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.scale import broadcast_if_small, checkpoint

_LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: from behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, in
    lower case. Path: from there up to ``?``, ``#`` or the end. Both are empty
    for a null URL or one without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return F.translate(host, *_LETTERS), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """A path up to its last slash, itself included."""
    return F.regexp_extract(path, r"(?s)\A(.*/)?", 1)


def _depth(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page's URL.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if
    the URL's path starts with the rule's; of several the longest wins, then the
    first by host and path. Returns page_id, host, path, rule (host and path as
    one string, null if none fits) and verdict (``default`` if none fits), one row
    per input row. Null URLs have an empty host and path. Other columns of ``pages``
    are not read."""
    rules = rules.select(F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"))
    expression = F.concat("r_host", _folder(F.col("r_path")))
    labels = F.size(F.split("r_host", r"\."))
    rules = rules.withColumn("digest", F.sha2(expression, 256)).withColumn("short", F.substring("digest", 1, 8))
    rules = checkpoint(rules.withColumn("labels", labels).withColumn("depth", _depth(_folder(F.col("r_path")))))
    # The few combinations of host labels and path depth that rules have.
    shapes = rules.agg(F.collect_set(F.struct("labels", "depth"))).first()[0]

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    has = F.size(F.split("host", r"\."))
    expanded = [
        F.when((has >= s["labels"]) & (_depth(F.col("path")) >= s["depth"]), F.concat(F.substring_index("host", ".", -s["labels"]), F.substring_index("path", "/", s["depth"]), F.lit("/" if s["depth"] else "")))
        for s in shapes
    ]
    if not expanded:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    return _best(urls.withColumn("expressions", F.array_compact(F.array(*expanded))), rules, default)


def _best(urls: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Join the expressions with the rules on the hash prefix, confirm the matches and
    choose the longest rule of each URL. Rules are sent to the tasks while they are
    few; beyond that Spark splits the partitions of common hosts."""
    urls = checkpoint(urls.withColumn("row", F.monotonically_increasing_id()))
    hashed = urls.select("row", "host", "path", F.explode("expressions").alias("expression"))
    hashed = hashed.withColumn("full", F.sha2("expression", 256)).withColumn("prefix", F.substring("full", 1, 8))
    found = hashed.join(broadcast_if_small(rules), F.col("prefix") == F.col("short")).where((F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("r_path")))
    order = F.struct((F.length("r_host") + F.length("r_path")).alias("size"), F.length("r_host").alias("a"), F.col("r_host").alias("b"), F.col("r_path").alias("c"), F.col("r_verdict").alias("verdict"))
    best = found.groupBy("row").agg(F.max(order).alias("best"))
    return urls.join(best, "row", "left").select(
        "page_id", "host", "path", F.concat("best.b", "best.c").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
