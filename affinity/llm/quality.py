"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule; a policy is a named set of rules, so a new version of a
policy, or the question what each of its rules costs, needs only bitwise
operations on the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.textbytes import NEWLINES, SEPARATORS, flat, hash_spans, mix, small_batches, spans, totals

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Failure conditions over the measurements; a rule's bit is its place in this list.
RULES = {
    "few_words": "n_words < 10",
    "repeated_text": "100 * n_repeat_words > 20 * n_words",
    "mostly_symbols": "n_symbols > n_words",
    "repeated_lines": "n_lines >= 10 AND 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 30 * n_words",
}

#: Versions of the filter, by the rules that they apply.
POLICIES = {
    "base": ["few_words", "repeated_text"],
    "v2": ["few_words", "repeated_text", "mostly_symbols", "repeated_lines", "odd_word_length"],
}

_WORD_CHARACTERS = (~SEPARATORS & ((np.arange(256) & 0xC0) != 0x80)).astype(np.int64)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>")).astype(np.int64)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs elsewhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text."""
    data, offsets = flat(texts)
    starts, ends, n_words = spans(data, offsets)
    per_byte = lambda table: np.diff(np.concatenate(([0], np.cumsum(np.take(table, data))))[offsets])
    seeds = mix(np.arange(1, len(offsets), dtype=np.uint64))

    line_starts, line_ends, _ = spans(data, offsets, NEWLINES)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    n_lines = np.diff(np.searchsorted(line_starts, offsets))
    _, again = _repeated(hash_spans(data, line_starts, line_ends) ^ np.repeat(seeds, n_lines))

    words = hash_spans(data, starts, ends)
    count = max(0, len(words) - WINDOW + 1)
    windows = np.zeros(count, np.uint64)
    for k in range(WINDOW):
        windows = (windows + words[k : k + count]) * np.uint64(0xD6E8FEB86659FD93)
    text = np.repeat(np.arange(len(n_words)), n_words)
    whole = np.flatnonzero(text[:count] == text[WINDOW - 1 :])
    twice, _ = _repeated(mix(windows[whole]) ^ seeds[text[whole]])
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[whole[twice] + k] = True
    return {
        "n_words": n_words, "word_chars": per_byte(_WORD_CHARACTERS), "n_symbols": per_byte(_SYMBOLS),
        "n_lines": n_lines, "n_dup_lines": totals(again, n_lines), "n_repeat_words": totals(covered, n_words),
    }


def rule_mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failures``, a bitmask
    of failed rules.

    A null or empty text has no words and fails ``few_words``. Repeated rows get
    a row each; other columns are not read."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = measure(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def fails(rules: list[str]) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(rules))) != 0


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with the policy's verdict in ``kept``."""
    return ledger.withColumn("kept", ~fails(POLICIES[policy]))


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this
    rule removes, so that would return without it."""
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("pattern")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit")) for r in POLICIES[policy]]))
    failed = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.withColumn("r", rules).groupBy("r.rule")
        .agg(F.sum(F.when(failed, F.col("docs")).otherwise(0)).alias("failed"), F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("failed_alone"))
    )
