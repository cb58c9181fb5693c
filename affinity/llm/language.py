"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent units (Cho et al., 2014) read a text's bytes, one forwards and
one backwards. From both states a softmax labels every byte, and the labels' log
probabilities are pooled over the document. The network is trained here with NumPy,
by backpropagation through time, on windows of labelled texts. Texts are cut into
windows that run side by side, so a step is a few array operations for thousands of
windows; every byte of a text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.columns import keeps_columns
from affinity.llm.textbytes import flat, small_batches, totals

WINDOW = 64
UNITS = 8
#: Size of the training sample: texts (twice as many at most), and windows of each.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 6000, 2
UNDETERMINED = "und"
#: A text is in a known language if one is likelier than all others together.
LEAST_SCORE = 0.5
_PARTS = ("W", "N", "U", "V")  # byte and state weights of the gates, and of the candidate


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's bytes in rows of ``WINDOW``, the last row filled up with spaces,
    and the number of rows of each text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.full(int(counts.sum()) * WINDOW, 0x20, np.uint8)
    shift = (np.cumsum(counts) - counts) * WINDOW - offsets[:-1]
    rows[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    return rows.reshape(-1, WINDOW), counts


class Network:
    """The weights, by name: W, N, U, V for each direction (0, 1), out and bias."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def new(cls, labels: int, seed: int = 1) -> Network:
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        weights = {"out": draw(2 * UNITS, labels), "bias": np.zeros(labels, np.float32)}
        for way in "01":
            weights |= {"W" + way: draw(256, 2 * UNITS), "N" + way: draw(256, UNITS), "U" + way: draw(UNITS, 2 * UNITS), "V" + way: draw(UNITS, UNITS)}
        return cls(weights)

    def states(self, steps: np.ndarray, way: str, keep: bool = False) -> tuple[np.ndarray, list]:
        """The unit's state after each step (steps are rows of bytes), and what
        training needs of them."""
        w, n_w, u, v = (self.weights[p + way] for p in _PARTS)
        w, u = w / 2, u / 2  # sigmoid(x) = (1 + tanh(x / 2)) / 2
        h, out, trace = np.zeros((steps.shape[1], UNITS), np.float32), np.empty((len(steps), steps.shape[1], UNITS), np.float32), []
        for t in range(len(steps)) if way == "0" else reversed(range(len(steps))):
            gates = np.take(w, steps[t], axis=0)
            gates += h @ u
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            recalled = h @ v
            new = np.take(n_w, steps[t], axis=0)
            new += gates[:, UNITS:] * recalled
            np.tanh(new, out=new)
            if keep:
                trace.append((t, gates, recalled, new, h))
            h = np.add(h, gates[:, :UNITS] * (new - h), out=out[t])
        return out, trace

    def label(self, rows: np.ndarray) -> np.ndarray:
        """Log probabilities of the labels, summed over the bytes of each row."""
        steps = np.ascontiguousarray(rows.T)
        forward, backward = self.states(steps, "0")[0], self.states(steps, "1")[0]
        out, sums = self.weights["out"], np.zeros((len(rows), self.weights["out"].shape[1]), np.float32)
        for a, b in zip(forward, backward):
            scores = a @ out[:UNITS]
            scores += b @ out[UNITS:]
            scores += self.weights["bias"]
            sums += scores
            sums -= np.log(np.exp(scores).sum(1, keepdims=True))
        return sums

    def gradient(self, rows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per byte and its gradient, by backpropagation through time."""
        steps = np.ascontiguousarray(rows.T)
        runs = [self.states(steps, way, keep=True) for way in "01"]
        both = np.concatenate([run[0] for run in runs], axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        p = np.exp(scores)
        p /= p.sum(2, keepdims=True)
        right = p[:, np.arange(len(rows)), labels]
        loss = -np.log(np.maximum(right, 1e-9)).mean()
        p[:, np.arange(len(rows)), labels] -= 1
        p /= steps.size
        grads = {"out": np.einsum("tbi,tbj->ij", both, p), "bias": p.sum((0, 1))}
        into = p @ self.weights["out"].T
        for k, way in enumerate("01"):
            w, n_w, u, v = (self.weights[x + way] for x in _PARTS)
            d_w, d_n, d_u, d_v = (np.zeros_like(x) for x in (w, n_w, u, v))
            d_h = np.zeros((len(rows), UNITS), np.float32)
            for t, gates, recalled, new, before in reversed(runs[k][1]):
                d_h = d_h + into[t, :, k * UNITS : (k + 1) * UNITS]
                update, reset = gates[:, :UNITS], gates[:, UNITS:]
                d_new = d_h * update * (1 - new * new)
                d_gates = np.concatenate((d_h * (new - before), d_new * recalled), 1) * gates * (1 - gates)
                d_recalled = d_new * reset
                np.add.at(d_w, steps[t], d_gates)
                np.add.at(d_n, steps[t], d_new)
                d_u += before.T @ d_gates
                d_v += before.T @ d_recalled
                d_h = d_h * (1 - update) + d_gates @ u.T + d_recalled @ v.T
            grads |= {"W" + way: d_w, "N" + way: d_n, "U" + way: d_u, "V" + way: d_v}
        return float(loss), grads


def train(rows: np.ndarray, labels: np.ndarray, n_labels: int, steps: int = 500, batch: int = 256, rate: float = 0.02, seed: int = 1) -> Network:
    """Fit a network to labelled windows with Adam (Kingma and Ba, 2015)."""
    network, r = Network.new(n_labels, seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    for step in range(1, steps + 1):
        chosen = r.integers(0, len(rows), batch)
        _, grads = network.gradient(rows[chosen], labels[chosen])
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            network.weights[k] -= now * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return network


def fit(labelled: DataFrame, seed: int = 1) -> tuple[list[str], Network | None]:
    """Learn from the texts with a label. The sample has about ``SAMPLE_TEXTS`` texts
    drawn at random, as many of each language as there are, and of each text a stretch
    of ``SAMPLE_WINDOWS`` windows. Returns the labels and the network, which is None
    for one label or less."""
    useful = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in useful.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if len(languages) < 2:
        return languages, None
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_TEXTS / len(sizes) / n)]), F.col("lang"))
    length = WINDOW * SAMPLE_WINDOWS
    start = F.floor(F.rand(seed + 1) * F.greatest(F.length("text") - length, F.lit(0))) + 1
    sample = useful.where(F.rand(seed) < share).select("lang", F.substring("text", start.cast("int"), F.lit(length)).alias("text")).limit(2 * SAMPLE_TEXTS)
    table = sample.toArrow().combine_chunks()
    rows, counts = windows(*flat(table.column("text").combine_chunks()))
    labels = np.repeat([languages.index(x) for x in table.column("lang").to_pylist()], counts)
    return languages, train(rows, labels, len(languages), seed=seed)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every whole text, learning from ``labelled``.

    Returns doc_id, lang_pred and score, the pooled probability of the prediction
    (the geometric mean over bytes, between 0 and 1). A text that is null or has no
    letter is ``und`` with score 0. If only one label is known, it is the prediction;
    without any, all is ``und``. Only the text is used to predict. Every input row
    gets a row; other columns are not read."""
    found = _predicted(docs.select("doc_id", "text"), labelled, ["doc_id"])
    return found.select("doc_id", F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))


@keeps_columns
def in_known_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents whose language can be told, learning from ``labelled``.

    A text needs a letter, and its predicted language a score of ``LEAST_SCORE``.
    Without any label nothing can be predicted, and every text with a letter stays."""
    found = _predicted(docs, labelled, docs.columns)
    told = (F.col("_lang") != UNDETERMINED) & (F.col("_score") >= LEAST_SCORE)
    return found.where(F.col("_lettered") & (told | (F.col("_score") == 0))).select(docs.columns)


def _predicted(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with _lettered, _lang and _score."""
    languages, network = fit(labelled)
    sent = docs.sparkSession.sparkContext.broadcast(network.weights if network else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            data, offsets = flat(batch.column("text"))
            rows, counts = windows(data, offsets)
            if sent.value is None:
                pooled = np.zeros((len(counts), 1))
            else:
                model = Network(sent.value)
                sums = np.concatenate([model.label(rows[i : i + 2048]) for i in range(0, len(rows), 2048)] or [np.zeros((0, len(languages)))])
                pooled = np.stack([totals(column.astype(float), counts) for column in sums.T], 1) / (np.maximum(counts, 1) * WINDOW)[:, None]
            best = pooled.argmax(1)
            shares = np.exp(pooled - pooled.max(1, keepdims=True))
            names = pa.array(languages or [UNDETERMINED]).take(pa.array(best))
            yield pa.record_batch([*map(batch.column, [*keep, "_lettered"]), names, pa.array(1 / shares.sum(1))], [*keep, "_lettered", "_lang", "_score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    added = [T.StructField("_lettered", T.BooleanType()), T.StructField("_lang", T.StringType()), T.StructField("_score", T.DoubleType())]
    found = docs.withColumn("_lettered", lettered).mapInArrow(predict, T.StructType([docs.schema[c] for c in keep] + added))
    known = F.col("_lettered") & F.lit(bool(languages))
    return found.select(*keep, "_lettered", F.when(known, F.col("_lang")).otherwise(UNDETERMINED).alias("_lang"), F.when(known, F.col("_score")).otherwise(0.0).alias("_score"))
