"""Document quality from a factorisation machine over hashed words and text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.llm.columns import free_name
from telemetry_dq.llm.folds import held_out, training_rows
from telemetry_dq.llm.words import SPACED, U, Words, byte_chunks
from telemetry_dq.sources.tables import read_table

WORD_BITS = 16       # words are hashed into 2**16 features
LEVELS = 16          # levels of each text statistic
RANK = 4             # dimensions of the pairwise interactions
SAMPLE_ROWS = 6000   # labelled documents that a fit sees at most
ACCEPT = 0.7         # documents scoring lower are rejected

_BYTES = np.arange(256)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_MARKS = (_BYTES > 32) & (_BYTES < 128) & ~_LOWER & ~_UPPER & ~((_BYTES >= 48) & (_BYTES <= 57))


def _level(share: np.ndarray) -> np.ndarray:
    """Sixteen levels of a share, finer near nought."""
    return np.clip(np.sqrt(share) * LEVELS, 0, LEVELS - 1).astype(np.int64)


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(texts, text number, feature, value)`` of the non-zero features, chunk by chunk.

    Word features count a text's words on a logarithmic scale, scaled to length one. Each
    statistic (shares of capitals, marks and distinct words, mean word length, length of the
    text) sets the feature of its level.
    """
    for _, data, offsets in byte_chunks(column):
        words = Words(data, offsets, SPACED)
        texts, counts = len(offsets) - 1, np.diff(words.bounds)
        size = np.maximum(np.diff(offsets), 1)

        text = np.repeat(np.arange(texts), counts)
        key = (text << WORD_BITS) | (words.hash >> U(64 - WORD_BITS)).astype(np.int64)
        key, times = np.unique(key, return_counts=True)
        text, feature = key >> WORD_BITS, key & ((1 << WORD_BITS) - 1)
        value = np.log1p(times)
        value /= np.sqrt(np.bincount(text, value * value, texts))[text]

        def share(kind: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(kind[data])])
            return (total[offsets[1:]] - total[offsets[:-1]]) / size

        distinct = np.bincount(text, minlength=texts) / np.maximum(counts, 1)
        levels = [_level(share(_UPPER)), _level(share(_MARKS)), _level(distinct * distinct),
                  np.minimum(size // np.maximum(counts, 1), LEVELS - 1), np.minimum(np.log2(size).astype(np.int64), LEVELS - 1)]
        stats = [(1 << WORD_BITS) + LEVELS * i + level for i, level in enumerate(levels)]
        yield (texts, np.concatenate([text, *[np.arange(texts)] * len(stats)]),
               np.concatenate([feature, *stats]), np.concatenate([value, np.ones(texts * len(stats))]))


FEATURES = (1 << WORD_BITS) + 5 * LEVELS


@dataclass
class FactorisationMachine:
    """``bias + w.x + sum of <v_i, v_j> x_i x_j``, whose pairs cost linear time: half of (the
    square of the sum less the sum of squares), in each dimension."""

    bias: float
    weights: np.ndarray  # (features,)
    factors: np.ndarray  # (features, rank)

    def terms(self, n: int, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The margins of ``n`` rows, and their sums by dimension."""
        part = self.factors[feature] * value[:, None]
        sums = np.stack([np.bincount(row, part[:, f], n) for f in range(part.shape[1])], axis=1)
        squares = np.bincount(row, (part * part).sum(axis=1), n)
        linear = np.bincount(row, self.weights[feature] * value, n)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums


def fit(n: int, row: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray,
        epochs: int = 12, batch: int = 256, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Logistic loss, adaptive gradient steps, rows in a fixed random order. ``row`` is sorted."""
    rng = np.random.default_rng(1)
    if not n or label.min() == label.max():  # nothing to tell apart
        return FactorisationMachine(4.0 if n and label[0] else -4.0 if n else 0.0, np.zeros(FEATURES), np.zeros((FEATURES, RANK)))
    share = label.mean()
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES), rng.normal(0, 0.02, (FEATURES, RANK)))
    seen_w, seen_v = np.full(FEATURES, 1e-4), np.full((FEATURES, RANK), 1e-4)
    starts = np.searchsorted(row, np.arange(n + 1))
    for _ in range(epochs):
        order = rng.permutation(n)
        for lo in range(0, n, batch):
            rows = order[lo:lo + batch]
            at = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in rows])
            local = np.repeat(np.arange(len(rows)), starts[rows + 1] - starts[rows])
            f, x = feature[at], value[at]
            margin, sums = model.terms(len(rows), local, f, x)
            miss = (1 / (1 + np.exp(-margin)) - label[rows])[local] * x
            used, slot = np.unique(f, return_inverse=True)
            grad_w = np.bincount(slot, miss) / len(rows) + decay * model.weights[used]
            each = miss[:, None] * (sums[local] - model.factors[f] * x[:, None])
            grad_v = np.stack([np.bincount(slot, each[:, k]) for k in range(RANK)], axis=1) / len(rows) + decay * model.factors[used]
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.3 * rate * grad_v / np.sqrt(seen_v[used])
            model.bias -= 0.1 * rate * float(miss.sum()) / len(rows)
    return model


def _feature_lists(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        index, value, ends = [], [], [np.zeros(1, np.int64)]
        for n, row, feature, x in features(column):
            order = np.argsort(row, kind="stable")
            index.append(feature[order])
            value.append(x[order])
            ends.append(np.cumsum(np.bincount(row, minlength=n)) + ends[-1][-1])
        ends = pa.array(np.concatenate(ends), pa.int32())
        flat = [np.concatenate(x) if x else np.zeros(0) for x in (index, value)]
        yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(flat[0], pa.int32())),
                                          pa.ListArray.from_arrays(ends, pa.array(flat[1], pa.float32()))], names=["f", "x"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents; their features come to the driver."""
    lists = F.arrow_udf(_feature_lists, "struct<f: array<int>, x: array<float>>").asNondeterministic()
    sample = training_rows(docs, labels, "quality", sample_rows).select("label", lists("text").alias("t"))
    table = sample.select("label", "t.f", "t.x").toArrow().combine_chunks()
    f, x = (table[c].combine_chunks() if isinstance(table[c], pa.ChunkedArray) else table[c] for c in ("f", "x"))
    sizes = np.asarray(f.value_lengths()).astype(np.int64)
    label = table["label"].to_numpy().astype(float)
    return fit(len(label), np.repeat(np.arange(len(label)), sizes), f.flatten().to_numpy(), x.flatten().to_numpy().astype(float), label)


def quality_score(docs: DataFrame, model: FactorisationMachine, result: str) -> DataFrame:
    """``docs`` with a double column ``result``: how likely a document is good, from 0 to 1.

    A null text scores as an empty one, from its statistics alone. Only ``text`` is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [shared.value.terms(n, *rest)[0] for n, *rest in features(column)]
            yield pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *parts]))))

    return docs.withColumn(result, F.arrow_udf(score, "double").asNondeterministic()("text"))


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` scoring at least ``accept``, with the same columns."""
    result = free_name(docs, "quality_score")
    return quality_score(docs, learn_quality(docs, labels), result).where(F.col(result) >= accept).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``labels.quality`` marks the documents to learn from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return quality_score(docs, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
