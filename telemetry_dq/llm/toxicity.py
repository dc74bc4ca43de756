"""Toxic passages: maximum-scoring segments over word log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.llm.folds import held_out, training_rows
from telemetry_dq.llm.words import ALNUM, Words, byte_chunks
from telemetry_dq.sources.tables import read_table

SAMPLE_ROWS = 20_000   # labelled documents that a fit sees at most
PRIOR_SHARE = 0.1      # weight of the Dirichlet prior, as a share of the words counted
LEAST_Z = 3.0          # how sure a word's log-odds must be to count
PLAIN = -0.25          # score of every other word
FLAG = 0.3             # documents scoring at least this are toxic

RESULT = "struct<evidence: double, starts: array<int>, ends: array<int>, scores: array<double>>"


@dataclass
class ToxicityModel:
    words: np.ndarray    # sorted hashes
    scores: np.ndarray   # log-odds
    decay: float = 1.0   # of the tail of a clean text's best segment
    offset: float = 0.0  # of the calibration
    slope: float = 1.0


def segments(at: list[int], scores: list[float], plain: float = PLAIN) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a text, in linear time.

    ``at`` are the positions of the words with a score above nought; all others score ``plain``. No segment
    can grow or shrink without losing, and none touches another.
    """
    # Start, end, total before it, total after it, and the last earlier segment with a lower total before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for position, score in zip(at, scores):
        before = total + plain * (position - last - 1)
        total, last = before + score, position
        start, left, right = position, before, total
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]  # those between lie no lower
            if k < 0 or found[k][3] >= right:
                found.append((start, position + 1, left, right, k))
                break
            start, _, left, _, lower = found[k]
            del found[k:]
            k = lower
    return [(start, end, right - left) for start, end, left, right, _ in found]


def _scan(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
    """Per text how far its best segment exceeds what a clean text of that length has, and all segments."""
    for _, data, offsets in byte_chunks(column):
        words = Words(data, offsets, ALNUM)
        slot = np.minimum(np.searchsorted(model.words, words.hash), max(len(model.words) - 1, 0))
        hits = np.flatnonzero(model.words[slot] == words.hash) if len(model.words) else np.zeros(0, np.int64)
        cuts = np.searchsorted(hits, words.bounds)
        for text, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
            first, stop = words.bounds[text], words.bounds[text + 1]
            found = segments((hits[lo:hi] - first).tolist(), model.scores[slot[hits[lo:hi]]].tolist()) if hi > lo else []
            yield model.decay * max((s[2] for s in found), default=0.0) - np.log(stop - first + 1.0), found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for _, data, offsets in byte_chunks(batch.column(0).filter(pa.array(batch.column(1).to_numpy() == label))):
                words = Words(data, offsets, ALNUM)
                each = [np.unique(words.hash[lo:hi]) for lo, hi in zip(words.bounds[:-1], words.bounds[1:])]
                word, times = np.unique(np.concatenate(each), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(times * label), pa.array(times * (1 - label))], names=["word", "toxic", "clean"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents: words from two thirds, the calibration from the rest.

    A word counts once in a document, and a repeated text once. Its log-odds between toxic and clean documents are drawn towards nought by a Dirichlet prior shaped
    like the whole sample; words that stay clearly above score. Under clean text the best segment's score has
    an extreme-value tail, whose decay solves ``E[exp(decay * score)] = 1``. A logistic curve then turns the
    excess over that tail into a probability.
    """
    sample = training_rows(docs, labels, "toxic", sample_rows)
    calibrates = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3
    counts = (sample.where(~calibrates).dropDuplicates(["text"]).select("text", F.col("label").cast("int").alias("label"))
              .mapInArrow(_count_words, "word long, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist())
    toxic, clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:  # nothing to tell apart
        counts.unpersist()
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), offset=-4.0 if not toxic else 4.0, slope=0.0)
    prior, added = PRIOR_SHARE * (F.col("toxic") + F.col("clean")), PRIOR_SHARE * (toxic + clean)
    odds = [F.log((F.col(c) + prior) / (F.lit(n + added) - F.col(c) - prior)) for c, n in (("toxic", toxic), ("clean", clean))]
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    sure = (counts.select("word", "clean", (odds[0] - odds[1]).alias("score"), ((odds[0] - odds[1]) / spread).alias("z"))
            .where(F.col("z") >= LEAST_Z).toPandas())  # no more than the sample's words
    counts.unpersist()
    words = sure.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = ToxicityModel(words[order], sure.score.to_numpy(float)[order])

    rate = (sure.clean.to_numpy(float)[order] + 0.5) / (clean + 1)  # of these words in clean text
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        grown = np.sum(rate * np.exp(np.minimum(middle * model.scores, 700))) + (1 - rate.sum()) * np.exp(middle * PLAIN)
        low, high = (middle, high) if grown < 1 else (low, middle)
    model.decay = max(low, 1e-3)

    rest = toxic_passages(sample.where(calibrates), model, "found").select("label", "found.evidence").toPandas()
    x, y = rest.evidence.to_numpy(float), rest.label.to_numpy(float)
    weights = np.zeros(2)
    inputs = np.stack([np.ones(len(x)), x / 10], axis=1)
    for _ in range(30):  # Newton steps, slightly damped towards nought
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + 1e-2 * weights
        weights -= np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2), slope)
    model.offset, model.slope = float(weights[0]), max(float(weights[1]) / 10, 0.0)
    return model


def toxic_passages(docs: DataFrame, model: ToxicityModel, result: str) -> DataFrame:
    """``docs`` with a struct column ``result``: ``evidence`` and the word positions (``starts``, ``ends``) and
    ``scores`` of every passage that a clean text of that length holds with a chance below a hundredth.

    A null or empty text has no passages and an evidence of nought. Only ``text`` is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            evidence, passages = [], []
            for excess, found in _scan(shared.value, column):
                best = max((s[2] for s in found), default=0.0) * shared.value.decay
                evidence.append(excess)
                passages.append([s for s in found if excess - best + s[2] * shared.value.decay > np.log(100)])
            lists = [pa.array([[s[i] for s in p] for p in passages], pa.list_(kind))
                     for i, kind in enumerate((pa.int32(), pa.int32(), pa.float64()))]
            yield pa.StructArray.from_arrays([pa.array(evidence, pa.float64()), *lists], names=["evidence", "starts", "ends", "scores"])

    return docs.withColumn(result, F.arrow_udf(run, RESULT).asNondeterministic()("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``labels.toxic`` marks the documents to learn from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    score = 1 / (1 + F.exp(-(F.col("found.evidence") * model.slope + model.offset)))
    return (toxic_passages(docs, model, "found").select("doc_id", held_out().alias("held_out"), score.alias("score"), F.col("found.starts").alias("starts"), F.col("found.ends").alias("ends"))
            .select("doc_id", "held_out", "score", (F.col("score") >= FLAG).cast("int").alias("predicted"), "starts", "ends"))
