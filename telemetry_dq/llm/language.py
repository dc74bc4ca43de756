"""Language of documents: per-word letter statistics, smoothed over each text by Viterbi search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.llm.folds import held_out, training_rows
from telemetry_dq.llm.words import ALNUM, BASE, U, byte_chunks, mix
from telemetry_dq.sources.tables import read_table

SAMPLE_ROWS = 8_000   # documents with a known language that a fit sees at most
GRAM_BITS = 15        # runs of three bytes are hashed into 2**15 counters
SWITCH = 12.0         # log-odds that a change of language within a text must earn
BATCH_WORDS = 1 << 20

# First bytes of UTF-8 sequences, by the script of the characters that they begin.
SCRIPTS = (("Latin", 0x41, 0x5A), ("Latin", 0x61, 0x7A), ("Latin", 0xC3, 0xCA), ("Greek", 0xCD, 0xCF), ("Cyrillic", 0xD0, 0xD4),
           ("Hebrew", 0xD6, 0xD7), ("Arabic", 0xD8, 0xDB), ("Indic", 0xE0, 0xE0), ("CJK", 0xE3, 0xE9), ("Hangul", 0xEA, 0xED))
_NAMES = ["none", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
_SCRIPT = np.zeros(256, np.int8)
for _name, _first, _last in SCRIPTS:
    _SCRIPT[_first:_last + 1] = _NAMES.index(_name)

RESULT = "struct<lang: string, score: double, langs: array<string>, starts: array<int>>"


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashed three-byte run around each byte of a word; then each word's first byte in that list, its
    script, and where each text's words begin."""
    folded = ALNUM[data]
    inside = folded != 0
    before, after = np.zeros_like(folded), np.zeros_like(folded)
    before[1:], after[:-1] = folded[:-1], folded[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = 0
    after[cuts - 1] = 0
    code = (before.astype(U) << U(16)) | (folded.astype(U) << U(8)) | after.astype(U)
    grams = (mix(code[inside] * U(BASE)) >> U(64 - GRAM_BITS)).astype(np.int64)
    first = np.flatnonzero(inside & (before == 0))
    place = np.cumsum(inside) - 1
    script = np.maximum.reduceat(_SCRIPT[data[inside]], place[first]) if len(first) else np.zeros(0, np.int8)
    return grams, place[first], script, np.searchsorted(first, offsets)


def _without_letters(data: np.ndarray, offsets: np.ndarray) -> list[bool]:
    """Which texts have no letter; only those without an ASCII letter are decoded."""
    letters = np.concatenate([[0], np.cumsum((ALNUM[data] >= 97) & (ALNUM[data] <= 122))])
    return [not (letters[hi] > letters[lo] or any(map(str.isalpha, bytes(data[lo:hi]).decode("utf-8", "replace"))))
            for lo, hi in zip(offsets[:-1], offsets[1:])]


@dataclass
class LanguageModel:
    langs: list[str]
    grams: np.ndarray    # (2**GRAM_BITS, languages): log-odds of a run against the mean over languages
    scripts: np.ndarray  # (scripts, languages): whether a language is written in a script


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and, as counters below nought, scripts of words, by language."""
    for batch in batches:
        for lang in batch.column(1).unique().to_pylist():
            for _, data, offsets in byte_chunks(batch.column(0).filter(pa.array([x == lang for x in batch.column(1).to_pylist()]))):
                grams, _, script, _ = _grams(data, offsets)
                item, times = np.unique(np.concatenate([grams, -1 - script.astype(np.int64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(item), pa.string()), pa.array(item), pa.array(times)], names=["lang", "item", "n"])


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample_rows`` documents; only sums come to the driver."""
    sample = training_rows(docs, docs.select("doc_id", "lang"), "lang", sample_rows)
    sums = (sample.select("text", "label").mapInArrow(_count, "lang string, item long, n long")
            .groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(sums.lang.unique())
    counts, scripts = np.zeros((1 << GRAM_BITS, len(langs))), np.zeros((len(_NAMES), len(langs)))
    column = np.searchsorted(langs, sums.lang.to_numpy(str)) if langs else np.zeros(0, int)
    item, n = sums["item"].to_numpy(int), sums["n"].to_numpy(float)
    counts[item[item >= 0], column[item >= 0]] = n[item >= 0]
    scripts[-1 - item[item < 0], column[item < 0]] = n[item < 0]
    odds = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * (1 << GRAM_BITS))) if langs else counts
    return LanguageModel(langs, (odds - odds.mean(axis=1, keepdims=True) if langs else odds).astype(np.float32),
                         scripts >= 0.001 * np.maximum(scripts.sum(axis=0), 1))


def best_paths(scores: np.ndarray, bounds: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of each word, when every change within a text costs ``switch``.

    ``scores`` is (words, languages); words of text ``i`` are ``bounds[i]:bounds[i + 1]``. All texts advance
    together, a word at a time.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")  # texts longer than t
    number = np.min_scalar_type(scores.shape[1])  # the narrowest type that can number all languages
    came = np.zeros(scores.shape, number)
    own = np.arange(scores.shape[1], dtype=number)
    state = np.zeros((len(order), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        now = state[:n]
        top = now.argmax(axis=1)
        other = now[np.arange(n), top][:, None] - switch
        at = starts[:n] + t
        came[at] = np.where(now >= other, own, top[:, None])
        state[:n] = np.maximum(now, other) + scores[at]
    path = np.zeros(len(scores), number)
    here = state.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        path[at] = here[:active[t]]
        here[:active[t]] = came[at, here[:active[t]]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, result: str) -> DataFrame:
    """``docs`` with a struct column ``result``: ``lang``, ``score``, and the spans of one language each
    (``langs`` and the numbers of their first words, ``starts``).

    A word's script leaves only the languages written in it (all, if none is); the letters' runs score those.
    ``lang`` is the language of the most bytes of words and ``score`` their share. A text that is null or has no
    letter is ``und`` with a score of nought and no spans. Only ``text`` is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs, grams, scripts = shared.value.langs, shared.value.grams, shared.value.scripts
        barred = np.where(scripts | ~scripts.any(axis=1, keepdims=True), 0, -1e4).astype(np.float32)

        def label(parts: list, out: list) -> None:
            """Paths for the texts whose word scores have been gathered."""
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
            size = np.concatenate([p[1] for p in parts])
            path = best_paths(np.concatenate([p[0] for p in parts]), bounds)
            for lo, hi, unknown in zip(bounds[:-1], bounds[1:], [x for p in parts for x in p[3]]):
                if unknown or not langs:
                    out.append(("und", 0.0, [], []))
                    continue
                own = path[lo:hi]
                share = np.bincount(own, size[lo:hi], len(langs)) / size[lo:hi].sum()
                turns = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
                out.append((langs[share.argmax()], float(share.max()), [langs[i] for i in own[turns]], turns.tolist()))

        for column in texts:
            out, parts, held = [], [], 0
            for _, data, offsets in byte_chunks(column):
                runs, first, script, bounds = _grams(data, offsets)
                total = np.concatenate([np.zeros((1, len(langs))), np.cumsum(grams[runs], axis=0, dtype=np.float64)])
                ends = np.append(first[1:], len(runs))[:len(first)]
                parts.append(((total[ends] - total[first]).astype(np.float32) + barred[script], ends - first, bounds, _without_letters(data, offsets)))
                held += len(first)
                if held >= BATCH_WORDS:
                    label(parts, out)
                    parts, held = [], 0
            if parts:
                label(parts, out)
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.int32())))],
                names=["lang", "score", "langs", "starts"])

    return docs.withColumn(result, F.arrow_udf(run, RESULT).asNondeterministic()("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; ``lang`` teaches."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs)
    found = identify_languages(docs.select("doc_id", "text"), model, "found")
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.langs").alias("langs"), F.col("found.starts").alias("starts"))
