"""Documents ranked by their words for each of a set of items: the items are indexed, the documents stream past."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_dq.llm.words import ALNUM, Words, byte_chunks
from telemetry_dq.session import cut_lineage
from telemetry_dq.sources.tables import read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
POSTINGS_PER_PASS = 2_000_000  # about how many entries of the index tasks hold at a time; more items take more passes
SCORES_AT_ONCE = 1 << 22
MERGE_GROUPS = 64              # the tasks' best rows of an item are merged in so many groups first


@dataclass
class ItemIndex:
    """Inverted index over the items' terms: where each term occurs and how often."""

    items: np.ndarray       # number of each item's row
    hashes: np.ndarray      # of the terms, ascending
    letters: np.ndarray     # bytes of all terms, in that order
    first_letter: np.ndarray
    first_posting: np.ndarray
    item: np.ndarray        # per posting: place in ``items``, times
    times: np.ndarray

    @staticmethod
    def build(postings: pa.Table) -> ItemIndex:
        """From rows ``(row, term, times)``."""
        terms = postings["term"].combine_chunks().dictionary_encode()
        terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
        found = [(Words(data, offsets, ALNUM).hash, data, offsets) for _, data, offsets in byte_chunks(terms.dictionary, 1 << 40)]
        hashes, data, offsets = found[0] if found else (np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(1, np.int64))
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term = place[terms.indices.to_numpy()]
        by_term = np.argsort(term, kind="stable")
        items, item = np.unique(postings["row"].to_numpy(), return_inverse=True)
        sizes = np.diff(offsets)[order]
        first_letter = np.concatenate([[0], np.cumsum(sizes)])
        letters = data[_ranges(offsets[:-1][order], sizes)]
        return ItemIndex(items, hashes[order], letters, first_letter, np.searchsorted(term[by_term], np.arange(len(order) + 1)),
                         item[by_term], postings["times"].to_numpy()[by_term])

    def look_up(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """``(word, term)`` for the words that are terms of the index: found by hash, confirmed letter by letter."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        term = np.minimum(np.searchsorted(self.hashes, words.hash), len(self.hashes) - 1)
        sizes = words.end - words.start
        word = np.flatnonzero((self.hashes[term] == words.hash) & (np.diff(self.first_letter)[term] == sizes))
        term, sizes = term[word], sizes[word]
        if len(word):
            differ = ALNUM[data[_ranges(words.start[word], sizes)]] != self.letters[_ranges(self.first_letter[term], sizes)]
            same = ~np.logical_or.reduceat(differ, np.cumsum(sizes) - sizes)
            word, term = word[same], term[same]
        return word, term


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for each pair, one after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


def _term_counts(index: ItemIndex, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: its first row, each text's number of terms, and ``(text, term, times)`` for the index's terms."""
    for row, data, offsets in byte_chunks(texts):
        words = Words(data, offsets, ALNUM)
        counts = np.diff(words.bounds)
        word, term = index.look_up(data, words)
        text = np.repeat(np.arange(len(counts)), counts)[word]
        pair, times = np.unique(text * max(len(index.hashes), 1) + term, return_counts=True)
        yield row, counts, pair // max(len(index.hashes), 1), pair % max(len(index.hashes), 1), times


class BestRows:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.item = np.zeros(0, np.int64)
        self.score, self.doc = self.item, self.item
        self.least = np.ones(items, np.int64)  # what a document must reach

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        stay = rank < self.k
        self.item, self.score, self.doc = item[stay], score[stay], doc[stay]
        full = rank == self.k - 1
        self.least[item[full]] = score[full]


def _search(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """``(row, doc_id, score, part)``: each task's ``k`` best documents for each item of the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value.hashes) + 2, np.int64)  # documents with each term, then all documents and all terms
        for batch in batches:
            for _, counts, _, term, _ in _term_counts(shared.value, batch.column(1)):
                held[:-2] += np.bincount(term, minlength=len(held) - 2)
                held[-2:] += np.count_nonzero(counts), counts.sum()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    sums = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(index.hashes) + 2, np.int64)
    held[sums["term"].to_numpy()] = sums["n"].to_numpy()
    n_docs, n_terms = int(held[-2]), int(held[-1])
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held[:-2] + 1))).astype(np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        best = BestRows(len(own.items), k)
        spread = np.diff(own.first_posting)
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy()
            for row, counts, text, term, times in _term_counts(own, batch.column(1)):
                length = 25 + 75 * counts * n_docs // max(n_terms, 1)
                value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[text]))
                step = max(1, SCORES_AT_ONCE // max(len(own.items), 1))
                for low in range(0, len(counts), step):
                    lo, hi = np.searchsorted(text, [low, low + step])
                    posting = _ranges(own.first_posting[term[lo:hi]], spread[term[lo:hi]])
                    each = spread[term[lo:hi]]
                    scores = np.zeros(min(step, len(counts) - low) * len(own.items), np.int64)
                    np.add.at(scores, np.repeat((text[lo:hi] - low) * len(own.items), each) + own.item[posting],
                              np.repeat(value[lo:hi], each) * own.times[posting])
                    scores = scores.reshape(min(step, len(counts) - low), len(own.items))
                    at, item = np.nonzero(scores >= best.least)
                    if len(at):
                        best.add(item, scores[at, item], ids[row + low + at])
        part = TaskContext.get().partitionId() % MERGE_GROUPS
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.items[best.item]), pa.array(best.doc, mask=best.doc == np.iinfo(np.int64).max), pa.array(best.score),
             pa.array(np.full(len(best.item), part))], names=["row", "doc_id", "score", "part"])

    return docs.mapInArrow(rank, "row long, doc_id long, score long, part long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, postings_per_pass: int = POSTINGS_PER_PASS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of ``items`` (``item_id``, ``text``) the ``k`` documents of
    ``docs`` (``doc_id``, ``text``) with the highest scores above nought, equal ones by ascending ``doc_id``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case. A term counts the
    more, the fewer documents have it; its repeats in a document count less and less, and less in long documents. An
    item's repeated terms count each time. Texts that are null or have no terms match nothing. Rows that
    share an id are ranked each on its own; documents without an id come last among equals.

    Tasks hold the index of a bounded part of the items and keep only their ``k`` best documents for each, so
    documents never move. Further parts take further passes over them.
    """
    rows = cut_lineage(items.select("item_id", "text").withColumn("row", F.monotonically_increasing_id()), "items")
    upper, lower = "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123)))
    postings = (rows.select("row", F.explode(F.regexp_extract_all(F.translate("text", upper, lower), F.lit(TERM), F.lit(0))).alias("term"))
                .groupBy("row", "term").agg(F.count("*").alias("times")))
    postings = cut_lineage(postings, "postings")
    parts = max(1, -(-postings.count() // postings_per_pass))
    docs = docs.select("doc_id", "text")
    found = None
    for part in range(parts):
        index = ItemIndex.build(postings.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).toArrow())
        best = _search(docs, index, k)
        best = best if parts == 1 else cut_lineage(best, "best")
        found = best if found is None else found.unionAll(best)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for group in (["row", "part"], ["row"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return found.join(rows.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each item of the ``benchmark`` table."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
