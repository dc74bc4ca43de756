"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.llm.columns import free_name
from telemetry_dq.llm.words import ALNUM, BASE, U, Words, byte_chunks, mix
from telemetry_dq.session import cut_lineage
from telemetry_dq.sources.tables import read_table

WINDOWS_PER_PASS = 200_000  # bounds the tables sent to every task; a larger benchmark takes more passes

RESULT = "struct<n_words: long, hits: array<int>, items: array<string>>"


class PatternTable:
    """Shift and suffix tables for word patterns of one length.

    The search looks at the last words (a block) of the current window. A block that no pattern
    holds lets it skip the window's whole length; otherwise it moves on to where a pattern could
    end with that block. Only blocks that end a pattern lead to comparisons, and there only with
    patterns that also begin with the window's first block.
    """

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[int, int] = {}
        self.ends: dict[tuple[int, int], dict[bytes, set]] = {}

    def blocks(self, words: np.ndarray) -> list[int]:
        """Hash of the block ending at each word (from the block's last word on)."""
        return (words if self.block == 1 else mix(words[:-1] * U(BASE) + words[1:])).tolist()

    def add(self, words: np.ndarray, item: str | None) -> None:
        blocks = self.blocks(words)
        last = len(blocks) - 1
        for at, block in enumerate(blocks):
            self.shift[block] = min(self.shift.get(block, last + 1), last - at)
        self.ends.setdefault((blocks[0], blocks[last]), {}).setdefault(words.tobytes(), set()).add(item)

    def find(self, words: np.ndarray) -> Iterator[tuple[int, set]]:
        """``(first word, items)`` of every occurrence."""
        if len(words) < self.length:
            return
        blocks, shift, ends = self.blocks(words), self.shift, self.ends
        reach = self.length - self.block  # from a window's first block to its last
        skip, at, stop = reach + 1, reach, len(blocks)
        while at < stop:
            move = shift.get(blocks[at], skip)
            if move:
                at += move
                continue
            first = at - reach
            bucket = ends.get((blocks[first], blocks[at]))
            if bucket and (items := bucket.get(words[first:first + self.length].tobytes())):
                yield first, items
            at += 1


def pattern_passes(benchmark: DataFrame, window: int) -> Iterator[dict[int, PatternTable]]:
    """Tables by pattern length, in parts of bounded size; rows are fetched part by part."""
    tables: dict[int, PatternTable] = {}
    held = 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull())
    for item, text in rows.toLocalIterator():
        for _, data, offsets in byte_chunks(pa.array([text])):
            words = Words(data, offsets, ALNUM).hash
            size = min(window, len(words))
            for first in range(len(words) - size + 1 if size else 0):
                tables.setdefault(size, PatternTable(size)).add(words[first:first + size], item)
                held += 1
                if held == WINDOWS_PER_PASS:
                    yield tables
                    tables, held = {}, 0
    yield tables


def _search(tables):
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            counts, hits, items = [], [], []
            for _, data, offsets in byte_chunks(column):
                words = Words(data, offsets, ALNUM)
                counts.append(np.diff(words.bounds))
                for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
                    hit, found = set(), set()
                    for size, table in tables.value.items():
                        for first, owners in table.find(words.hash[lo:hi]):
                            hit.update(range(first, first + size))
                            found |= owners
                    hits.append(sorted(hit))
                    items.append(sorted(found - {None}))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], names=["n_words", "hits", "items"])
    return run


def search_benchmark(docs: DataFrame, benchmark: DataFrame, result: str, window: int = 13) -> DataFrame:
    """``docs`` with a struct column ``result``: ``n_words``, ``hits`` (positions of words inside an
    occurrence of a benchmark window) and ``items`` (ids of the items with an occurrence, sorted).

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case.
    A window is ``window`` consecutive words of an item; an item of fewer words is one window. A
    null or empty text has no words and no hits; such items match nothing. An item without an id
    marks words but isn't listed. Repeated items count once. Documents never move between tasks.
    """
    for number, tables in enumerate(pattern_passes(benchmark, window)):
        search = _search(docs.sparkSession.sparkContext.broadcast(tables))
        find = F.arrow_udf(search, RESULT).asNondeterministic()  # run once per row, whatever reads the result
        if number:
            docs = cut_lineage(docs, "searched")
            new = free_name(docs, "found")
            docs = docs.withColumn(new, find("text")).withColumn(result, F.struct(
                F.col(f"{new}.n_words"), F.array_sort(F.array_union(f"{result}.hits", f"{new}.hits")).alias("hits"),
                F.array_sort(F.array_union(f"{result}.items", f"{new}.items")).alias("items"))).drop(new)
        else:
            docs = docs.withColumn(result, find("text"))
    return docs


def is_contaminated(n_words, n_hit):
    """At least a twentieth of the words lie in benchmark windows."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with the same columns."""
    result = free_name(docs, "benchmark")
    found = search_benchmark(docs, benchmark, result, window)
    return found.where(~is_contaminated(F.col(f"{result}.n_words"), F.size(f"{result}.hits"))).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the ``benchmark`` table, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = search_benchmark(docs, read_table(spark, data_dir, "benchmark"), "found")
    n_words, n_hit = F.col("found.n_words"), F.size("found.hits").cast("long")
    return found.select(
        "doc_id", n_words.alias("n_words"), n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(n_words, n_hit).alias("contaminated"))
