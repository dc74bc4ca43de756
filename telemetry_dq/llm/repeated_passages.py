"""Byte passages that repeat anywhere in a corpus, found by sorting suffixes bucket by bucket.

Two suffixes that agree for ``length`` bytes also agree, at some common distance below ``PERIOD``, in a
shorter string that starts at a position of a difference cover in both. So a first pass names the strings at
cover positions, which are a tenth of all, and sorts the names. Only suffixes just before a repeated name can
repeat themselves; a second pass sorts those. Both passes deal names out to buckets by their leading bits, and
one task sorts one bucket at a time. Names are hashes of the strings, so no text is moved for the sorting.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.llm.words import U, prefix_hash, span_hash
from telemetry_dq.session import cut_lineage, cut_lineage_by
from telemetry_dq.sources.tables import read_table

# Every difference modulo 133 is one between two of these positions.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
BUCKET_BYTES = 16 << 20  # text whose names one bucket takes
CHUNK_ROWS = 10          # 2**10 neighbouring rows are handled together

SAMPLE_BITS = ~U(0xFFFF)  # of the names of samples, which only tell where to look: the upper 48 bits do

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


class Chunk:
    """The bytes of neighbouring texts, and for each position how much of its text is left."""

    def __init__(self, texts: pa.Array):
        texts = [t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.binary())]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        place = np.int32 if len(self.data) < 1 << 31 else np.int64
        self.at = np.arange(len(self.data), dtype=place) - np.repeat(self.offsets[:-1].astype(place), self.sizes)
        self.left = np.repeat(self.sizes.astype(place), self.sizes) - self.at

    @cached_property
    def prefix(self) -> np.ndarray:
        return prefix_hash(self.data)

    def names(self, positions: np.ndarray, length: int) -> np.ndarray:
        return span_hash(self.prefix, positions, positions + length)

    def samples(self, length: int) -> np.ndarray:
        """Cover positions whose string lies within the text; texts too short to repeat have none."""
        whole = np.repeat(self.sizes >= length, self.sizes)
        return np.flatnonzero(_IN_COVER[self.at % PERIOD] & (self.left > length - PERIOD) & whole)

    def near(self, repeated: np.ndarray, length: int) -> np.ndarray:
        """Positions with room for ``length`` bytes and a repeated sample less than ``PERIOD`` further on."""
        total = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        total[repeated + 1] = 1
        total = np.cumsum(total)
        return np.flatnonzero((total[PERIOD:-1] > total[:-PERIOD - 1]) & (self.left >= length))


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table.schema.field(name).type)


def _packed(ranked: np.ndarray) -> bytes:
    """Ascending names as their differences, all first bytes before all second ones and so on: about a quarter compresses away."""
    return np.diff(ranked, prepend=U(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel()
    return np.cumsum(steps.astype(U), dtype=U)


def _deal(chunk: int, names: np.ndarray, bits: int) -> pa.Table:
    """The names of a chunk, one row for each bucket: every name once, and a mark if the chunk has it more often.

    So a passage held by a large part of all texts costs a bucket no more than one entry for each chunk.
    """
    found, times = np.unique(names, return_counts=True)
    cuts = _bucket_cuts(found, bits)
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "bucket": pa.array(full, pa.int64()), "chunk": pa.array([chunk] * len(full), pa.int64()),
        "names": pa.array([_packed(found[cuts[b]:cuts[b + 1]]) for b in full], pa.binary()),
        "often": pa.array([np.packbits(times[cuts[b]:cuts[b + 1]] > 1).tobytes() for b in full], pa.binary())})


def _bucket_cuts(ranked: np.ndarray, bits: int) -> np.ndarray:
    return np.searchsorted(ranked >> U(64 - bits), np.arange((1 << bits) + 1, dtype=U))


def _sort_bucket(table: pa.Table) -> pa.Table:
    """For each chunk, a bit for each name it sent: whether that name occurs more than once."""
    parts = [_unpacked(x.as_py()) for x in table["names"]]
    often = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(p)) for x, p in zip(table["often"], parts)]
    every = np.concatenate(parts)
    order = np.argsort(every)
    ranked = every[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
    again = np.empty(len(every), bool)
    again[order] = same[1:] | same[:-1]
    again |= np.concatenate(often).astype(bool)
    cuts = np.cumsum([0, *map(len, parts)])
    bits = [np.packbits(again[lo:hi]).tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])]
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "again": pa.array(bits, pa.binary())})


def _repeated(names: np.ndarray, answers: pa.Table, bits: int) -> np.ndarray:
    """Which of a chunk's names occur more than once, from the buckets' answers to what ``_deal`` sent them."""
    found, place = np.unique(names, return_inverse=True)
    cuts = _bucket_cuts(found, bits)
    again = np.zeros(len(found), bool)
    for bucket, answer in zip(answers["bucket"].to_pylist(), answers["again"]):
        lo, hi = cuts[bucket], cuts[bucket + 1]
        again[lo:hi] = np.unpackbits(np.frombuffer(answer.as_py(), np.uint8), count=hi - lo)
    return again[place]


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``starts`` and ``ends`` of the removed
    runs, and ``kept``, the other bytes in order (a run may end within a character). Texts are judged as UTF-8 as
    they came, so every copy of a passage goes, overlapping copies within a text included; none reaches from one
    text into the next. A null text is empty. Repeated rows are copies of one another. ``length`` must exceed
    ``PERIOD``. The rows are stored by chunk first: every pass must find the same texts in a chunk, and
    only names and answers move from then on.
    """
    short = length - PERIOD + 1
    rows = cut_lineage_by(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).select(
        F.shiftright("row", CHUNK_ROWS).alias("chunk"), "doc_id", "text"), "chunks", "chunk")
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(4, math.ceil(math.log2(total / BUCKET_BYTES + 1)))
    dealt, answered = "bucket long, chunk long, names binary, often binary", "bucket long, chunk long, again binary"

    def sample_names(texts: pa.Table) -> pa.Table:
        chunk = Chunk(_column(texts, "text"))
        return _deal(texts["chunk"][0].as_py(), chunk.names(chunk.samples(length), short) & SAMPLE_BITS, bits)

    def candidates(chunk: Chunk, answers: pa.Table) -> np.ndarray:
        samples = chunk.samples(length)
        return chunk.near(samples[_repeated(chunk.names(samples, short) & SAMPLE_BITS, answers, bits)], length)

    def close_names(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(_column(texts, "text"))
        return _deal(texts["chunk"][0].as_py(), chunk.names(candidates(chunk, answers), length), bits)

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(_column(texts, "text"))
        of_samples = answers["of_samples"].combine_chunks()
        at = candidates(chunk, answers.filter(of_samples))
        at = at[_repeated(chunk.names(at, length), answers.filter(pc.invert(of_samples)), bits)]
        edges = np.zeros(len(chunk.data) + 1, np.int32)
        edges[at] += 1
        edges[at + length] -= 1
        gone = np.zeros(len(chunk.data) + 2, np.int8)
        gone[1:-1] = np.cumsum(edges[:-1]) > 0
        runs = _runs(gone, chunk.offsets)
        stay = gone[1:-1] == 0
        kept = [chunk.data[lo:hi][stay[lo:hi]].tobytes() for lo, hi in zip(chunk.offsets[:-1], chunk.offsets[1:])]
        return pa.table({"doc_id": texts["doc_id"], "n_bytes": pa.array(chunk.sizes), "runs": runs, "kept": pa.array(kept, pa.binary())})

    first = cut_lineage(rows.groupBy("chunk").applyInArrow(lambda texts: sample_names(texts), dealt)
                        .groupBy("bucket").applyInArrow(lambda names: _sort_bucket(names), answered), "samples")
    second = cut_lineage(rows.groupBy("chunk").cogroup(first.groupBy("chunk")).applyInArrow(lambda a, b: close_names(a, b), dealt)
                         .groupBy("bucket").applyInArrow(lambda names: _sort_bucket(names), answered), "near_samples")
    answers = first.withColumn("of_samples", F.lit(True)).unionAll(second.withColumn("of_samples", F.lit(False)))
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda a, b: cut(a, b), "doc_id long, n_bytes long, runs array<int>, kept binary").select(
        "doc_id", "n_bytes", F.filter("runs", lambda x, i: i % 2 == 0).alias("starts"),
        F.filter("runs", lambda x, i: i % 2 == 1).alias("ends"), "kept")


def _runs(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Starts and ends, in turn, of the runs of ones in each text; ``mask`` has a nought before and after."""
    change = mask[1:] != mask[:-1]
    inner = offsets[1:-1]
    both = inner[(mask[inner] == 1) & (mask[inner + 1] == 1)]  # a run ends with its text, and another begins
    edges = np.sort(np.concatenate([np.flatnonzero(change), both, both]))
    starts, ends = edges[0::2], edges[1::2]
    text = np.searchsorted(offsets, starts, side="right") - 1
    flat = np.stack([starts - offsets[text], ends - offsets[text]], axis=1).ravel()
    bounds = 2 * np.searchsorted(text, np.arange(len(offsets)))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 200 bytes that occur twice are gone."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate(F.zip_with("ends", "starts", lambda e, s: (e - s).cast("long")), F.lit(0).cast("long"), lambda t, x: t + x)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
