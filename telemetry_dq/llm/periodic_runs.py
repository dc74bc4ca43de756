"""Stretches of text that repeat themselves word for word, such as looping output or copied table rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_dq.llm.words import EXACT, Words, byte_chunks

LEAST_REPEATS = 4  # a run holds its period at least so many times
LEAST_WORDS = 6    # and has at least so many words
SPLIT_ROUNDS = 64  # splitting only saves work, so segments that still shrink by then go on to the scan as they are

RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def frequent_segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, segment)`` of the words that can belong to a run.

    Every word of a run occurs at least ``LEAST_REPEATS`` times in it. A word that is rarer within its segment
    (at first its text) splits it, which makes other words rare within the parts, and so on until nothing changes.
    """
    at, segment = np.arange(len(words)), text
    done: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(SPLIT_ROUNDS):
        if not len(at):
            break
        _, which, times = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        rare = times[which] < LEAST_REPEATS
        shrinks = np.zeros(segment[-1] + 1, bool)
        shrinks[segment[rare]] = True
        stable = ~shrinks[segment]
        done.append((at[stable], segment[stable]))
        at, segment = at[~rare & ~stable], segment[~rare & ~stable]
        at, segment = _renumbered(at, segment)
    done.append((at, segment))
    at = np.concatenate([x for x, _ in done])
    order = np.argsort(at, kind="stable")
    at = at[order]
    return _renumbered(at, text[at])


def _renumbered(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the unbroken stretches of positions with one owner; those too short for a run go."""
    if not len(at):
        return at, at
    opens = np.concatenate([[True], (np.diff(at) != 1) | (owner[1:] != owner[:-1])])
    segment = np.cumsum(opens) - 1
    long = np.bincount(segment)[segment] >= LEAST_WORDS
    kept = segment[long]
    return at[long], np.cumsum(np.concatenate([[False], kept[1:] != kept[:-1]])) if len(kept) else kept


def _ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal pairs get equal numbers."""
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def _lags(words: np.ndarray, segment: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(segment, lag)`` wherever a run can have that period; each run's is among them.

    Lags are scanned in narrow bands. Within a run of period ``q`` a block of words that is as long as two periods
    comes again ``q`` words later and at no other distance of the band. So comparing the blocks at a few
    places of each segment with those one lag further on is enough. Blocks are compared by rank: blocks of twice the length
    take theirs from the ranks of their halves, so equal ranks mean equal words.
    """
    sizes = np.bincount(segment)
    ends = np.cumsum(sizes)
    width, ranks = 1, words  # ranks of all blocks of ``width`` words
    low, longest = 1, int(sizes.max())
    while max(LEAST_WORDS, LEAST_REPEATS * low) <= longest:
        high = low + low // 4
        block = 2 * high - 1
        while 2 * width <= block:
            ranks = _ranks(ranks[:-width], ranks[width:])
            width *= 2
        places = np.arange(0, len(words), 3 * low - 2 * high + 2)
        room = ends[segment[places]] - places
        for_band = (sizes[segment[places]] >= LEAST_REPEATS * low) & (room >= block + low)
        places, room = places[for_band], room[for_band]
        lags = np.arange(low, high + 1)
        matches, lag = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        for q in lags:
            fits = np.flatnonzero(room >= block + q)
            here = places[fits]
            same = ranks[here] == ranks[here + q]
            here, fits = here[same], fits[same]
            fits = fits[ranks[here + block - width] == ranks[here + block - width + q]]
            matches[fits] += 1
            lag[fits] = q
        once = matches == 1  # a block that comes again at two distances has a shorter period
        yield from sorted(set(zip(segment[places[once]].tolist(), lag[once].tolist())), key=lambda x: x[1])
        low = high + 1


def periodic_runs(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, sorted. ``words`` holds a number for each distinct word and ``text``
    the number of the text that each word belongs to."""
    at, segment = frequent_segments(words, text)
    if not len(at):
        return []
    first = np.searchsorted(segment, np.arange(segment[-1] + 2))
    found: dict[tuple[int, int], int] = {}
    for number, q in _lags(words[at], segment):
        begin = at[first[number]]
        part = words[begin:begin + first[number + 1] - first[number]]
        same = np.concatenate([[False], part[:-q] == part[q:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for lo, hi in zip(edges[0::2].tolist(), edges[1::2].tolist()):
            length = hi - lo + q
            if length >= max(LEAST_WORDS, LEAST_REPEATS * q):
                found.setdefault((int(begin) + lo, length), q)  # shorter periods come first
    return sorted((start, length, q) for (start, length), q in found.items())


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of the given words, one space between them."""
    sizes = end - start + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
    out = data[np.minimum(flat, len(data) - 1)] if len(data) else np.zeros(0, np.uint8)
    out[offsets[1:] - 1] = 0x20
    stay = np.ones(len(out), bool)
    stay[offsets[bounds[1:][np.diff(bounds) > 0]] - 1] = False  # no space after a text's last word
    cuts = np.concatenate([[0], np.cumsum(stay)])[offsets[bounds]]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(out[stay])])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in byte_chunks(batch.column(1)):
            found = Words(data, offsets, EXACT)
            bounds = found.bounds
            counts = np.diff(bounds)
            text = np.repeat(np.arange(len(counts)), counts)
            runs = periodic_runs(np.unique(found.hash, return_inverse=True)[1], text)
            drop = np.zeros(len(text) + 1, np.int64)
            for start, length, period in runs:
                drop[start + period] += 1
                drop[start + length] -= 1
            stay = np.cumsum(drop[:-1]) == 0
            table = np.array(runs, np.int64).reshape(-1, 3)
            owner = text[table[:, 0]]
            ends = np.searchsorted(owner, np.arange(len(counts) + 1))
            fields = [table[:, 0] - bounds[owner], table[:, 1], table[:, 2]]
            kept = np.concatenate([[0], np.cumsum(stay)])[bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(counts)), pa.array(counts),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])),
                 _joined(data, found.start[stay], found.end[stay], kept).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``, the ``runs`` of its text, and ``collapsed``, the text
    with each run cut down to its first period and one space between words.

    Words are runs of anything but ASCII white space and are numbered from 0. A run is a stretch of words with a
    smallest ``period`` (words so far apart are the same) that it holds ``LEAST_REPEATS`` times at least, has
    ``LEAST_WORDS`` words or more, and can't be extended on either side. Runs may overlap; a word goes if any run has
    it after its first period. Texts that are null, empty or blank have no words, no runs and an empty ``collapsed``.
    Repeated rows and ids are judged row by row; other columns are ignored. Texts never move between tasks.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, RESULT)


def run_digests(docs: DataFrame) -> DataFrame:
    """A line for each document: ``n_runs``, the run with the most repeats (``start``, ``length``, ``period``,
    ``exponent_milli``: thousandths of repeats), and checksums of all its runs and of what stays of the text."""
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
