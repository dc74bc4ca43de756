"""Words and rolling hashes of many texts at once, computed on their UTF-8 bytes.

Arrow hands a task the texts of a batch as one byte buffer with offsets. The helpers here
work on that buffer with numpy, so no Python object is made per word. Hashes are polynomial
over the bytes modulo 2**64 (``sum(code[byte] * BASE**position)``), made independent of the
position by the inverse power, then mixed; equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
CHUNK_BYTES = 1 << 20      # texts are handled in chunks of about this many bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


CODES = mix(np.arange(1, 257, dtype=U) * U(BASE))


_POWERS: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """BASE**i and its inverse for i in 0..n and some way on: one table for each process, which grows with the longest text."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = CHUNK_BYTES + CHUNK_BYTES // 8  # enough for all chunks but those of longer texts
        while size < n:
            size *= 2
        tables = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            p = np.full(size + 1, base, dtype=U)
            p[0] = 1
            tables.append(np.cumprod(p, dtype=U, out=p))
        _POWERS[:] = tables
    return _POWERS


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; the hash of bytes [s, e) comes from two of them."""
    out = np.zeros(len(data) + 1, dtype=U)
    np.cumsum(CODES[data] * powers(len(data))[0][:len(data)], out=out[1:], dtype=U)
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start] + (end - start).astype(U))


def byte_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes; a longer text
    is a run of its own. A null text counts as empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def fold_table(is_word, lower: bool = True) -> np.ndarray:
    """For each byte its lower-case form (A-Z only), or 0 where it separates words."""
    table = np.zeros(256, dtype=np.uint8)
    for b in range(256):
        low = b + 32 if lower and 65 <= b <= 90 else b
        if is_word(low):
            table[b] = low
    return table


# Anything but ASCII white space belongs to a word.
SPACED = fold_table(lambda b: b not in (0x20, *range(0x09, 0x0E)) and b != 0)
# The same with every letter as it is.
EXACT = fold_table(lambda b: b not in (0x20, *range(0x09, 0x0E)) and b != 0, lower=False)
# ASCII letters and digits and everything beyond ASCII belong to a word.
ALNUM = fold_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


class Words:
    """The words of a chunk: byte spans, hashes, and where each text's words begin.

    Words of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        folded = table[data]
        inside = folded != 0
        if table is not ALNUM:
            inside |= data == 0  # a NUL byte is an ordinary character
        edge = np.ones(len(data) + 1, dtype=bool)  # a word cannot run on past this point
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        runs = inside[cuts[:-1]] if len(data) else np.zeros(0, dtype=bool)
        self.start, self.end = cuts[:-1][runs], cuts[1:][runs]
        self.bounds = np.searchsorted(self.start, offsets)
        self.hash = span_hash(prefix_hash(folded), self.start, self.end)


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and where each text's runs begin.

    A text of fewer words, but not none, has one run: all its words.
    """
    h, bounds = words.hash, words.bounds
    counts = np.diff(bounds)
    total = np.zeros(len(h), dtype=U)
    left = np.repeat(bounds[1:], counts) - np.arange(len(h))  # words from here to the text's end
    factor = 1
    for j in range(n):
        here = h[j:] * U(factor)
        total[:len(here)] += np.where(left[:len(here)] > j, here, U(0))
        factor = factor * BASE % (1 << 64)
    first = np.repeat(bounds[:-1], counts) == np.arange(len(h))
    whole = (left >= n) | first
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(runs)])
