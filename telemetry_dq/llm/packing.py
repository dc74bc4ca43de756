"""Whole documents packed into training sequences of several permitted lengths."""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from telemetry_dq.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
WINDOW_TOKENS = 4 << 20  # a task packs its documents in windows of about this many tokens

# How a byte-level vocabulary of ranks splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention, which is as
    dear as they are at 32,768 tokens, plus a fixed part for each sequence."""
    return length * (1 + length / 32768) + 32


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
             cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """Put pieces of the given sizes into sequences; returns ``(length, pieces)`` for each.

    Pieces go in from the largest to the smallest, each into the open sequence that it fills best.
    If none has room, a sequence opens at the permitted length with the lowest cost for each token
    that can still come into it, given the pieces left. At the end every sequence shrinks to the
    smallest permitted length that holds its pieces. No piece may exceed the largest length.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    down = [-sizes[i] for i in order]
    left = np.concatenate([np.cumsum([sizes[i] for i in order][::-1])[::-1], [0]]).tolist() if order else [0]
    prices = [(length, cost(length)) for length in lengths]
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with room r is open
    content: list[list[int]] = []
    filled: list[int] = []
    for rank, piece in enumerate(order):
        size = sizes[piece]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            same = open_by_room[room]
            into = same.pop()
            if not same:
                rooms &= ~(1 << room)
        else:
            def price(option: tuple[int, float]) -> float:
                spare = option[0] - size
                return option[1] / (size + min(spare, left[max(rank + 1, bisect_left(down, -spare))]))
            room = min((p for p in prices if p[0] >= size), key=price)[0]
            into = len(content)
            content.append([])
            filled.append(0)
        content[into].append(piece)
        filled[into] += size
        if room > size:
            open_by_room.setdefault(room - size, []).append(into)
            rooms |= 1 << (room - size)
    return [(lengths[bisect_left(lengths, total)], pieces) for total, pieces in zip(filled, content)]


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


SCHEMA = pa.schema([
    ("sequence_id", pa.int64()), ("length", pa.int32()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("starts", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def pack_documents(docs: DataFrame, vocabulary: str | None = None, lengths: Sequence[int] = LENGTHS,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenise every document and pack the tokens into sequences; one row per sequence.

    ``vocabulary`` is a file of byte-level token ranks on the submitting machine (default: the one
    in ``TOKENIZER_DIR``); its few hundred kilobytes are sent to the tasks. The result has
    ``sequence_id``, the permitted ``length`` (to pad to), ``n_tokens``, and for each piece in order
    its document (``doc_ids``), first token within the document (``starts``) and number of tokens
    (``sizes``), then the ``tokens`` themselves.

    Documents stay whole unless longer than the largest length; those are cut into pieces of that
    length and a rest. Null and empty texts have no tokens and appear in no sequence. Repeated rows
    are packed as often as they occur, and a null id stays null. Each task packs what it reads,
    window by window, so nothing is shuffled and memory stays bounded however large the input is;
    at the most a few sequences of each window are partly filled.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    longest = max(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        number = TaskContext.get().partitionId() << 40
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            bins = best_fit([len(p[2]) for p in pieces], lengths)
            for lo in range(0, len(bins), 256):  # about a megatoken a batch
                rows = []
                for length, members in bins[lo:lo + 256]:
                    parts = [pieces[m] for m in members]
                    tokens = np.concatenate([p[2] for p in parts])
                    rows.append((number, length, len(tokens), [p[0] for p in parts], [p[1] for p in parts],
                                 [len(p[2]) for p in parts], tokens))
                    number += 1
                columns = list(zip(*rows))
                ends = np.cumsum([0, *columns[2]])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(columns[6])))
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c, f.type) for c, f in zip(columns[:6], SCHEMA)], tokens], schema=SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.asarray(encoding.encode_ordinary(text.as_py() or ""), dtype=np.int32)
                for start in range(0, len(tokens), longest):
                    pieces.append((doc_id, start, tokens[start:start + longest]))
                held += len(tokens)
                if held >= window_tokens:
                    yield from packed()
                    pieces, held = [], 0
        if pieces:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(
        run, "sequence_id long, length int, n_tokens int, doc_ids array<long>, starts array<int>, "
             "sizes array<int>, tokens array<int>")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table as training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
