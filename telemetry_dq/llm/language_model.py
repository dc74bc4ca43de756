"""Probability of documents under a model that mixes bit predictors, learned from the corpus itself.

A text is read as lower-case words, a space after each, and an end mark. Every byte is spelled as the few yes-or-no
decisions of a Huffman code, and several predictors give each decision's odds, every one from another hashed context.
Gated weights combine the odds, a last table corrects them, and the bits of all decisions add up. Contexts reach back
to the start of the word and, beyond it, to the topic; so a word is spelled once for all places with the same topic.
For whole words a second opinion comes from their counts in the corpus, however many words there are. How far each is
trusted follows from the document so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.llm.columns import free_name
from telemetry_dq.llm.words import BASE, SPACED, U, Words, byte_chunks, mix, prefix_hash, span_hash
from telemetry_dq.session import cut_lineage
from telemetry_dq.sources.tables import read_table

CONTEXTS = 5             # see Tokens.contexts
SLOT_BITS = 20           # counters for each context; more contexts than that share them
PARTS = 8                # the counters of a context travel in so many parts
TRAIN_BYTES = 64 << 20   # text that one task counts at least, but for what leaves cores idle
PIECE = 2 << 20          # text whose tokens are spelled together
LETTERS = 1 << 14        # spelled at a time
CHUNK_TEXT = 8 << 20     # text that is scored together with the counts of its words
FIRST_PIECE = 1 << 16    # a task counts little text at first, so that soon something is known to weigh
GATES = 2 * (CONTEXTS + 1)
STEPS_EACH = 4
STEPS = 24 * STEPS_EACH   # of the correcting table, for log-odds from -12 to 12
TOPICS = 15              # very frequent words that the latest of is remembered
ENDINGS = 4096           # classes of words by their last two bytes
END = 10


@dataclass
class Code:
    """Huffman code of bytes: for each byte its decisions, as places in ``node`` and ``bit``."""

    first: np.ndarray
    size: np.ndarray
    node: np.ndarray
    bit: np.ndarray

    @staticmethod
    def build(counts: np.ndarray) -> Code:
        heap = [(int(n) * 256 + 1, byte, ((byte, ()),)) for byte, n in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in counts]
        for node in range(256, 511):
            zero, one = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((zero, one)):
                for byte, _ in side[2]:
                    paths[byte].append((node - 256, bit))
            heapq.heappush(heap, (zero[0] + one[0], node, zero[2] + one[2]))
        paths = [p[::-1] for p in paths]  # from the root on
        size = np.array([len(p) for p in paths])
        flat = np.array([step for p in paths for step in p])
        return Code(np.cumsum(size) - size, size, flat[:, 0].astype(np.uint32), flat[:, 1])


class Tokens:
    """The tokens of a chunk's texts: its words in order, and an end after each text.

    ``topic`` is the latest of a few very frequent words before a token in its text (0: none yet), which mostly tells
    the language. Tokens that agree in word and topic are spelled once: ``kind`` gives each token's place among those.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray):
        words = Words(data, offsets, SPACED)
        counts = np.diff(words.bounds)
        n = len(counts)
        self.place = np.arange(len(words.hash)) + np.repeat(np.arange(n), counts)  # of the words among the tokens
        self.bounds = words.bounds + np.arange(n + 1)  # each text's tokens
        total = len(words.hash) + n
        self.hash, start, self.size, self.ending = np.zeros(total, U), np.zeros(total, np.int64), np.ones(total, np.int64), np.zeros(total, np.int64)
        self.hash[self.place], start[self.place], self.size[self.place] = words.hash, words.start, words.end - words.start + 1
        last = SPACED[data[words.end - 1]].astype(np.int64) * 256 + SPACED[data[np.maximum(words.end - 2, words.start)]]
        self.ending[self.place] = 1 + (last * 0x9E3779B1 >> 12) % (ENDINGS - 1)

        rank = np.minimum(np.searchsorted(frequent, self.hash), max(len(frequent) - 1, 0))
        common = frequent[rank] == self.hash if len(frequent) else np.zeros(total, bool)
        common[self.bounds[1:] - 1] = False
        latest = np.zeros(total, np.int64)
        latest[1:] = np.maximum.accumulate(np.where(common, np.arange(total), -1))[:-1]
        first = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.topic = np.where((latest >= first) & (np.arange(total) > first), rank[np.maximum(latest, 0)] + 1, 0)

        _, example, self.kind, self.times = np.unique(
            mix(self.hash + self.topic.astype(U) * U(BASE)), return_index=True, return_inverse=True, return_counts=True)
        size = self.size[example]
        self.first = np.cumsum(size) - size
        self.letter_of = np.repeat(np.arange(len(example)), size)  # which kind each spelled byte belongs to
        flat = np.arange(len(self.letter_of)) + np.repeat(start[example] - self.first, size)
        self.letters = SPACED[data[np.minimum(flat, len(data) - 1)]] if len(data) else np.zeros(len(flat), np.uint8)
        self.letters[self.first + size - 1] = np.where(self.hash[example] == 0, END, 0x20)
        self.about = self.topic[example].astype(np.uint32)

    def begins(self) -> np.ndarray:
        """For each spelled byte the first of its gates: one for bytes that begin a word, one for the others."""
        first = np.zeros(len(self.letters), np.int64)
        first[self.first] = CONTEXTS + 1
        return first

    def contexts(self) -> Iterator[np.ndarray]:
        """Hashes of what comes before each spelled byte: the last two, three or four bytes of the word, the topic with
        the last two, and with the whole word so far."""
        at = np.arange(len(self.letters)) - self.first[self.letter_of]
        seen = np.zeros(len(at), np.uint32)
        topic = self.about[self.letter_of] * np.uint32(0x85EBCA6B)
        for k in range(1, 5):
            before = np.zeros(len(at), np.uint32)
            before[k:] = np.where(at[k:] >= k, self.letters[:-k], 0)
            seen = seen << np.uint32(8) | before
            if k > 1:
                yield (seen + np.uint32(k)) * np.uint32(0x9E3779B1)
            if k == 2:
                yield (seen + np.uint32(9)) * np.uint32(0x9E3779B1) ^ topic
        hashes = prefix_hash(self.letters)
        yield (span_hash(hashes, self.first[self.letter_of], np.arange(len(at))) >> U(32)).astype(np.uint32) ^ topic


def _decisions(code: Code, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(byte, node, bit)`` of every decision."""
    size = code.size[data]
    ends = np.cumsum(size)
    byte = np.repeat(np.arange(len(data)), size)
    at = np.arange(len(byte)) + np.repeat(code.first[data] - (ends - size), size)
    return byte, code.node[at], code.bit[at]


def _spelled(code: Code, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """``(letter, bit, slots)`` of all decisions, ``LETTERS`` letters at a time; ``slots`` holds each context's counters."""
    contexts = list(tokens.contexts())
    for lo in range(0, len(tokens.letters), LETTERS):
        letter, node, bit = _decisions(code, tokens.letters[lo:lo + LETTERS])
        node *= np.uint32(0xC2B2AE35)
        slots = []
        for context in contexts:
            x = context[lo:lo + LETTERS][letter] ^ node
            x *= np.uint32(0x27D4EB2F)
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x165667B1)
            slots.append((x >> np.uint32(32 - SLOT_BITS)).astype(np.int64))
        yield letter + lo, bit, slots


@dataclass
class Mixer:
    """Everything that turns text into bits: the code, each context's log-odds, the weights and the correction."""

    code: Code
    odds: np.ndarray      # (CONTEXTS, slots), in sixteenths
    by_topic: np.ndarray  # (TOPICS + 1, ENDINGS): how much likelier such words are after that topic
    weights: np.ndarray   # (GATES, CONTEXTS)
    corrected: np.ndarray  # (GATES, STEPS + 1)

    @staticmethod
    def untaught(code: Code) -> Mixer:
        steps = (np.arange(STEPS + 1, dtype=np.float32) - STEPS / 2) / STEPS_EACH
        return Mixer(code, np.zeros((CONTEXTS, 1 << SLOT_BITS), np.int8), np.zeros((TOPICS + 1, ENDINGS), np.float32),
                     np.full((GATES, CONTEXTS), 0.3, np.float32), np.tile(steps, (GATES, 1)))

    def inputs(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(letter, bit, gate, odds)`` of the decisions; the gate tells how many contexts are known, and whether a word begins."""
        begins = tokens.begins()
        for letter, bit, slots in _spelled(self.code, tokens):
            yield letter, bit, *self.known(begins[letter], slots)

    def known(self, gate: np.ndarray, slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``(gate, odds)`` from the counters of each context; ``gate`` comes with where words begin."""
        found = np.stack([odds[at] for odds, at in zip(self.odds, slots)])
        for odds in found:
            gate += odds != 0
        return gate, found * np.float32(1 / 16)

    def mixed(self, gate: np.ndarray, odds: np.ndarray) -> np.ndarray:
        total = np.zeros(len(gate), np.float32)
        for weights, found in zip(np.ascontiguousarray(self.weights.T), odds):
            total += weights[gate] * found
        return np.clip(total, -11.9, 11.9, out=total)

    def refined(self, gate: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The mean of the mixed log-odds and of what came true at about such odds."""
        step = np.rint(total * np.float32(STEPS_EACH)).astype(np.int64)
        return (total + self.corrected.ravel()[gate * (STEPS + 1) + step + STEPS // 2]) * np.float32(0.5)

    def log_likelihood(self, tokens: Tokens) -> np.ndarray:
        """Natural logarithm of each token's probability, letter by letter."""
        each = np.zeros(len(tokens.times))
        for letter, bit, gate, odds in self.inputs(tokens):
            total = self.refined(gate, self.mixed(gate, odds))
            each += np.bincount(tokens.letter_of[letter], np.log1p(np.exp(np.where(bit == 1, -total, total))), len(each))
        return -each[tokens.kind]


class Lessons:
    """What one task's texts teach about weights and correction: each text is predicted from those counted before it."""

    def __init__(self, code: Code):
        self.mixer = Mixer.untaught(code)
        self.times = np.zeros(GATES, np.int64)
        self.came = np.zeros((2, GATES * (STEPS + 1)), np.int64)  # decisions at about such odds, and those that were 1

    def learn(self, bit: np.ndarray, gate: np.ndarray, odds: np.ndarray, rate: float = 0.16, step: int = 8192) -> None:
        """Go through the decisions once and move the weights after every few of them."""
        for lo in range(0, len(bit), step):
            b, g, o = bit[lo:lo + step], gate[lo:lo + step], odds[:, lo:lo + step]
            total = self.mixer.mixed(g, o)
            at = g * (STEPS + 1) + np.rint(total * np.float32(STEPS_EACH)).astype(np.int64) + STEPS // 2
            self.came[0] += np.bincount(at, minlength=self.came.shape[1])
            self.came[1] += np.bincount(at[b == 1], minlength=self.came.shape[1])
            error = b - 1 / (1 + np.exp(-total))
            times = np.bincount(g, minlength=GATES)
            self.times += times
            for k in range(CONTEXTS):
                self.mixer.weights[:, k] += rate * np.bincount(g, error * o[k], GATES) / np.sqrt(np.maximum(times, 1) * step)

    def sums(self) -> np.ndarray:
        """All of it as whole numbers that add up over tasks."""
        weights = np.rint(self.mixer.weights * self.times[:, None] * 1024.0).astype(np.int64)
        return np.concatenate([self.times, weights.ravel(), self.came.ravel()])

    @staticmethod
    def teach(mixer: Mixer, sums: np.ndarray) -> None:
        """Give ``mixer`` the mean weights of all tasks and the correction that follows from all their decisions."""
        times, weights, came = np.split(sums, [GATES, GATES * (CONTEXTS + 1)])
        taught = times > 0
        mixer.weights[taught] = weights.reshape(GATES, CONTEXTS)[taught] / (1024.0 * times[taught, None])
        n, ones = came.reshape(2, -1)
        steps = np.tile((np.arange(STEPS + 1) - STEPS / 2) / STEPS_EACH, GATES)
        share = np.clip((ones + 20 / (1 + np.exp(-steps))) / (n + 20), 1e-5, 1 - 1e-5)
        mixer.corrected = np.log(share / (1 - share)).reshape(GATES, STEPS + 1).astype(np.float32)


def _log_odds(held: np.ndarray) -> np.ndarray:
    """Log-odds in sixteenths from the counters of one context; nought if never seen."""
    n, ones = held >> 32, held & 0xFFFFFFFF
    odds = np.log((ones + 0.4) / (n - ones + 0.4)) * 16
    odds = np.where(np.abs(odds) < 1, np.copysign(1, odds), odds)
    return np.where(n > 0, np.clip(np.trunc(odds), -127, 127), 0).astype(np.int8)


def _letter_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte is read in all ``texts``; white space counts as the end of a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for _, data, offsets in byte_chunks(batch.column(0)):
                total += np.bincount(SPACED[data], minlength=256)
                total[END] += len(offsets) - 1
        total[0x20], total[0] = total[0], 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], names=["letter", "n"])

    sums = texts.select("text").mapInArrow(count, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(256, np.int64)
    counts[sums["letter"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _growing_pieces(column: pa.Array, read: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bytes, offsets)`` of texts to count together: about as much as was ``read`` before, within bounds."""
    column, row = column.cast(pa.large_string()).fill_null(""), 0
    while row < len(column):
        _, data, offsets = next(byte_chunks(column.slice(row), min(max(read, FIRST_PIECE), PIECE)))
        yield data, offsets
        row, read = row + len(offsets) - 1, read + len(data)


def _learn_mixer(train: DataFrame, frequent: np.ndarray, tasks: int) -> Mixer:
    """The model that all texts of ``train`` teach: its code, its counters, and how far to trust them.

    Weights need texts that the counters don't hold yet. So each task predicts every piece of text from those it counted
    before, learns from the outcome, and only then counts the piece.
    """
    code = Code.build(_letter_counts(train))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((CONTEXTS, 1 << SLOT_BITS), np.int64)  # decisions in the upper half, those that were 1 in the lower
        endings = np.zeros((TOPICS + 1) * ENDINGS, np.int64)
        lessons, read, renewed = Lessons(code), 0, 0
        for batch in batches:
            for data, offsets in _growing_pieces(batch.column(0), read):
                if read >= 2 * renewed and read:
                    lessons.mixer.odds, renewed = np.stack([_log_odds(h) for h in held]), read
                tokens = Tokens(data, offsets, frequent)
                endings += np.bincount(tokens.topic * ENDINGS + tokens.ending, minlength=len(endings))
                begins = tokens.begins()
                for letter, bit, slots in _spelled(code, tokens):
                    if renewed:
                        lessons.learn(bit, *lessons.mixer.known(begins[letter], slots))
                    one = (bit + (1 << 32)) * tokens.times[tokens.letter_of[letter]]
                    one = one.astype(np.int64)  # numpy adds many times slower if the type came with the pickled code
                    for counters, at in zip(held, slots):
                        np.add.at(counters, at, one)
                read += len(data)
        blocks = [*held.reshape(CONTEXTS * PARTS, -1), endings, lessons.sums()]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([_planes(b) for b in blocks], pa.binary())],
                                         names=["part", "counts"])

    def add(blocks: pa.Table) -> pa.Table:
        total = _unplanes(blocks["counts"][0].as_py())
        for block in blocks["counts"][1:]:
            total += _unplanes(block.as_py())
        return pa.table({"part": blocks["part"][:1], "counts": pa.array([_planes(total)], pa.binary())})

    sums = train.select("text").coalesce(tasks).mapInArrow(count, "part int, counts binary").withColumn("task", F.spark_partition_id() % 64)
    for group in (["part", "task"], ["part"]):  # no more than 64 blocks, or a 64th of all, meet in one task
        sums = sums.groupBy(*group).applyInArrow(lambda t: add(t).append_column("task", t["task"][:1]).select(["part", "task", "counts"]),
                                                 "part int, task int, counts binary")
    blocks = [_unplanes(b.as_py()) for b in sums.toArrow().sort_by("part")["counts"]]
    mixer = Mixer.untaught(code)
    if blocks:
        *held, endings, lessons = blocks
        mixer.odds = np.stack([_log_odds(h) for h in np.concatenate(held).reshape(CONTEXTS, -1)])
        endings = endings.reshape(TOPICS + 1, ENDINGS)
        share = (endings.sum(axis=0) + 1e-9) / (endings.sum() + 1e-9 * ENDINGS)
        by_topic = np.log((endings + 0.2 * share) / (endings.sum(axis=1, keepdims=True) + 0.2) / share)
        mixer.by_topic = by_topic.astype(np.float32)
        Lessons.teach(mixer, lessons)
    return mixer


def _planes(counts: np.ndarray) -> bytes:
    """First bytes of all numbers, then all second bytes and so on, which compresses well."""
    return counts.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def score_documents(docs: DataFrame, learn_from: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text`` and a boolean column ``learn_from``): ``doc_id``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

    Tokens are words (runs of anything but ASCII white space, A-Z in lower case) and one end for each text. The rows
    marked by ``learn_from`` teach the model; a null mark counts as false. ``n_known`` tokens occur in them.
    ``base_score`` is the log10 probability by word counts with one added to each, ``score`` that of the model. A null or
    empty text is its end alone. Repeated rows and ids are scored, and teach, row by row.

    Word counts have no size limit: texts are dealt out in chunks, each asks once for its distinct words, and
    their counts come back to it. Only tables of fixed size reach every task.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col(learn_from), F.lit(False)).alias("learn"))
    train = rows.where("learn").select("doc_id", "text")
    total, n_texts = rows.agg(F.sum(F.octet_length("text").cast("long")), F.count_if("learn")).first()
    chunks = (total or 0) // CHUNK_TEXT + 1
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64), F.length("text")), F.lit(chunks)))

    def ask(texts: pa.Table) -> pa.Table:
        """The chunk's distinct words, and how often they occur in its learning texts."""
        words, times = [np.zeros(0, U)], [np.zeros(0, np.int64)]
        learns = _column(texts, "learn").to_numpy(zero_copy_only=False)
        for row, data, offsets in byte_chunks(_column(texts, "text")):
            found = Words(data, offsets, SPACED)
            words.append(found.hash)
            times.append(np.repeat(learns[row:row + len(offsets) - 1], np.diff(found.bounds)))
        word, which = np.unique(np.concatenate(words), return_inverse=True)
        n = np.bincount(which, np.concatenate(times), len(word)).astype(np.int64)
        return pa.table({"chunk": pa.array(np.full(len(word), texts["chunk"][0].as_py())), "word": pa.array(word.view(np.int64)), "n": pa.array(n)})

    asked = cut_lineage(dealt.groupBy("chunk").applyInArrow(lambda t: ask(t), "chunk long, word long, n long"), "words")
    known = asked.where("n > 0").groupBy("word").agg(F.sum("n").alias("total"))
    answers = asked.join(known, "word").select("chunk", "word", "total")
    n_words, n_train = known.agg(F.count("*"), F.coalesce(F.sum("total"), F.lit(0))).first()
    n_words, n_train = n_words + (n_texts > 0), n_train + n_texts
    top = known.orderBy(F.desc("total"), "word").limit(TOPICS).toArrow()["word"].to_numpy()
    frequent = np.sort(top.astype(np.int64).view(U))
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, (total or 0) // TRAIN_BYTES)
    mixer = docs.sparkSession.sparkContext.broadcast(_learn_mixer(train, frequent, tasks))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        word, times = _column(answers, "word").to_numpy().view(U), _column(answers, "total").to_numpy()
        order = np.argsort(word)
        word, times = np.append(word[order], U(0)), np.append(times[order], 0)
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        for _, data, offsets in byte_chunks(_column(texts, "text"), PIECE):
            tokens = Tokens(data, offsets, frequent)
            at = np.searchsorted(word[:-1], tokens.hash)
            count = np.where(word[at] == tokens.hash, times[at], 0)
            count[tokens.bounds[1:] - 1] = n_texts
            by_letters = mixer.value.log_likelihood(tokens)
            by_count = np.log(np.maximum(count, 1e-300) / max(n_train, 1)) + mixer.value.by_topic[tokens.topic, tokens.ending]
            sizes, first = np.diff(tokens.bounds), tokens.bounds[:-1]
            better = 1 / (1 + np.exp(np.clip(by_count - by_letters, -50, 50)))  # how far the letters were the better guess
            before = np.cumsum(better) - better
            past = np.arange(len(better)) - np.repeat(first, sizes)
            trust = (before - np.repeat(before[first], sizes) + 0.8) / (past + 4)
            both = np.logaddexp(np.log(trust) + by_letters, np.log1p(-trust) + by_count)
            for column, value in zip(columns, (
                    sizes, np.add.reduceat(count > 0, first, dtype=np.int64), np.add.reduceat(np.log10((count + 1) / (n_train + n_words + 1)), first),
                    np.add.reduceat(both, first) / np.log(10), np.add.reduceat(tokens.size, first))):
                column.append(value)
        n_tokens, n_known, base, own, size = (np.concatenate(c) for c in columns)
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array(n_tokens), "n_known": pa.array(n_known), "base_score": pa.array(base),
                         "score": pa.array(own), "bits_per_byte": pa.array(-own * np.log2(10) / size)})

    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda a, b: score(a, b), "doc_id long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that learns from six sevenths of them, chosen by a checksum of the id."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    mark = free_name(docs, "learn")
    scored = score_documents(docs.withColumn(mark, ~apart), mark)
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])
