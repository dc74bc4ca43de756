"""Periodic runs against a search over all starts and periods. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from telemetry_dq.llm import periodic_runs


def _brute_force(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                runs.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in runs.items())


def _texts():
    rng = random.Random(11)
    texts = []
    for letters in ("a", "ab", "abc", "abcdefgh"):
        for n in (5, 6, 7, 23, 24, 120, 400):
            texts.append(rng.choices(letters, k=n))
    for _ in range(60):
        text = []
        while len(text) < 300:
            block = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 40))
            text += (block * rng.randint(1, 9))[:rng.randint(1, 200)]
        texts.append(text)
    inner = ["x", "y"] * 6 + ["z"]
    return [*texts, inner * 5, ["a"] * 3000, [*"ab"] * 2000 + [*"abc"] * 900, []]


def test_runs_equal_brute_force():
    texts = _texts()
    flat = np.array([ord(w) for t in texts for w in t])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    offset, expected = 0, []
    for t in texts:
        expected += [(start + offset, length, q) for start, length, q in _brute_force(t)]
        offset += len(t)
    assert periodic_runs.periodic_runs(flat, owner) == expected
    assert len(expected) > 100


def test_documents_with_runs(spark):
    loop = " ".join(["go", "on", "é"] * 5)
    rows = [(1, f"start  {loop}\nEnd end"), (2, None), (3, ""), (4, " \n "), (5, "a a a a a"), (6, "a a a a a a"), (None, loop), (None, loop), (7, "x\u0000 " * 6)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    found = periodic_runs.find_periodic_runs(docs).collect()
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, 18, [(1, 15, 3)], "start go on é End end"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 5, [], "a a a a a"),
        (6, 6, [(0, 6, 1)], "a"), (None, 15, [(0, 15, 3)], "go on é"), (None, 15, [(0, 15, 3)], "go on é"), (7, 6, [(0, 6, 1)], "x\u0000")]
    first = periodic_runs.run_digests(docs).where("doc_id = 1").first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 15, 3, 5000)
    assert periodic_runs.run_digests(docs.where("doc_id = 2")).first()[:6] == (2, 0, None, None, None, None)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
