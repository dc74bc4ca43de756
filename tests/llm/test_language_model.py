"""Document probabilities: counts against a plain recount, and whether they are probabilities at all.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetry_dq.llm import language_model
from telemetry_dq.llm.words import SPACED, Words


def _rows():
    rng = random.Random(2)
    words = ["the", "of", "É", "und", *("".join(rng.choices("abcdefg", k=rng.randint(1, 7))) for _ in range(300))]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 20, 200]))) for _ in range(120)]
    texts += [None, "", " \n\t ", "New WORDS here", "x" * 70_000, "the " * 30_000, texts[0], texts[0]]
    return [(i, t, i % 5 != 0) for i, t in enumerate(texts)] + [(1, "same id", True), (None, "no id", True), (None, None, None)]


def test_counts_equal_a_recount(spark):
    rows = _rows()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t, _ in rows]
    known = Counter(w for ws, (_, _, learn) in zip(tokens, rows) if learn for w in ws)
    n = known.total()
    expected = Counter((i, len(ws), sum(w in known for w in ws), n, round(sum(math.log10((known[w] + 1) / (n + len(known) + 1)) for w in ws), 5))
                       for ws, (i, _, _) in zip(tokens, rows))
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, learns boolean, score double").repartition(3)
    found = language_model.score_documents(docs, "learns").collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_next_bytes_have_a_total_chance_of_one():
    """The decisions of the code, with whatever odds, share out all of the chance."""
    rng = np.random.default_rng(1)
    code = language_model.Code.build(rng.integers(0, 1000, 256))
    _, node, bit = language_model._decisions(code, np.arange(256, dtype=np.uint8))
    chance = rng.random(255)
    each = np.multiply.reduceat(np.where(bit == 1, chance[node], 1 - chance[node]), code.first)
    assert each.sum() == pytest.approx(1)


def test_topic_is_the_latest_frequent_word_of_the_same_text():
    text = b"a the b of c" + b"d the"
    frequent = np.sort(Words(np.frombuffer(b"the of", np.uint8), np.array([0, 6]), SPACED).hash)
    tokens = language_model.Tokens(np.frombuffer(text, np.uint8), np.array([0, 12, 17, 17]), frequent)
    the, of = (1 + list(frequent).index(h) for h in (tokens.hash[1], tokens.hash[3]))
    assert tokens.topic.tolist() == [0, 0, the, the, of, of, 0, 0, the, 0]


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    total = language_model.document_likelihoods(spark, folder).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > total[0] > total[1]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, learns boolean")
    assert language_model.score_documents(none, "learns").count() == 0
    untaught = spark.createDataFrame([(1, "some text", False)], none.schema)
    assert language_model.score_documents(untaught, "learns").first().n_known == 0


def test_every_text_teaches_weights_and_code(spark):
    """Long texts and texts without an id do so too, and so do more texts than a few hundred."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=20_000)) for _ in range(4)] + ["z" * 50] * 400
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").coalesce(1)
    mixer = language_model._learn_mixer(docs, np.zeros(0, np.uint64), 1)
    assert not np.allclose(mixer.weights, 0.3)
    counts = language_model._letter_counts(docs)
    assert counts[ord("z")] == 400 * 50 and counts[language_model.END] == len(texts) and counts[0x20] == 4 * 19_999
    assert mixer.code.size.tolist() == language_model.Code.build(counts).size.tolist()
