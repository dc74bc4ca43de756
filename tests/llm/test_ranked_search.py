"""Ranked search against the same scores computed document by document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from telemetry_dq.llm.ranked_search import best_documents


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs, items, k):
    counts = [Counter(_terms(t)) for _, t in docs]
    n_docs, n_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(t for c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, _), c in zip(docs, counts):
            length = 25 + 75 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank + 1, doc, -less) for rank, (less, _, doc) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("postings_per_pass", [2_000_000, 60])
def test_ranking_equals_brute_force(spark, postings_per_pass):
    rng = random.Random(4)
    words = ["the", "The", "É", "é", "été", "x1", *("".join(rng.choices("abcd", k=rng.randint(1, 5))) for _ in range(150))]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))) for _ in range(300)]
    docs = [*enumerate(texts + texts[:40]), (None, texts[0]), (7, "same id, the"), (900, None), (901, ""), (902, " .. "), (903, "the " * 9000)]
    items = [*enumerate(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(25)), (3, "the été"), (50, None), (51, "?"), (52, "unheard"), (None, "x1")]
    found = best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(7),
                           spark.createDataFrame(items, "item_id long, text string"), 10, postings_per_pass)
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(docs, items, 10)


def test_empty_tables(spark):
    some, none = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([(1, 1, "a b")], []))
    assert best_documents(none, some).count() == best_documents(some, none).count() == best_documents(none, none).count() == 0
