"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests. ``docs`` has odd rows: nulls, empty texts, repeated rows and ids,
a very long text, and columns whose names clash with those that operators add.
"""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetry_dq.llm import (decontamination, language, near_duplicates, packing, quality,
                              repeated_passages, toxicity, url_filter, vector_search)
from telemetry_dq.session import cut_lineage

SCHEMA = "doc_id long, text string, row string, found string, drop string"


def _rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) for _ in range(6)) for _ in range(30)]
    texts += [t.replace(t.split()[7], "other", 1) for t in texts[:8]] + texts[:4]
    texts += [None, "", " \n ", "one", "one two", "1234 567", "É ü", " ".join(rng.choices(words, k=20_000))]
    rows = list(enumerate(texts))
    return rows + [rows[0], (3, "same id but another text"), (None, texts[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "r", "f", "d") for i, t in _rows()]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def test_near_duplicates_equal_brute_force(docs):
    sets, ids = [], []
    for i, text in _rows():
        w = (text or "").lower().split()
        sets.append(frozenset(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) if w else frozenset())
        ids.append(i)
    group = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, len(s), least[g]) for i, s, g in zip(ids, sets, group))
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def _near_copies(letters, size, n, gap):
    """Lines of ``n`` words of ``size`` letters, and a copy of each with one word changed: edit similarity is above 0.8."""
    rng = random.Random(n)
    lines = [["".join(rng.choices(letters, k=size)) for _ in range(n)] for _ in range(300)]
    copies = [[*line[:n // 2], "".join(rng.choices(letters, k=size)), *line[n // 2 + 1:]] for line in lines]
    return [gap.join(x) for x in lines + copies]


def test_benchmark_windows(spark, docs):
    long = _rows()[2][1]
    items = spark.createDataFrame([(1, " ".join(long.split()[5:25])), (2, "ONE, two"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: r.x for r in decontamination.search_benchmark(docs, items, "x").where("doc_id in (2, 5, 46)").collect()}
    assert found[2].hits == list(range(5, 25)) and found[2]["items"] == ["1"]
    assert found[5].hits == [] and found[46].hits == [0, 1] and found[46]["items"] == ["2"]
    assert decontamination.without_benchmark(docs, items).columns == docs.columns


def test_packing_round_trip(docs):
    encoding = packing.load_encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    pieces = []
    for r in packing.pack_documents(docs, window_tokens=20_000).collect():
        assert sum(r.sizes) == r.n_tokens == len(r.tokens) <= r.length
        cuts = np.cumsum([0, *r.sizes])
        pieces += [(i, start, r.tokens[lo:hi]) for i, start, lo, hi in zip(r.doc_ids, r.starts, cuts[:-1], cuts[1:])]
    long = max(_rows(), key=lambda r: len(r[1] or ""))
    assert encoding.decode([t for _, _, p in sorted(p for p in pieces if p[0] == long[0]) for t in p]) == long[1]
    assert sum(len(p[2]) for p in pieces) == sum(len(encoding.encode_ordinary(t or "")) for _, t in _rows())


def test_repeated_passages_equal_brute_force(docs):
    texts = [(i, (t or "").encode()) for i, t in _rows()]
    seen = Counter(t[p:p + 200] for _, t in texts for p in range(len(t) - 199))
    expected = Counter()
    for i, t in texts:
        gone = {q for p in range(len(t) - 199) if seen[t[p:p + 200]] > 1 for q in range(p, p + 200)}
        expected[i, bytes(b for q, b in enumerate(t) if q not in gone)] += 1
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected


def test_repeated_passages_keep_no_shuffled_texts_on_disk(spark, docs):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f and f.endswith(".data")}

    before = shuffled()
    out = repeated_passages.remove_repeated_passages(docs)
    assert sum(map(os.path.getsize, shuffled() - before)) < 10_000  # a count of bytes, but neither texts nor names
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # that of the answers: texts stay where they are
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("chunks_")]


@pytest.mark.parametrize("operator", [near_duplicates.without_near_duplicates, repeated_passages.remove_repeated_passages])
def test_rows_keep_their_numbers_when_files_are_split_anew(spark, scratch, operator):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts + texts[:20])), "doc_id long, text string").repartition(20).write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        out = operator(stored)
        spark.conf.set("spark.sql.files.minPartitionNum", "20")
        rows = out.collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    if "kept" in out.columns:
        assert {r.doc_id: r.kept.decode() for r in rows} == {i: "" if i % 60 < 20 else t for i, t in enumerate(texts + texts[:20])}
    else:
        assert sorted(r.text for r in rows) == sorted(texts)


def test_top_products_with_ties_and_odd_vectors(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(60)] + [(60, None), (61, [None, 1.0]), (62, [float("nan"), 1.0]), (63, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", vector_search.quantised(scale=1).alias("vector"))
    index = vector_search.build_index(vectors, "vec_id", "vector")
    found = vector_search.top_products(index, index[0].where("id in (0, 2)"), 3).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 1), (0, 2, 2, 1), (0, 3, 3, 1), (2, 1, 5, 5), (2, 2, 8, 5), (2, 3, 11, 5)]


def test_top_products_without_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    index = vector_search.build_index(none, "vec_id", "vector")
    assert vector_search.top_products(index, index[0], 5).count() == 0


def test_top_products_from_an_index_of_many_files(spark):
    x = np.random.default_rng(3).integers(-20, 20, (6000, 6))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, vector array<long>")
    index, *rest = vector_search.build_index(vectors, "vec_id", "vector")
    order = ["pivot", "distance", "id"]
    index = cut_lineage(index.repartitionByRange(40, *order).sortWithinPartitions(*order), "index")
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in vector_search.top_products((index, *rest), index.where("id % 100 = 0"), 5).collect()}
    expected = {}
    for q in range(0, len(x), 100):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        expected.update({(q, n + 1): (i, scores[i]) for n, i in enumerate(best)})
    assert found == expected


def test_page_verdicts_equal_sql(spark, sf001):
    statement = open(os.path.join(os.path.dirname(url_filter.__file__), "page_verdicts.sql")).read()
    duckdb.sql(f"CREATE OR REPLACE VIEW pages AS SELECT * FROM '{sf001}/pages.parquet'")
    assert Counter(map(tuple, url_filter.page_verdicts(spark, sf001).collect())) == Counter(duckdb.sql(statement).fetchall())


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.8)])
def test_held_out_precision_and_recall(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # some 3,000 documents to learn from
    scored = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    both = F.sum((F.col("predicted") * F.col(label)).cast("double"))
    precision, recall = scored.agg(both / F.sum("predicted"), both / F.sum(label)).first()
    print(f"{label}: precision {precision:.3f}, recall {recall:.3f}")
    assert min(precision, recall) >= least


def test_segments_of_a_long_text_take_linear_time():
    n = 30_000
    began = time.process_time()
    found = toxicity.segments(list(range(0, 100 * n, 100)), [1.0] * n, plain=-1.0)
    assert found == [(at, at + 1, 1.0) for at in range(0, 100 * n, 100)]
    assert time.process_time() - began < 5


@pytest.mark.parametrize("languages", [3, 127, 128, 200, 300])
def test_paths_equal_brute_force(languages):
    scores = np.random.default_rng(languages).normal(size=(4, languages)).astype(np.float32)
    scores[:, -2] += 2
    best = scores[0].astype(float)
    paths = [[i] for i in range(languages)]
    for row in scores[1:]:
        came = [max(range(languages), key=lambda j: best[j] - (1.5 if i != j else 0)) for i in range(languages)]
        best, paths = (np.array([best[j] - (1.5 if i != j else 0) + row[i] for i, j in enumerate(came)]),
                       [paths[j] + [i] for i, j in enumerate(came)])
    assert language.best_paths(scores, np.array([0, 4]), switch=1.5).tolist() == paths[best.argmax()]


def test_languages(spark, sf001, docs):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).join(known, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97
    model = language.learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    odd = language.identify_languages(docs, model, "x").where("text is null or text rlike '^[0-9 \\n]*$'").select("x.lang").distinct().collect()
    assert [r.lang for r in odd] == ["und"]
