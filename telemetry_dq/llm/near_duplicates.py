"""Near-duplicate documents: exact Jaccard links found through bottom-k sketches."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.llm.columns import free_name
from telemetry_dq.llm.components import groups_from_lists
from telemetry_dq.llm.words import SPACED, U, Words, byte_chunks, shingle_hashes
from telemetry_dq.session import cut_lineage
from telemetry_dq.sources.tables import bounded_broadcast, read_table

BROADCAST_ROWS = 500_000
SKETCH = 32         # retained values per document
MISS = 1e-6         # accepted chance that two sets just similar enough share too few of them


def _least_overlap(percent: int) -> int:
    """Of the ``SKETCH`` smallest values of a union, how many two similar sets have in common but
    for a chance below ``MISS`` (each value is common with the chance of the similarity)."""
    p, below = percent / 100, 0.0
    for shared in range(SKETCH + 1):
        below += math.comb(SKETCH, shared) * p ** shared * (1 - p) ** (SKETCH - shared)
        if below > MISS:
            return max(1, shared)
    return SKETCH


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in byte_chunks(column):
        hashes, bounds = shingle_hashes(Words(data, offsets, SPACED), width)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            # Shifted into the signed range, so that Spark sorts the values alike.
            yield np.unique((hashes[lo:hi] ^ U(1 << 63)).view(np.int64))


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame, width: int, with_set: bool = False) -> DataFrame:
    """Per text: ``doc_id``, ``key``, the number of distinct shingles, a digest of the set, and its smallest
    hashes (``with_set``: the whole set)."""
    keep = None if with_set else SKETCH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node, parts = [], [], []
            for values in _shingle_sets(batch.column(2), width):
                n.append(len(values))
                node.append(_digest(values))
                parts.append(values[:keep])
            ends = np.cumsum([0, *map(len, parts)])
            flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(node, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["doc_id", "key", "n", "node", "hashes"])

    return docs.select("doc_id", "key", "text").mapInArrow(
        run, "doc_id long, key long, n long, node binary, hashes array<long>")


def _rows_with(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of ``keys``; up to a fixed number of keys, texts needn't move for it."""
    return docs.join(bounded_broadcast(keys, BROADCAST_ROWS), "key", "left_semi")


def _similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar: first by the sketch of their union, then on their
    full sets, which are made again from the texts of the documents concerned only."""
    known = nodes.select("node", "n", "hashes", "key")
    left = known.select(*[F.col(c).alias(f"{c}_a") for c in known.columns])
    right = known.select(*[F.col(c).alias(f"{c}_b") for c in known.columns])
    near = (pairs.join(left, F.col("a") == F.col("node_a")).join(right, F.col("b") == F.col("node_b"))
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .withColumn("union", F.slice(F.array_sort(F.array_union("hashes_a", "hashes_b")), 1, SKETCH))
            .withColumn("both", F.size(F.array_intersect("union", F.array_intersect("hashes_a", "hashes_b"))))
            .where(F.col("both") >= F.least(F.lit(_least_overlap(percent)), F.ceil(F.size("union") * percent / 100)))
            .select("a", "b", "key_a", "key_b"))
    near = cut_lineage(near, "candidates")
    keys = cut_lineage(near.select(F.explode(F.array("key_a", "key_b")).alias("key")).distinct(), "keys")
    full = (sketches(_rows_with(docs, keys), width, with_set=True)
            .select("node", F.col("hashes").alias("set")).dropDuplicates(["node"]))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (near.select("a", "b").join(full.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
            .join(full.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .where(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * percent)
            .select("a", "b"))


def _shared_values(nodes: DataFrame) -> DataFrame:
    """``(node, n, size, shared)``: the retained values that other documents hold too, rarest first."""
    values = nodes.select("node", F.explode("hashes").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    shared = (values.join(common, "value").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("held", "value"))).alias("shared")))  # SKETCH at most
    return nodes.select("node", "n", F.size("hashes").alias("size")).join(shared, "node")


def _need(n: Column, percent: int) -> Column:
    """How many retained values a set of ``n`` shares at least with a similar one."""
    return (F.when(n * 100 <= SKETCH * percent, F.ceil(n * percent / 100))  # both sketches are whole sets
            .otherwise(F.lit(_least_overlap(percent))))


def _size_class(percent: int) -> Column:
    """Similar sets are in the same or in neighbouring classes."""
    return F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9)


def _inverted_lists(shared: DataFrame, percent: int) -> DataFrame:
    """``(value, size_class, node, weight)``: where similar documents are sure to meet.

    If two sketches share at least ``need`` values, then, rarest first, they share one among the first
    ``size - need + 1``. So a passage common to many documents is left out unless it makes up most of a
    document. Each document enters its own size class and the next, since similar sets have similar sizes.
    """
    alone = F.col("size") - F.size("shared")  # values held once come first
    first = (F.col("size") - _need(F.col("n"), percent) + 1 - alone).cast("int")
    return (shared.where(first > 0)
            .select("node", F.aggregate("shared", F.lit(0).cast("long"), lambda t, x: t + x["held"]).alias("weight"),
                    F.explode(F.slice("shared", F.lit(1), first)).alias("item"), _size_class(percent).alias("step"))
            .select("node", "weight", F.col("item.value").alias("value"),
                    F.explode(F.array("step", F.col("step") + 1)).alias("size_class")))


def _may_match(percent: int):
    """Sizes, shared parts and sketches allow for a similar pair, and this is the first list that it shares."""
    def condition(one: str, other: str) -> Column:
        n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
        common = F.array_intersect(f"{one}.values", f"{other}.values")
        most = F.least(f"{one}.common", f"{other}.common")  # the intersection can't be larger
        return ((most * (100 + percent) >= (n + m) * percent)
                & (F.col("size_class") == F.greatest(f"{one}.step", f"{other}.step"))
                & (F.size(common) >= _need(F.greatest(n, m), percent)) & (common[0] == F.col("value")))
    return condition


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``/100, directly or through others.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of the group) and ``kept``
    (``doc_id = component_id``). Words are runs of anything but ASCII white space, A-Z in lower
    case. A text of fewer words is one shingle; a null text or one without words has none and is
    linked with nothing. Rows with the same text, and texts with the same set, are one group from
    the start. A null doc_id has its group's smallest id, or null if there is none, and is kept
    only in the latter case. Repeated ids count row by row.

    Documents that share retained hash values meet in inverted lists. The weight there is how common a
    document's values are: in a group of copies the heaviest is close to the original, so most of the
    group joins up through it. Every link rests on full sets.
    """
    source = docs.select("doc_id", "text").withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    rows = cut_lineage(sketches(source, width), "sketches")
    classes = rows.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.min("n").alias("n"), F.min("hashes").alias("hashes"))
    classes = cut_lineage(classes, "classes")
    shared = cut_lineage(_shared_values(classes), "shared")

    def traits(nodes: DataFrame) -> DataFrame:
        """Size, sketch, and how much of its set each node shares with any other of them."""
        keys = cut_lineage(classes.join(nodes, "node").select("node", "key"), "keys")
        sets = sketches(_rows_with(source, keys.select("key").distinct()), width, with_set=True).select("node", "hashes")
        alone = (sets.dropDuplicates(["node"]).select(F.xxhash64("node").alias("id"), F.explode("hashes").alias("value"))
                 .groupBy("value").agg(F.count("*").alias("held"), F.min("id").alias("id")).where("held = 1")
                 .groupBy("id").agg(F.count("*").alias("alone")))
        return (shared.join(keys.select("node", F.xxhash64("node").alias("id")), "node").join(alone, "id", "left")
                .select("node", F.struct("n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"),
                                         _size_class(percent).alias("step"), F.col("shared.value").alias("values")).alias("trait")))

    groups = groups_from_lists(_inverted_lists(shared, percent), ["value", "size_class"],
                               lambda pairs: _similar(pairs, source, classes, width, percent), traits, _may_match(percent))

    ids = classes.select("node", "doc_id")
    named = groups.join(ids, "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = named.join(smallest, "component").select("node", "smallest")
    labels = (ids.join(named, "node", "left")
              .select("node", F.coalesce("smallest", "doc_id").alias("component_id")))
    return (rows.join(labels, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, and the same columns.

    Rows are told apart by a number of their own, so repeated ids and null ids do no harm. The numbered rows are
    stored first: numbers made anew at each read would depend on how the files are split over tasks.
    """
    row = free_name(docs, "row")
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), width, percent)
    extra = cut_lineage(groups.where(~F.col("kept")).select(F.col("doc_id").alias(row)), "extra")
    return numbered.join(bounded_broadcast(extra, BROADCAST_ROWS), row, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)
