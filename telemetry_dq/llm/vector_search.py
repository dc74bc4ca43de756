"""Exact top-k inner products through a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.session import cut_lineage
from telemetry_dq.sources.tables import read_table

PIVOTS = 64
PIVOT_ROWS = 4096     # vectors that pivots are chosen from
QUERY_BLOCK = 8192    # queries sent to the tasks at a time
ANNULUS = 1024        # vectors compared at a time


def quantised(vector: str = "embedding", scale: int = 256):
    """``floor(scale * x)`` of each component, or null if a component is null or not finite."""
    valid = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with noughts."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _lift(x: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that gives every vector the norm ``longest``. A query with a nought there is then
    the nearer to a vector, the larger their inner product."""
    rest = np.maximum(longest - (x * x).sum(axis=1), 0)
    return np.concatenate([x, np.sqrt(rest)[:, None]], axis=1)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T, 0))


def _far_apart(x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct rows, each the farthest from those before it."""
    chosen, gap = [0], _distances(x, x[:1])[:, 0]
    while len(chosen) < min(n, len(x)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


def build_index(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int, float, np.ndarray]:
    """``(pivot, distance, id, vector)`` in order of pivot and distance, with the width, the largest squared
    norm and the pivots. Equal keys are split over tasks by id."""
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    width, longest = width or 0, longest or 0.0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_ROWS).toArrow()["vector"].combine_chunks()
    sample = sample.combine_chunks() if isinstance(sample, pa.ChunkedArray) else sample
    pivots = _far_apart(_lift(_matrix(sample, width), longest), PIVOTS) if len(sample) else np.zeros((1, width + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = _distances(_lift(_matrix(batch.column(1), width), longest), pivots)
            near = gaps.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(near, pa.int32()), pa.array(gaps[np.arange(len(near)), near]), *batch.columns],
                names=["pivot", "distance", "id", "vector"])

    index = (rows.mapInArrow(place, "pivot int, distance double, id long, vector array<long>")
             .repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"))
    return cut_lineage(index, "index"), width, longest, pivots


def top_products(index: tuple[DataFrame, int, float, np.ndarray], queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row of ``queries`` (``id``, ``vector``) the ``k`` rows of the index
    with the highest inner product, ties to the smaller id. Rows with the query's own id don't count.

    Queries go to the tasks in blocks of fixed size, whatever their number. A task holds some runs of the index and
    puts each batch in order of pivot and distance. Pivot by pivot a query starts at the annulus of its own distance
    and moves outwards on both sides. By the triangle inequality a vector is at least as far from the query as their
    distances to the pivot differ, so a query stops where that exceeds the distance of its ``k``-th best so far.
    Vectors of different lengths are compared as if noughts followed the shorter. Repeated query ids each get their
    own rows.
    """
    rows, width, longest, pivots = index
    spark = rows.sparkSession
    results, block_ids, block_vectors = [], [], []

    def search(ids: np.ndarray, vectors: np.ndarray, number: int) -> DataFrame:
        lifted = np.concatenate([vectors, np.zeros((len(vectors), 1))], axis=1)
        block = spark.sparkContext.broadcast((ids, vectors, _distances(lifted, pivots), (vectors * vectors).sum(axis=1)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, x, to_pivot, norms = block.value
            best = np.full((len(own), k), -np.inf)
            who = np.full((len(own), k), np.iinfo(np.int64).max)
            for batch in batches:
                at, gap, vec_id = (batch.column(i).to_numpy() for i in range(3))
                placed = np.lexsort((vec_id, gap, at))  # a task may read several files, in any order
                at, gap, vec_id = at[placed], gap[placed], vec_id[placed]
                y = _matrix(batch.column(3), width)[placed]
                for pivot in np.unique(at):
                    lo, hi = np.searchsorted(at, [pivot, pivot + 1])
                    cuts = np.append(np.arange(lo, hi, ANNULUS), hi)
                    inner, outer = gap[cuts[:-1]], gap[cuts[1:] - 1]
                    away = np.maximum(np.maximum(inner - to_pivot[:, pivot, None], to_pivot[:, pivot, None] - outer), 0)
                    order = np.argsort(away, axis=1, kind="stable")
                    for step in range(order.shape[1]):
                        ring = order[:, step]
                        reach = np.sqrt(np.maximum(norms + longest - 2 * best[:, -1], 0))  # infinite before k are found
                        live = away[np.arange(len(own)), ring] <= reach * (1 + 1e-9) + 1e-6
                        if not live.any():
                            break
                        for r in np.unique(ring[live]):
                            q = np.flatnonzero(live & (ring == r))
                            ids_here = vec_id[cuts[r]:cuts[r + 1]]
                            score = x[q] @ y[cuts[r]:cuts[r + 1]].T  # whole numbers, exact in doubles
                            score[own[q][:, None] == ids_here] = -np.inf
                            all_scores = np.concatenate([best[q], score], axis=1)
                            all_ids = np.concatenate([who[q], np.broadcast_to(ids_here, score.shape)], axis=1)
                            pick = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                            best[q], who[q] = np.take_along_axis(all_scores, pick, 1), np.take_along_axis(all_ids, pick, 1)
            q, r = np.nonzero(best > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(q + number * QUERY_BLOCK), pa.array(own[q]), pa.array(who[q, r]),
                                              pa.array(best[q, r].astype(np.int64))], names=["query", "query_id", "id", "score"])

        return rows.mapInArrow(run, "query long, query_id long, id long, score long")

    for row in queries.select("id", "vector").toLocalIterator():
        block_ids.append(row.id)
        block_vectors.append(np.array([*row.vector, *[0] * (width - len(row.vector))], float))
        if len(block_ids) == QUERY_BLOCK:
            results.append(cut_lineage(search(np.array(block_ids), np.stack(block_vectors), len(results)), "found"))
            block_ids, block_vectors = [], []
    results.append(search(np.array(block_ids, np.int64), np.array(block_vectors).reshape(len(block_ids), width), len(results)))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, k)  # k from each task
    return (found.groupBy("query", "query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "row"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("id"), (-F.col("row.less")).alias("score")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth row of ``embeddings`` with all other rows.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised().alias("vector"))
    index = build_index(vectors, "vec_id", "vector")
    queries = index[0].where("id % 50 = 0")
    return top_products(index, queries, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
