"""Previous-row lookups within a key that stay spread out when one key is huge.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key in one task. Here
rows are ordered within (key, time bucket) instead, and the first row of a bucket takes the
last timestamp of the key's previous non-empty bucket from a small per-bucket summary (one
row per bucket, so a key holds at most span / bucket rows there, whatever its volume).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MICROS = 60_000_000


def previous_in_key(df: DataFrame, keys: list[str], order: list[str | Column],
                    ts: str = "event_timestamp", bucket_micros: int = BUCKET_MICROS,
                    prev_col: str = "prev_ts", first_col: str = "is_first") -> DataFrame:
    """Add ``prev_col`` (``ts`` of the previous row of the key in ``order``, NULL for the
    first row) and ``first_col`` (true for exactly one row per key: the first in order).

    ``order`` must start with ``ts``; ties after the last order column are broken
    arbitrarily, which only matters for identical copies.
    """
    b = F.floor(F.col(ts) / F.lit(bucket_micros))
    bucketed = df.withColumn("_bucket", b)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = (bucketed.withColumn("_prev_local", F.lag(ts).over(local))
            .withColumn("_rank_local", F.row_number().over(local)))
    buckets = bucketed.groupBy(*keys, "_bucket").agg(F.max(ts).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    carry = (buckets.withColumn("_carry", F.lag("_last").over(per_key))
             .select(*[F.col(k).alias(f"_c_{k}") for k in keys],
                     F.col("_bucket").alias("_c_bucket"), "_carry"))
    # NULL is a key value of its own, as in the windows above.
    cond = [rows[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys]
    joined = (rows.join(carry, cond + [rows["_bucket"] == carry["_c_bucket"]], "left")
              .drop(*[f"_c_{k}" for k in keys], "_c_bucket"))
    return (joined
            .withColumn(prev_col, F.coalesce(F.col("_prev_local"), F.col("_carry")))
            .withColumn(first_col, (F.col("_rank_local") == 1) & F.col("_carry").isNull())
            .drop("_bucket", "_prev_local", "_rank_local", "_carry"))


def keep_first(df: DataFrame, keys: list[str], order: list[str], count_col: str | None = None,
               nulls_first: bool = True) -> DataFrame:
    """One row per key: the row that is smallest in ``order`` (NULL first by default), with
    optionally ``count_col`` = rows of the key.

    Implemented as a ``min`` over an ordered struct, a partial aggregate: copies of one key
    are combined in each task before the shuffle, so a key with very many rows is cheap.
    Ties beyond ``order`` are broken by the remaining columns.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    parts = []
    for n, c in enumerate(order):
        present = F.col(c).isNotNull()
        parts.append((present if nulls_first else ~present).alias(f"_n{n}"))
        parts.append(F.col(c).alias(c))
    parts += [F.col(c).alias(c) for c in rest]
    aggs = [F.min(F.struct(*parts)).alias("_r")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    g = df.groupBy(*keys).agg(*aggs)
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + rest],
                    *([count_col] if count_col else []))
