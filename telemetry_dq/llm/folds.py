"""Learning folds and bounded training samples for the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from, chosen by a checksum of the id
    (false for a null id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` labelled documents outside the held-out
    quarter: those whose ids hash lowest, so an even sample that is the same in every run.

    Only these ids are broadcast, so their number bounds what is sent and what a fit sees. An id
    labelled more than once takes its highest label; rows without a label or id take no part.
    """
    picked = (labelled.where(~held_out() & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), "doc_id")
