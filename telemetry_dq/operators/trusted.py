"""One clean event table to report from: current names and keys, real traffic, consent, nothing twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions.params import blank, s
from telemetry_dq.operators.consent import PLACE, is_custom
from telemetry_dq.operators.ordering import keep_first
from telemetry_dq.operators.taxonomy import canonicalize_events, migrate_params
from telemetry_dq.session import cut_lineage
from telemetry_dq.sources.tables import EVENT_COLUMNS

KEYS = {"payment_completed": "transaction_id", "claim_submitted": "claim_id"}


def _conversion_key() -> Column:
    key = F.lit(None).cast("string")
    for name, param in KEYS.items():
        key = F.when(F.col("event_name") == name, s(param)).otherwise(key)
    return key


def drop_reason(consent: Column) -> Column:
    """The first reason for which an event can't be trusted by itself, else NULL."""
    return (F.when(s("environment").isin("debug", "staging"), "non_production")
            .when(is_custom() & (consent != "granted"), "no_consent")
            .when(F.col("event_name").isin(list(KEYS)) & blank(_conversion_key()), "no_key"))


def trusted_events(with_state: DataFrame, taxonomy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, dropped)`` from events that carry their ``consent_state``: the trusted events, and the number of
    rows dropped for each ``reason``.

    Names and keys are brought up to date and platforms put in upper case. Then go, in this order: debug and staging
    traffic, custom events without consent, conversions without their key, all but one of the rows that are equal in
    every column (NULL equals NULL, NaN equals NaN), and all but the earliest event of each transaction or claim.

    Rows dropped for a reason of their own are emptied, so that one aggregate both counts them and removes repeated
    deliveries; copies meet in partial aggregates before any shuffle. Events that come with their ``PLACE`` from the
    consent lookup are not shuffled again for it: copies are in one place.
    """
    place = [c for c in PLACE if c in with_state.columns]
    current = migrate_params(canonicalize_events(with_state, taxonomy)).withColumn("platform", F.upper("platform"))
    judged = current.withColumn("reason", drop_reason(F.col("consent_state")))
    emptied = judged.select("reason", *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in EVENT_COLUMNS], *place)
    once = emptied.groupBy("reason", *EVENT_COLUMNS, *place).agg(F.count("*").alias("copies")).drop(*place)
    once = cut_lineage(once, "trusted")

    rows = once.where("reason is null").select(*EVENT_COLUMNS, _conversion_key().alias("key"))
    order = ["event_timestamp", "received_at", "user_pseudo_id", "platform"]
    first = keep_first(rows.where("key is not null"), ["event_name", "key"], order, count_col="events", nulls_first=False)
    first = cut_lineage(first, "conversions")
    kept = rows.where("key is null").select(*EVENT_COLUMNS).unionByName(first.select(*EVENT_COLUMNS))

    counts = (once.select(F.coalesce("reason", F.lit("redelivered")).alias("reason"),
                          F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(F.col("copies")).alias("n"))
              .unionByName(first.select(F.lit("repeated_conversion").alias("reason"), (F.col("events") - 1).alias("n"))))
    return kept, counts.groupBy("reason").agg(F.sum("n").alias("rows")).where("rows > 0")
