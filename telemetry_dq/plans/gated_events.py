"""The accepted and quarantine tables of the ingest gate: filled by gating all events, mended by replays.

Both hold whole events with their ``consent_state`` and ``reject_reason`` (null if accepted), and with ``first_reason``, the
reason before the replay that stored the row (null if none did). Together they have every event exactly once at any time.
Rows are dealt out to the tables as they are computed, so each is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.operators.gate import gate_reason
from telemetry_dq.operators.taxonomy import migrate_params
from telemetry_dq.sources import snapshots
from telemetry_dq.sources.tables import EVENT_COLUMNS, EVENT_KEY_COLUMNS

STORED_COLUMNS = EVENT_COLUMNS + ["consent_state", "reject_reason", "first_reason"]
REPLAY_COLUMNS = EVENT_KEY_COLUMNS + ["first_reason", "reject_reason", "recovered"]


def store_gated_events(with_state: DataFrame, base: str) -> None:
    """Judge events that carry a ``consent_state`` and make them the new contents of both tables."""
    spark = with_state.sparkSession
    number, _ = snapshots.latest(spark, base)
    judged = (with_state.withColumn("reject_reason", gate_reason(F.col("consent_state")))
              .withColumn("first_reason", F.lit(None).cast("string")).select(*STORED_COLUMNS)
              .withColumn("accepted", F.col("reject_reason").isNull()))
    added = snapshots.add_split_folders(judged, base, {True: "accepted", False: "quarantine"}, "accepted")
    snapshots.publish(spark, base, number, {table: [folder] for table, folder in added.items()})


def read_gated_events(spark: SparkSession, base: str) -> DataFrame:
    """All events of both tables with ``accepted`` and ``reject_reason``."""
    columns = [c for c in STORED_COLUMNS if c not in ("reject_reason", "first_reason")]
    accepted = snapshots.read_snapshot(spark, base, "accepted").select(*columns, F.lit(None).cast("string").alias("reject_reason"))
    rows = accepted.unionByName(snapshots.read_snapshot(spark, base, "quarantine").select(*columns, "reject_reason"))
    return rows.withColumn("accepted", F.col("reject_reason").isNull())


def replay_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Repair quarantined events that used deprecated parameter keys and move those now valid to the accepted table.

    Returns a row per quarantined event: ``first_reason`` before the repair, ``reject_reason`` after it (null if none)
    and ``recovered``. Recovered events are stored repaired; the others stay as they came, with the new reason.
    Consent isn't looked up again. Accepted events are not rewritten, and both tables change at once. With
    nothing left to recover, a replay leaves them as they are.
    """
    number, tables = snapshots.latest(spark, base)
    held = snapshots.read_snapshot(spark, base, "quarantine").withColumn("first_reason", F.col("reject_reason"))
    repaired = migrate_params(held.withColumn("as_sent", F.col("event_params")))
    judged = (repaired.withColumn("reject_reason", gate_reason(F.col("consent_state")))
              .withColumn("recovered", F.col("reject_reason").isNull())
              .withColumn("event_params", F.when(F.col("recovered"), F.col("event_params")).otherwise(F.col("as_sent"))))
    added = snapshots.add_split_folders(judged.select(*STORED_COLUMNS, "recovered"), base,
                                        {True: "accepted", False: "quarantine"}, "recovered")
    good, left = (spark.read.parquet(f"{base}/{added[table]}") for table in ("accepted", "quarantine"))
    if not good.isEmpty():
        snapshots.publish(spark, base, number, {"accepted": [*tables["accepted"], added["accepted"]], "quarantine": [added["quarantine"]]})
    return good.unionByName(left).withColumn("recovered", F.col("reject_reason").isNull()).select(*REPLAY_COLUMNS)
