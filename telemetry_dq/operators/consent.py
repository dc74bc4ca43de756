"""Consent state and the privacy rules built on it.

``consent_state`` gives every event the analytics consent of its device at that moment. It is
an as-of lookup, computed without ever putting one device in one task: a device id can be a
placeholder shared by many real devices and hold a large share of all rows.

1. Rows are cut into time buckets (default one minute) per device.
2. The last fact of each (device, bucket) is a partial aggregate. A window over the buckets
   of each device (at most one row per bucket, so bounded by the time span, not by volume)
   carries the latest earlier fact into each bucket.
3. A window per (device, bucket) applies facts in time order to the bucket's events, seeded
   with that carry-in. Facts sort before events at the same instant (a consent event sees its
   own fact) and a denial sorts after a grant (a denial wins a tie).

NULL devices never match a fact; they take a spread-out surrogate key and read ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import day_window, pct, round_half_away
from telemetry_dq.functions.params import micros, not_blank, packed_bag, s, unpacked_bag

BUCKET_MICROS = 60_000_000
PLACE = ["_dev", "_b"]  # device (or what stands for it) and time bucket: what rows are dealt out by


def is_custom(col: str = "event_name"):
    """Custom events are all names other than the automatic and consent ones."""
    return ~F.col(col).isin(C.NON_CUSTOM_EVENTS)


def consent_facts(ev: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Consent facts ``(user_pseudo_id, fact_ts, consent)`` from events and stored history.

    Grants and declines are facts; ``consent_updated`` counts when its ``consent_analytics``
    parameter is ``granted`` or ``denied``; stored records count at ``changed_at``.
    """
    name = F.col("event_name")
    value = (F.when(name == "consent_granted", F.lit("granted"))
             .when(name == "consent_declined", F.lit("denied"))
             .when((name == "consent_updated")
                   & s("consent_analytics").isin("granted", "denied"), s("consent_analytics")))
    from_events = (ev.where(name.isin("consent_granted", "consent_declined", "consent_updated")
                            & F.col("user_pseudo_id").isNotNull())
                   .select("user_pseudo_id", F.col("event_timestamp").alias("fact_ts"),
                           value.alias("consent"))
                   .where(F.col("consent").isNotNull()))
    return from_events if records is None else from_events.unionByName(stored_facts(records))


def stored_facts(records: DataFrame) -> DataFrame:
    """Facts of the stored consent history; rows without a device, time or answer give none."""
    return (records.select("user_pseudo_id", micros(F.col("changed_at")).alias("fact_ts"),
                           F.col("consent_analytics").alias("consent"))
            .where(F.col("user_pseudo_id").isNotNull() & F.col("consent").isNotNull()
                   & F.col("fact_ts").isNotNull()))


def _fact_struct(ts, consent):
    # Ordered by time, then denial after grant, so max() is the fact in force and a denial
    # wins a tie.
    return F.struct(ts.alias("t"), (consent == "denied").alias("d"), consent.alias("v"))


def consent_state(events: DataFrame, facts: DataFrame, bucket_micros: int = BUCKET_MICROS,
                  state_col: str = "consent_state", null_spread: int = 64, with_place: bool = False) -> DataFrame:
    """Add ``state_col``: the value of the latest fact at or before each event, else
    ``unknown``. All input columns are kept; one output row per input row.

    Rows without a device take a surrogate key (spread over ``null_spread`` values so they
    form no hot partition) that no fact can carry, so they read ``unknown`` without a second
    pass over the events.

    ``with_place`` adds the columns ``PLACE``, by which the result is partitioned. They follow from
    device and time, so grouping by these and ``PLACE`` needs no further shuffle.
    """
    cols = events.columns
    surrogate = F.concat(F.lit("\u0000"),
                         F.pmod(F.col("event_timestamp"), F.lit(null_spread)).cast("string"))
    device = F.coalesce(F.col("user_pseudo_id"), surrogate)
    bucketed = events.withColumn("_b", F.floor(F.col("event_timestamp") / F.lit(bucket_micros)))

    # Facts are partitioned once; the per-bucket summary and the fact rows share that shuffle.
    f = (facts.select(F.col("user_pseudo_id").alias("_dev"), F.col("fact_ts").alias("_t"),
                      "consent", F.floor(F.col("fact_ts") / F.lit(bucket_micros)).alias("_b"))
         .where(F.col("_dev").isNotNull())
         .repartition("_dev", "_b"))
    fact = _fact_struct(F.col("_t"), F.col("consent"))
    fact_type = f.select(fact.alias("x")).schema["x"].dataType
    bucket_last = f.groupBy("_dev", "_b").agg(F.max(fact).alias("_last"))
    event_buckets = bucketed.select(device.alias("_dev"), "_b", F.lit(None).cast(fact_type).alias("_last"))
    # Unions are shuffled on the window keys explicitly: a union must not inherit the
    # partitioning of its inputs here, or rows of one device and bucket can stay apart.
    per_bucket = (bucket_last.unionByName(event_buckets)
                  .repartition("_dev", "_b")
                  .groupBy("_dev", "_b").agg(F.max("_last").alias("_last")))
    wb = Window.partitionBy("_dev").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(wb))
             .where(F.col("_carry").isNotNull())
             .select("_dev", "_b", F.col("_carry").alias("_fact")))

    # Within a bucket: carry-in first (its fact is from an earlier bucket), then facts and events by
    # time; facts before events at the same instant, a denial after a grant. Whole events are shuffled
    # here, so their parameters are packed, and what follows from a row's own columns is made afterwards.
    whole = "event_params" in cols
    rows = bucketed.withColumn("event_params", packed_bag()) if whole else bucketed
    marks = (f.select("_dev", "_b", fact.alias("_fact")).unionByName(carry)
             .select(*[(F.col("_dev") if c == "user_pseudo_id" else F.lit(None)).cast(rows.schema[c].dataType).alias(c) for c in cols],
                     "_b", "_fact"))
    stream = (rows.withColumn("_fact", F.lit(None).cast(fact_type)).unionByName(marks)
              .repartition(device, "_b").withColumn("_dev", device))
    is_event = F.col("_fact").isNull()
    wr = (Window.partitionBy("_dev", "_b")
          .orderBy(F.when(is_event, F.col("event_timestamp")).otherwise(F.col("_fact")["t"]),
                   F.when(is_event, 2).otherwise(F.col("_fact")["d"].cast("int")))
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (stream.withColumn("_in_force", F.last("_fact", ignorenulls=True).over(wr))
             .where(is_event)
             .withColumn(state_col, F.coalesce(F.col("_in_force")["v"], F.lit("unknown"))))
    if whole:
        found = found.withColumn("event_params", unpacked_bag(events.schema["event_params"].dataType))
    return found.select(*cols, state_col, *(PLACE if with_place else []))


def first_open_consent_audit(ev: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """New installs of D-1: how many sent custom events before answering consent, or never.

    A decline counts as an answer here; ``events_before_consent`` is the strict rule.
    """
    day, _ = day_window(as_of, 1)
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    per_device = (ev.where(F.col("event_date") == F.lit(day))
                  .groupBy("user_pseudo_id")
                  .agg(F.min(F.when(name == "first_open", ts)).alias("t_open"),
                       F.min(F.when(name.isin("consent_granted", "consent_declined"), ts))
                       .alias("t_consent"),
                       F.min(F.when(is_custom(), ts)).alias("t_custom"))
                  .where(F.col("t_open").isNotNull()))
    g = per_device.agg(
        F.count(F.lit(1)).alias("new_installs"),
        F.count_if(F.col("t_custom") < F.col("t_consent")).alias("pre_consent_custom_events"),
        F.count_if(F.col("t_consent").isNull() & F.col("t_custom").isNotNull())
        .alias("missing_consent_event"))
    return g.withColumn("violation_rate_pct",
                        pct(F.col("pre_consent_custom_events"), F.col("new_installs"), 2))


def events_before_consent(with_state: DataFrame) -> DataFrame:
    """Rule P-01: custom events while consent was denied or unknown, per event name."""
    bad = with_state.where(is_custom() & F.col("consent_state").isin("denied", "unknown"))
    return (bad.groupBy("event_name")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.count_distinct("user_pseudo_id").alias("devices"))
            .withColumn("priority", F.lit("P0"))
            .withColumn("alert_status", F.lit("CRITICAL")))


def user_id_before_consent(with_state: DataFrame) -> DataFrame:
    """Rule P-02: events carrying a user id while consent was not granted (one row)."""
    rows = with_state.where(not_blank(s("user_id")))
    viol = F.col("consent_state") != "granted"
    g = rows.agg(F.count(F.lit(1)).alias("rows_with_user_id"),
                 F.count_if(viol).alias("violations"),
                 F.count_distinct(F.when(viol, F.col("user_pseudo_id"))).alias("devices"))
    return (g.withColumn("priority", F.lit("P0"))
            .withColumn("alert_status",
                        F.when(F.col("violations") > 0, "CRITICAL").otherwise("OK")))


def first_session_consent(ev: DataFrame, session_micros: int = 30 * 60 * 1_000_000,
                          warn_pct: float = 5.0) -> DataFrame:
    """Rule P-03: share of first sessions without a consent answer, and with consent first.

    The first session of a device is [first first_open, +30 min). The install time per device
    is a partial aggregate; events meet it on (device, 30-minute bucket), the install side
    listing the one or two buckets its session touches, so even a device id shared by very
    many devices is spread over tasks. Rows are then aggregated per device again.
    """
    name = F.col("event_name")
    keyed = ev.where(F.col("user_pseudo_id").isNotNull())
    installs = (keyed.where(name == "first_open").groupBy("user_pseudo_id")
                .agg(F.min("event_timestamp").alias("_t0")))
    first_b = F.floor(F.col("_t0") / F.lit(session_micros))
    last_b = F.floor((F.col("_t0") + F.lit(session_micros - 1)) / F.lit(session_micros))
    install_buckets = installs.select("user_pseudo_id", "_t0",
                                      F.explode(F.sequence(first_b, last_b)).alias("_b"))
    rows = (keyed.select("user_pseudo_id", "event_name", "event_timestamp",
                         F.floor(F.col("event_timestamp") / F.lit(session_micros)).alias("_b"))
            .join(install_buckets, ["user_pseudo_id", "_b"])
            .where((F.col("event_timestamp") >= F.col("_t0"))
                   & (F.col("event_timestamp") < F.col("_t0") + F.lit(session_micros))))
    ts = F.col("event_timestamp")
    per_device = rows.groupBy("user_pseudo_id").agg(
        F.min(F.when(name.isin("consent_granted", "consent_declined"), ts)).alias("_c"),
        F.min(F.when(is_custom(), ts)).alias("_x"))
    g = per_device.agg(
        F.count(F.lit(1)).alias("first_sessions"),
        F.count_if(F.col("_c").isNull()).alias("without_consent"),
        F.count_if(F.col("_c").isNotNull()
                   & (F.col("_x").isNull() | (F.col("_c") < F.col("_x")))).alias("consent_first"))
    # A fleet with no installs still gives one row.
    g = g.select(
        F.col("first_sessions"),
        F.col("without_consent"),
        pct(F.col("without_consent"), F.col("first_sessions"), 2).alias("without_consent_pct"),
        F.col("consent_first"),
        pct(F.col("consent_first"), F.col("first_sessions"), 2).alias("consent_first_pct"))
    return (g.withColumn("priority", F.lit("P0"))
            .withColumn("alert_status", F.when(F.col("without_consent_pct") > warn_pct, "WARNING")
                        .otherwise("OK")))


def consent_source_present(ev: DataFrame) -> DataFrame:
    """Rule P-04: consent events that do not say where consent was given (OK rows kept)."""
    rows = ev.where(F.col("event_name").isin("consent_granted", "consent_declined",
                                             "consent_updated"))
    src = s("consent_source")
    g = (rows.groupBy("event_date", "event_name")
         .agg(F.count(F.lit(1)).alias("total"),
              F.count_if(src.isNull() | (src == "")).alias("anomaly_count")))
    return (g.withColumn("anomaly_rate_pct",
                         round_half_away(F.lit(100.0) * F.col("anomaly_count") / F.col("total"), 2))
            .withColumn("priority", F.lit("P1"))
            .withColumn("alert_status",
                        F.when(F.col("anomaly_count") > 0, "WARNING").otherwise("OK")))
