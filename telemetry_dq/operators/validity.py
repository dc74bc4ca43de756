"""Per-conversion QA verdict, and the timeliness and consistency rule families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions.grading import pct, strict_grade, to_alerts
from telemetry_dq.functions.params import micros, not_blank, s
from telemetry_dq.operators.consent import consent_state
from telemetry_dq.operators.gate import missing_required
from telemetry_dq.operators.ordering import previous_in_key
from telemetry_dq.session import cut_lineage
from telemetry_dq.sources.tables import EVENT_KEY_COLUMNS

VALIDITY_COLUMNS = EVENT_KEY_COLUMNS + ["business_key", "required_ok", "timing_ok", "user_ok",
                                        "consent_ok", "unique_ok", "valid"]


def event_validity(ev: DataFrame, facts: DataFrame, contracts: DataFrame,
                   payment_timing: DataFrame, claim_timing: DataFrame) -> DataFrame:
    """Verdict per payment_completed and claim_submitted row: required values, timing against
    the backend, user id, consent, and no earlier copy of its key in the same session.

    Copies are ordered on the raw conversion rows first (per key and time bucket, so a key
    with very many copies is spread out), and those rows are materialised once, because the
    consent lookup reads its input twice and would otherwise repeat the ordering.
    """
    name = F.col("event_name")
    rows = (ev.where(name.isin("payment_completed", "claim_submitted"))
            .withColumn("business_key", F.when(name == "payment_completed", s("transaction_id"))
                        .otherwise(s("claim_id")))
            .withColumn("_session", s("session_id")))
    keyed = not_blank(F.col("business_key"))
    # Blank keys always pass.
    blank_rows = (rows.where(~keyed | F.col("business_key").isNull())
                  .withColumn("_first", F.lit(True)))
    keyed_rows = previous_in_key(rows.where(keyed),
                                 ["event_name", "business_key", "user_pseudo_id", "_session"],
                                 ["event_timestamp", "received_at"], first_col="_first"
                                 ).drop("prev_ts")
    ordered = cut_lineage(keyed_rows.unionByName(blank_rows), "event_validity_rows")
    with_state = consent_state(ordered, facts)
    checked = missing_required(with_state, contracts)
    verdicts = (payment_timing.select(F.lit("payment_completed").alias("_vn"),
                                      F.col("transaction_id").alias("_vk"), "verdict")
                .unionByName(claim_timing.select(F.lit("claim_submitted").alias("_vn"),
                                                 F.col("claim_id").alias("_vk"), "verdict")))
    j = checked.join(verdicts, (name == F.col("_vn")) & (F.col("business_key") == F.col("_vk")),
                     "left")
    out = (j.withColumn("required_ok", F.coalesce(F.col("missing_count") == 0, F.lit(True)))
           .withColumn("timing_ok", keyed & F.coalesce(F.col("verdict") == "ok", F.lit(False)))
           .withColumn("user_ok", not_blank(s("user_id")))
           .withColumn("consent_ok", F.col("consent_state") == "granted")
           .withColumn("unique_ok", ~keyed | F.col("_first")))
    out = out.withColumn("valid", F.col("required_ok") & F.col("timing_ok") & F.col("user_ok")
                         & F.col("consent_ok") & F.col("unique_ok"))
    return out.select(*VALIDITY_COLUMNS)


TIMELINESS_RULES = [
    # (check id, description, warning share in percent)
    ("T-01", "received more than 1 hour after the event", 5.0),
    ("T-02", "received more than 24 hours after the event", 1.0),
    ("T-03", "event time more than 5 minutes after receipt (device clock ahead)", 0.0),
    ("T-04", "event time more than 30 days before receipt (device clock far off)", 0.0),
]


def timeliness_rules(ev: DataFrame) -> DataFrame:
    """Arrival-delay rules per event date and platform, in the alert schema with OK rows.

    The delay is ``received_at`` minus the event time. Late rows make daily results change
    after the fact; clocks ahead of receipt or months off make event dates wrong.
    """
    delay = micros(F.col("received_at")) - F.col("event_timestamp")
    hour, day = 3_600_000_000, 86_400_000_000
    fails = {"T-01": delay > hour, "T-02": delay > day,
             "T-03": delay < -5 * 60_000_000, "T-04": delay > 30 * day}
    g = ev.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(c).alias(k.replace("-", "_")) for k, c in fails.items()])
    entries = F.array(*[F.struct(F.lit(k).alias("check_id"),
                                 F.col(k.replace("-", "_")).alias("anomaly_count"),
                                 F.lit(warn).alias("_warn"))
                        for k, _, warn in TIMELINESS_RULES])
    rows = g.select("event_date", "platform", "total", F.inline(entries))
    rate = F.try_divide(F.lit(100.0) * F.col("anomaly_count"), F.col("total").cast("double"))
    status = F.when(rate > F.col("_warn"), "WARNING").otherwise("OK")
    return to_alerts(rows.withColumn("event_name", F.lit(None).cast("string"))
                     .withColumn("priority", F.lit("P1"))
                     .withColumn("anomaly_rate_pct", pct(F.col("anomaly_count"), F.col("total"), 2))
                     .withColumn("alert_status", status))


def consistency_rules(ev: DataFrame) -> DataFrame:
    """Consistency rules: related events and values that must agree, in the alert schema.

    * CS-01: copies of one transaction (payment_completed) disagree on amount or currency;
      charged to the dates and platforms of all its rows.
    * CS-02: an event stamped before the start of its own session (``session_id`` is the
      session's start second, or begins with it and an underscore).
    * CS-03: a device reporting more than one platform (after upper-casing).
    """
    name = F.col("event_name")
    txn = s("transaction_id")
    pay = (ev.where((name == "payment_completed") & not_blank(txn))
           .select("event_date", "platform", "event_name", txn.alias("_k"),
                   F.get(F.filter("event_params", lambda p: p["key"] == "amount"), 0)["value"]
                   ["double_value"].alias("_amt"), s("currency").alias("_cur")))
    per_key = pay.groupBy("_k").agg(
        (F.count_distinct(F.coalesce(F.col("_amt").cast("string"), F.lit("<null>")))
         + F.count_distinct(F.coalesce(F.col("_cur"), F.lit("<null>"))) > 2).alias("_bad"))
    cs1 = (pay.join(per_key, "_k")
           .groupBy("event_date", "platform", "event_name")
           .agg(F.count(F.lit(1)).alias("total"), F.count_if("_bad").alias("anomaly_count"))
           .withColumn("check_id", F.lit("CS-01")).withColumn("priority", F.lit("P0")))
    digits = F.regexp_extract(s("session_id"), "^([0-9]{1,12})(?:_|$)", 1)  # far longer numbers are no times
    session_start = digits.try_cast("bigint") * F.lit(1_000_000)
    cs2 = (ev.where(s("session_id").isNotNull())
           .groupBy("event_date", "platform", "event_name")
           .agg(F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("event_timestamp") < session_start).alias("anomaly_count"))
           .withColumn("check_id", F.lit("CS-02")).withColumn("priority", F.lit("P2")))
    dev = (ev.where(F.col("user_pseudo_id").isNotNull() & F.col("platform").isNotNull())
           .groupBy("user_pseudo_id")
           .agg(F.count_distinct(F.upper("platform")).alias("_n")))
    per_dev_day = (ev.where(F.col("user_pseudo_id").isNotNull())
                   .groupBy("event_date", "platform", "user_pseudo_id").agg(F.lit(1).alias("_x")))
    cs3 = (per_dev_day.join(dev, "user_pseudo_id")
           .groupBy("event_date", "platform")
           .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_n") > 1).alias("anomaly_count"))
           .withColumn("event_name", F.lit(None).cast("string"))
           .withColumn("check_id", F.lit("CS-03")).withColumn("priority", F.lit("P2")))
    out = cs1.unionByName(cs2).unionByName(cs3)
    rate = F.try_divide(F.lit(100.0) * F.col("anomaly_count"), F.col("total").cast("double"))
    return to_alerts(out.withColumn("anomaly_rate_pct", pct(F.col("anomaly_count"), F.col("total"), 2))
                     .withColumn("alert_status", strict_grade(rate, None, 0.0)))
