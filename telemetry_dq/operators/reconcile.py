"""Fact tables and reconciliation against the systems of record.

Keys compare as exact strings. Everything here is aggregate-then-join: each side is reduced
to one row per key or per day before the join, so joins are between aggregates and a key that
repeats many times costs a partial aggregate, not a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_dq.functions.grading import round_half_away
from telemetry_dq.functions.params import app_version, d, micros, not_blank, s
from telemetry_dq.operators.taxonomy import events_named, migrate_params


def _earliest(rows: DataFrame, key: str, payload: list[Column]) -> DataFrame:
    """One row per key: the earliest by event_timestamp, then received_at, user_pseudo_id and
    platform (NULL first), with ``event_count`` = rows of the key.

    A ``min`` over an ordered struct is a partial aggregate, so copies of one key are
    combined in every task before the shuffle. The struct is projected first, so only the
    few output fields (not the parameter bag) travel through the aggregation.
    """
    order = F.struct(F.col("event_timestamp").alias("o1"), F.col("received_at").alias("o2"),
                     F.col("user_pseudo_id").isNotNull().alias("o3"),
                     F.col("user_pseudo_id").alias("o4"),
                     F.col("platform").isNotNull().alias("o5"), F.col("platform").alias("o6"),
                     *payload)
    return (rows.select(key, order.alias("_o"))
            .groupBy(key).agg(F.min("_o").alias("_r"), F.count(F.lit(1)).alias("event_count")))


def payment_facts(ev: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per transaction from payment_completed after legacy renames; earliest event."""
    # Key renames never change the name, so they run only on the rows that are kept.
    named = events_named(ev, taxonomy, "payment_completed")
    rows = (migrate_params(named)
            .withColumn("transaction_id", s("transaction_id"))
            .where(not_blank(F.col("transaction_id"))))
    payload = [F.col("event_date").alias("event_date"), s("user_id").alias("user_id"),
               d("amount").alias("amount"), s("currency").alias("currency"),
               s("payment_method").alias("payment_method"), s("is_retry").alias("is_retry")]
    g = _earliest(rows, "transaction_id", payload)
    return g.select("transaction_id", F.col("_r.o1").alias("event_timestamp"),
                    "_r.event_date", F.col("_r.o4").alias("user_pseudo_id"),
                    F.col("_r.o6").alias("platform"), "_r.user_id", "_r.amount", "_r.currency",
                    "_r.payment_method", "_r.is_retry", "event_count")


def claim_facts(ev: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per claim_id from claim submissions after legacy renames; earliest event."""
    named = events_named(ev, taxonomy, "claim_submitted")
    rows = (migrate_params(named)
            .withColumn("claim_id", s("claim_id"))
            .where(not_blank(F.col("claim_id"))))
    payload = [F.col("event_date").alias("event_date"), s("user_id").alias("user_id"),
               s("claim_type").alias("claim_type"), s("has_documents").alias("has_documents"),
               app_version().alias("app_version")]
    g = _earliest(rows, "claim_id", payload)
    return g.select("claim_id", F.col("_r.o1").alias("event_timestamp"), "_r.event_date",
                    F.col("_r.o4").alias("user_pseudo_id"), F.col("_r.o6").alias("platform"),
                    "_r.user_id", "_r.claim_type", "_r.has_documents", "_r.app_version",
                    "event_count")


def conflicting_outcomes(ev: DataFrame) -> DataFrame:
    """Transactions reported both as completed and as failed."""
    name = F.col("event_name")
    rows = (ev.where(name.isin("payment_completed", "payment_failed"))
            .withColumn("transaction_id", s("transaction_id"))
            .where(not_blank(F.col("transaction_id"))))
    ts = F.col("event_timestamp")
    g = rows.groupBy("transaction_id").agg(
        F.count_if(name == "payment_completed").alias("completed_events"),
        F.count_if(name == "payment_failed").alias("failed_events"),
        F.min(F.when(name == "payment_completed", ts)).alias("first_completed_ts"),
        F.min(F.when(name == "payment_failed", ts)).alias("first_failed_ts"))
    return (g.where((F.col("completed_events") > 0) & (F.col("failed_events") > 0))
            .withColumn("failed_first", F.col("first_failed_ts") < F.col("first_completed_ts")))


def reconcile_counts(event_daily: DataFrame, ledger_daily: DataFrame,
                     tolerance_pct: float) -> DataFrame:
    """Daily counts of both sides (full outer join on date); gap must stay under tolerance."""
    j = event_daily.join(ledger_daily, "event_date", "full_outer")
    ec = F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint")
    lc = F.coalesce(F.col("ledger_count"), F.lit(0)).cast("bigint")
    gap = F.try_divide(F.lit(100.0) * F.abs(ec - lc), lc.cast("double"))
    ok = (lc > 0) & (F.abs(ec - lc) * F.lit(100) < lc * F.lit(tolerance_pct))
    return j.select("event_date", ec.alias("event_count"), lc.alias("ledger_count"),
                    gap.alias("gap_pct"), F.lit("P0").alias("priority"),
                    F.when(ok, "OK").otherwise("CRITICAL").alias("alert_status"))


def reconcile_payment_counts(ev: DataFrame, ledger: DataFrame,
                             tolerance_pct: float = 2.0) -> DataFrame:
    events = (ev.where(F.col("event_name") == "payment_completed").groupBy("event_date")
              .agg(F.count(F.lit(1)).alias("event_count")))
    led = (ledger.where(F.col("status") == "succeeded")
           .groupBy(F.to_date("confirmed_at").alias("event_date"))
           .agg(F.count_distinct("transaction_id").alias("ledger_count")))
    return reconcile_counts(events, led, tolerance_pct)


def reconcile_claim_counts(ev: DataFrame, requests: DataFrame,
                           tolerance_pct: float = 1.0) -> DataFrame:
    events = (ev.where(F.col("event_name") == "claim_submitted").groupBy("event_date")
              .agg(F.count(F.lit(1)).alias("event_count")))
    acc = (requests.where(F.col("http_status") == 202)
           .groupBy(F.to_date("responded_at").alias("event_date"))
           .agg(F.count_distinct("claim_id").alias("ledger_count")))
    return reconcile_counts(events, acc, tolerance_pct)


def key_match(left: DataFrame, right: DataFrame, names=("event", "ledger")) -> DataFrame:
    """Counts of distinct keys on both sides and their overlap (one row)."""
    a, b = names
    l_ = left.select(F.col("key")).distinct().withColumn("_l", F.lit(True))
    r_ = right.select(F.col("key")).distinct().withColumn("_r", F.lit(True))
    j = l_.join(r_, "key", "full_outer")
    return j.agg(F.count_if(F.col("_l").isNotNull()).alias(f"{a}_keys"),
                 F.count_if(F.col("_r").isNotNull()).alias(f"{b}_keys"),
                 F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("matched"),
                 F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias(f"{a}_only"),
                 F.count_if(F.col("_l").isNull() & F.col("_r").isNotNull()).alias(f"{b}_only"))


def transaction_match_rate(ev: DataFrame, ledger: DataFrame, min_pct: float = 99.0) -> DataFrame:
    """Share of the provider's successful transactions found in the events."""
    e = (ev.where(F.col("event_name") == "payment_completed")
         .select(s("transaction_id").alias("key")).where(not_blank(F.col("key"))))
    l_ = ledger.where(F.col("status") == "succeeded").select(F.col("transaction_id").alias("key"))
    m = key_match(e, l_, ("event", "ledger"))
    rate = F.try_divide(F.lit(100.0) * F.col("matched"), F.col("ledger_keys").cast("double"))
    return (m.withColumn("match_rate_pct", rate)
            .withColumn("passed", F.coalesce(F.col("match_rate_pct") > min_pct, F.lit(False))))


def crm_user_match_rate(ev: DataFrame, crm: DataFrame) -> DataFrame:
    """Share of authenticated user ids in the events that exist in the customer records."""
    e = ev.select(s("user_id").alias("key")).where(not_blank(F.col("key")))
    c = crm.select(F.col("user_id").alias("key")).where(F.col("key").isNotNull())
    m = key_match(e, c, ("event", "crm"))
    m = m.withColumnRenamed("event_keys", "event_users").withColumnRenamed("crm_keys", "crm_users")
    return m.withColumn("match_rate_pct", F.try_divide(F.lit(100.0) * F.col("matched"),
                                                       F.col("event_users").cast("double")))


def revenue_gap_streaks(payment_facts_df: DataFrame, ledger: DataFrame, max_gap_pct: float = 2.0,
                        min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days on which event revenue differs from the
    provider's by more than ``max_gap_pct``, per currency. Sums are exact decimals."""
    cents = round_half_away(F.col("amount"), 2).try_cast("decimal(18,2)")
    ev_rev = (payment_facts_df.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
              .groupBy("event_date", "currency")
              .agg(F.sum(cents).alias("_ev")))
    led = (ledger.where(F.col("status") == "succeeded")
           .groupBy("ledger_entry_id").agg(F.first("amount").alias("amount"),
                                           F.first("currency").alias("currency"),
                                           F.first("confirmed_at").alias("confirmed_at"))
           .groupBy(F.to_date("confirmed_at").alias("event_date"), "currency")
           .agg(F.sum("amount").alias("_led")))
    j = ev_rev.join(led, [ev_rev["event_date"].eqNullSafe(led["event_date"]),
                          ev_rev["currency"].eqNullSafe(led["currency"])], "full_outer")
    j = j.select(F.coalesce(ev_rev["event_date"], led["event_date"]).alias("event_date"),
                 F.coalesce(ev_rev["currency"], led["currency"]).alias("currency"),
                 F.coalesce(F.col("_ev"), F.lit(0).cast("decimal(18,2)")).alias("_ev"),
                 F.coalesce(F.col("_led"), F.lit(0).cast("decimal(18,2)")).alias("_led"))
    diff = F.abs(F.col("_ev") - F.col("_led"))
    gap = F.when(F.col("_led") != 0, (F.lit(100) * diff / F.col("_led")).cast("double"))
    fails = (((F.col("_led") == 0) & (F.col("_ev") != 0))
             | ((F.col("_led") != 0) & (F.lit(100) * diff > F.lit(max_gap_pct) * F.abs(F.col("_led")))))
    bad = j.withColumn("_gap", gap).where(fails)
    w = Window.partitionBy("currency").orderBy("event_date")
    islands = bad.withColumn("_grp", F.date_sub("event_date", F.row_number().over(w)))
    runs = (islands.groupBy("currency", "_grp")
            .agg(F.min("event_date").alias("streak_start"), F.max("event_date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.max("_gap").alias("max_gap_pct")))
    return (runs.where(F.col("days") >= min_days)
            .select("currency", "streak_start", "streak_end", "days", "max_gap_pct"))


def confirmation_timing(events_by_key: DataFrame, success_by_key: DataFrame,
                        key: str) -> DataFrame:
    """Verdict per key: no_event, no_success, early (event before success) or ok."""
    j = events_by_key.join(success_by_key, key, "full_outer")
    verdict = (F.when(F.col("event_ts").isNull(), "no_event")
               .when(F.col("success_ts").isNull(), "no_success")
               .when(F.col("event_ts") < F.col("success_ts"), "early")
               .otherwise("ok"))
    return j.select(key, "event_ts", "success_ts",
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
                    verdict.alias("verdict"))


def claim_confirmation_timing(ev: DataFrame, requests: DataFrame) -> DataFrame:
    events = (ev.where(F.col("event_name") == "claim_submitted")
              .select(s("claim_id").alias("claim_id"), "event_timestamp")
              .where(not_blank(F.col("claim_id")))
              .groupBy("claim_id").agg(F.min("event_timestamp").alias("event_ts")))
    ok = F.col("http_status") == 202
    backend = requests.groupBy("claim_id").agg(
        F.min(F.when(ok, micros(F.col("responded_at")))).alias("success_ts"),
        F.count_if(~ok).alias("failures"))
    out = confirmation_timing(events, backend, "claim_id")
    return out.where(F.col("event_ts").isNotNull() | F.col("success_ts").isNotNull())


def payment_confirmation_timing(ev: DataFrame, ledger: DataFrame) -> DataFrame:
    events = (ev.where(F.col("event_name") == "payment_completed")
              .select(s("transaction_id").alias("transaction_id"), "event_timestamp")
              .where(not_blank(F.col("transaction_id")))
              .groupBy("transaction_id").agg(F.min("event_timestamp").alias("event_ts")))
    ok = F.col("status") == "succeeded"
    failed = F.col("status").isin("failed", "pending")
    backend = ledger.groupBy("transaction_id").agg(
        F.min(F.when(ok, micros(F.col("confirmed_at")))).alias("success_ts"),
        F.count_distinct(F.when(failed, F.col("ledger_entry_id"))).alias("failures"))
    out = confirmation_timing(events, backend, "transaction_id")
    return out.where(F.col("event_ts").isNotNull() | F.col("success_ts").isNotNull())
