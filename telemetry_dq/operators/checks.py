"""The five daily validation checks.

Every check returns rows in the ten-column alert schema and drops ``OK`` rows. Each one can
grade a whole range of run dates in one pass: the per-date aggregates of checks 1, 2, 3 and 5
do not depend on the run date, so they are computed once and each aggregate row is fanned out
to the run dates whose window contains its date (at most the window length, after
aggregation). Check 4 aggregates per event and day first and then sums per run date. The
result carries ``run_date``; single-date callers drop it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import (as_date, pct, priority_rank, ratio, round_half_away,
                                            status_rank, to_alerts)
from telemetry_dq.functions.params import app_version, blank, s

DAY = dt.timedelta(days=1)


def run_range(as_of, last_run=None) -> tuple[dt.date, dt.date]:
    first = as_date(as_of)
    return first, as_date(last_run) if last_run is not None else first


def _fan_out(df: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """Attach every run date r in [first, last] with r-days <= event_date <= r-1.

    Input rows must already lie in [first-days, last-1], which keeps the sequence non-empty.
    """
    lo = F.greatest(F.date_add("event_date", 1), F.lit(first))
    hi = F.least(F.date_add("event_date", days), F.lit(last))
    return df.withColumn("run_date", F.explode(F.sequence(lo, hi)))


def _window(ev: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    return ev.where(F.col("event_date").between(F.lit(first - days * DAY), F.lit(last - DAY)))


def null_identifiers(ev: DataFrame, as_of=C.DEFAULT_AS_OF, last_run=None,
                     p0_events=tuple(C.NULL_ID_P0_EVENTS),
                     p1_events=tuple(C.NULL_ID_P1_EVENTS), days: int = 14) -> DataFrame:
    """Check 1: key events sent without user, transaction or claim identifiers.

    Groups by date, platform, event and app version over D-14..D-1. ``anomaly_count`` adds
    the three blank counters, so one row can count twice and the rate can exceed 100%.
    """
    first, last = run_range(as_of, last_run)
    p0, p1 = list(p0_events), list(p1_events)
    rows = (_window(ev, first, last, days)
            .where(F.col("event_name").isin(p0 + p1))
            .select("event_date", "platform", "event_name",
                    app_version().alias("app_version"),
                    blank(s("user_id")).alias("no_user"),
                    ((F.col("event_name") == "payment_completed")
                     & blank(s("transaction_id"))).alias("no_txn"),
                    ((F.col("event_name") == "claim_submitted")
                     & blank(s("claim_id"))).alias("no_claim")))
    g = (rows.groupBy("event_date", "platform", "event_name", "app_version")
         .agg(F.count(F.lit(1)).alias("total"),
              F.count_if("no_user").alias("u"),
              F.count_if("no_txn").alias("t"),
              F.count_if("no_claim").alias("c")))
    count = F.col("u") + F.col("t") + F.col("c")
    priority = F.when(F.col("event_name").isin(p0), "P0").otherwise("P1")
    status = (F.when((priority == "P0") & (count > 0), "CRITICAL")
              .when((priority == "P1") & (ratio(F.col("u"), F.col("total")) > 0.03), "CRITICAL")
              .when((priority == "P1") & (F.col("u") > 0), "WARNING")
              .otherwise("OK"))
    graded = (g.withColumn("anomaly_count", count)
              .withColumn("priority", priority)
              .withColumn("alert_status", status)
              .where(F.col("alert_status") != "OK")
              .withColumn("anomaly_rate_pct", pct(F.col("anomaly_count"), F.col("total"), 2))
              .withColumn("check_id", F.lit("CHECK_01_NULL_IDENTIFIERS")))
    return _with_run_date(graded, first, last, days, last_run)


def duplicate_conversions(ev: DataFrame, as_of=C.DEFAULT_AS_OF, last_run=None,
                          days: int = 7) -> DataFrame:
    """Check 2: repeated business keys on conversion events within a day and platform.

    ``anomaly_count`` is rows minus distinct non-NULL keys, so NULL keys count as repeats and
    ``''`` is a real key. Repeats across days or platforms are not counted here.
    """
    first, last = run_range(as_of, last_run)
    rows = (_window(ev, first, last, days)
            .where(F.col("event_name").isin("payment_completed", "claim_submitted"))
            .select("event_date", "platform", "event_name",
                    F.when(F.col("event_name") == "payment_completed", s("transaction_id"))
                    .otherwise(s("claim_id")).alias("business_key")))
    g = (rows.groupBy("event_date", "platform", "event_name")
         .agg(F.count(F.lit(1)).alias("total"),
              F.count_distinct("business_key").alias("keys")))
    graded = (g.withColumn("anomaly_count", F.col("total") - F.col("keys"))
              .where(F.col("anomaly_count") > 0)
              .withColumn("anomaly_rate_pct", pct(F.col("anomaly_count"), F.col("total"), 2))
              .withColumn("priority", F.lit("P0"))
              .withColumn("alert_status", F.lit("CRITICAL"))
              .withColumn("check_id", F.lit("CHECK_02_DUPLICATE_CONVERSIONS")))
    return _with_run_date(graded, first, last, days, last_run)


def naming_compliance(ev: DataFrame, as_of=C.DEFAULT_AS_OF, last_run=None,
                      exempt=tuple(C.NAMING_EXEMPT_EVENTS),
                      deprecated=tuple(C.DEPRECATED_EVENTS), days: int = 30) -> DataFrame:
    """Check 3: deprecated or non-snake-case event names still firing.

    The name test runs before the aggregate, so only offending rows are shuffled.
    """
    first, last = run_range(as_of, last_run)
    name = F.col("event_name")
    bad = name.isin(list(deprecated)) | name.rlike(C.NON_SNAKE_PATTERN)
    g = (_window(ev, first, last, days)
         .where(~name.isin(list(exempt)) & bad)
         .groupBy("event_date", "platform", "event_name")
         .agg(F.count(F.lit(1)).alias("total")))
    graded = (g.withColumn("anomaly_count", F.col("total"))
              .withColumn("priority", F.lit("P1"))
              .withColumn("alert_status", F.lit("WARNING"))
              .withColumn("check_id", F.lit("CHECK_03_NAMING_COMPLIANCE")))
    return _with_run_date(graded, first, last, days, last_run)


def platform_parity(ev: DataFrame, as_of=C.DEFAULT_AS_OF, last_run=None,
                    excluded=tuple(C.PARITY_EXCLUDED_EVENTS),
                    p0_events=tuple(C.PARITY_P0_EVENTS), recent_days: int = 7,
                    window_days: int = 37, min_baseline: int = 200,
                    zero_from: int = 100, critical_drift: float = 0.5,
                    warning_drift: float = 0.3) -> DataFrame:
    """Check 4: the iOS to Android ratio of the last week against the thirty days before.

    Rows are first counted per event and day (two counters), then summed per run date, so
    the fan-out touches only aggregated rows. Names with no recent row raise nothing.
    """
    first, last = run_range(as_of, last_run)
    plat = F.upper(F.col("platform"))
    daily = (_window(ev, first, last, window_days)
             .where(plat.isin("IOS", "ANDROID") & ~F.col("event_name").isin(list(excluded)))
             .groupBy("event_name", "event_date")
             .agg(F.count_if(plat == "IOS").alias("ios"),
                  F.count_if(plat == "ANDROID").alias("android")))
    fanned = _fan_out(daily, first, last, window_days)
    recent = F.col("event_date") >= F.date_sub("run_date", recent_days)
    zero = F.lit(0).cast("bigint")
    per_run = (fanned.groupBy("run_date", "event_name")
               .agg(F.sum(F.when(~recent, F.col("ios")).otherwise(zero)).alias("bi"),
                    F.sum(F.when(~recent, F.col("android")).otherwise(zero)).alias("ba"),
                    F.sum(F.when(recent, F.col("ios")).otherwise(zero)).alias("ri"),
                    F.sum(F.when(recent, F.col("android")).otherwise(zero)).alias("ra")))
    base = ratio(F.col("bi"), F.col("ba"))
    cur = ratio(F.col("ri"), F.col("ra"))
    drift = F.try_divide(F.abs(F.col("recent_ratio") - F.col("base_ratio")), F.col("base_ratio"))
    status = (F.when(((F.col("ri") == 0) & (F.col("bi") > zero_from))
                     | ((F.col("ra") == 0) & (F.col("ba") > zero_from))
                     | (F.col("drift") > critical_drift), "CRITICAL")
              .when(F.col("drift") > warning_drift, "WARNING")
              .otherwise("OK"))
    graded = (per_run.where((F.col("ri") + F.col("ra")) > 0)
              .withColumn("base_ratio", base)
              .withColumn("recent_ratio", cur)
              .where(F.col("base_ratio").isNotNull()
                     & ((F.col("bi") + F.col("ba")) > min_baseline))
              .withColumn("drift", drift)
              .withColumn("alert_status", status)
              .where(F.col("alert_status") != "OK")
              .select(F.lit("CHECK_04_PLATFORM_PARITY").alias("check_id"),
                      F.col("run_date").alias("event_date"),
                      F.lit("IOS+ANDROID").alias("platform"),
                      "event_name",
                      F.when(F.col("event_name").isin(list(p0_events)), "P0")
                      .otherwise("P1").alias("priority"),
                      (F.col("ri") + F.col("ra")).alias("total"),
                      F.abs(F.col("ri") - F.col("ra")).alias("anomaly_count"),
                      round_half_away(F.lit(100.0) * F.col("drift"), 1).alias("anomaly_rate_pct"),
                      "alert_status", "run_date"))
    out = to_alerts(graded).withColumn("run_date", F.col("event_date"))
    return out if last_run is not None else out.drop("run_date")


SEQUENCE_PAIRS = (("payment_completed", "purchase_initiated", "payment_completed_no_initiation"),
                  ("claim_submitted", "claim_started", "claim_submitted_no_start"))


def sequence_integrity(ev: DataFrame, as_of=C.DEFAULT_AS_OF, last_run=None,
                       pairs=SEQUENCE_PAIRS, days: int = 7) -> DataFrame:
    """Check 5: conversions with no strictly earlier start on the same device and day.

    The earliest start per device and day is a partial aggregate; conversions are then
    compared with it by an equi-join. Rows with a NULL device can never match, so they skip the
    join (and the single hot partition a NULL key would form) and count as orphans directly.
    A conversion is an orphan when the device-day has no start or its earliest start is not
    strictly earlier.
    """
    first, last = run_range(as_of, last_run)
    scan = _window(ev, first, last, days)
    kind_of_conv = F.lit(None).cast("string")
    kind_of_start = F.lit(None).cast("string")
    for conv, start, label in pairs:
        kind_of_conv = F.when(F.col("event_name") == conv, F.lit(label)).otherwise(kind_of_conv)
        kind_of_start = F.when(F.col("event_name") == start, F.lit(label)).otherwise(kind_of_start)
    names = [p[0] for p in pairs] + [p[1] for p in pairs]
    rows = (scan.where(F.col("event_name").isin(names))
            .select("event_date", "event_timestamp", "user_pseudo_id", "platform",
                    kind_of_conv.alias("conv_kind"), kind_of_start.alias("start_kind")))
    starts = (rows.where(F.col("start_kind").isNotNull() & F.col("user_pseudo_id").isNotNull())
              .groupBy("user_pseudo_id", "event_date", F.col("start_kind").alias("kind"))
              .agg(F.min("event_timestamp").alias("first_start")))
    convs = rows.where(F.col("conv_kind").isNotNull()).withColumnRenamed("conv_kind", "kind")
    keyed = convs.where(F.col("user_pseudo_id").isNotNull())
    matched = (keyed.join(starts, ["user_pseudo_id", "event_date", "kind"], "left")
               .where(F.col("first_start").isNull()
                      | (F.col("first_start") >= F.col("event_timestamp")))
               .select("event_date", "platform", "kind"))
    orphans = matched.unionByName(
        convs.where(F.col("user_pseudo_id").isNull()).select("event_date", "platform", "kind"))
    g = (orphans.groupBy("event_date", "platform", F.col("kind").alias("event_name"))
         .agg(F.count(F.lit(1)).alias("total")))
    graded = (g.withColumn("anomaly_count", F.col("total"))
              .withColumn("priority", F.lit("P0"))
              .withColumn("alert_status", F.lit("CRITICAL"))
              .withColumn("check_id", F.lit("CHECK_05_SEQUENCE_INTEGRITY")))
    return _with_run_date(graded, first, last, days, last_run)


def _with_run_date(graded: DataFrame, first, last, days, last_run) -> DataFrame:
    alerts = to_alerts(graded)
    if last_run is None:
        return alerts
    return _fan_out(alerts, first, last, days)


def validation_suite(ev: DataFrame, as_of=C.DEFAULT_AS_OF, last_run=None) -> DataFrame:
    """Checks 1-5 in one alert feed (``run_date`` included when a range is given)."""
    parts = [null_identifiers(ev, as_of, last_run),
             duplicate_conversions(ev, as_of, last_run),
             naming_compliance(ev, as_of, last_run),
             platform_parity(ev, as_of, last_run),
             sequence_integrity(ev, as_of, last_run)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_order(status: str = "alert_status", priority: str = "priority",
                date: str = "event_date") -> list[Column]:
    """Delivery order: CRITICAL first, then P0, P1, P2, then newest date."""
    return [status_rank(F.col(status)), priority_rank(F.col(priority)), F.col(date).desc()]
