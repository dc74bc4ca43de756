"""Summaries over other results: funnel sanity, release scorecard, before/after quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import pct, ratio
from telemetry_dq.functions.params import blank, not_blank, s
from telemetry_dq.sources.tables import bounded_broadcast


def funnel_sanity(report: DataFrame, baseline_cvr: float = C.FUNNEL_BASELINE_CVR,
                  tolerance: float = 5.0) -> DataFrame:
    """Per platform of a funnel report: conversion near baseline, no P0 flag, and no stage
    smaller than the final one."""
    upstream_ok = F.lit(True)
    for c in ["started", "step_1", "step_2", "step_3", "step_4", "uploaded"]:
        upstream_ok = upstream_ok & (F.col("submitted") <= F.col(c))
    g = report.groupBy("platform").agg(
        pct(F.sum("submitted"), F.sum("started"), 1).alias("overall_cvr"),
        F.bool_and(~F.coalesce(F.col("alert_flag").startswith("P0"), F.lit(False)))
        .alias("no_p0_flag"),
        F.bool_and(F.coalesce(upstream_ok, F.lit(False))).alias("final_within_upstream"))
    within = F.coalesce(F.abs(F.col("overall_cvr") - F.lit(baseline_cvr)) <= tolerance,
                        F.lit(False))
    return g.select("platform", "overall_cvr", within.alias("within_baseline"), "no_p0_flag",
                    "final_within_upstream",
                    (within & F.col("no_p0_flag") & F.col("final_within_upstream")).alias("passed"))


def release_time(releases: DataFrame, version: str, platform: str) -> int:
    """Rollout instant of one build in epoch microseconds (a single scalar from the small release table)."""
    t = (releases.where((F.col("app_version") == version) & (F.upper(F.col("platform")) == platform.upper()))
         .agg(F.min(F.unix_micros("released_at"))).first()[0])
    if t is None:
        raise ValueError(f"no release of version {version} for platform {platform}")
    return t


def release_scorecard(ev: DataFrame, released_at: int | dt.datetime | str, hours: int = 48, baseline_days: int = 30,
                      excluded=tuple(C.PARITY_EXCLUDED_EVENTS), min_baseline: int = 200,
                      max_drift_pct: float = 30.0) -> DataFrame:
    """Six post-release checks over [t, t + 48 h) with pass or fail, and an overall row.

    ``released_at`` is in epoch microseconds, or a date and time (UTC unless it names a zone).
    """
    t0 = released_at
    if not isinstance(t0, int):
        t = t0 if isinstance(t0, dt.datetime) else dt.datetime.fromisoformat(str(t0))
        t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
        t0 = int(t.timestamp() * 1_000_000)
    t1 = t0 + hours * 3_600_000_000
    b0 = t0 - baseline_days * 86_400_000_000
    ts = F.col("event_timestamp")
    epoch, day = dt.datetime(1970, 1, 1), dt.timedelta(days=1)
    d_lo = (epoch + dt.timedelta(microseconds=b0) - day).date()
    d_hi = (epoch + dt.timedelta(microseconds=t1) + day).date()
    scan = ev.where(F.col("event_date").between(F.lit(d_lo), F.lit(d_hi))
                    & (ts >= F.lit(b0)) & (ts < F.lit(t1)))
    win = scan.where(ts >= F.lit(t0))
    name = F.col("event_name")
    pay, clm = name == "payment_completed", name == "claim_submitted"
    txn, cid = s("transaction_id"), s("claim_id")
    env = s("environment")
    w = win.agg(
        F.count_if(pay).alias("pay"), F.count_if(pay & blank(txn)).alias("pay_blank"),
        F.count_if(clm).alias("clm"), F.count_if(clm & blank(cid)).alias("clm_blank"),
        F.count_if(pay & not_blank(txn)).alias("pay_keyed"),
        F.count_distinct(F.when(pay & not_blank(txn), txn)).alias("pay_keys"),
        F.count_if(clm & not_blank(cid)).alias("clm_keyed"),
        F.count_distinct(F.when(clm & not_blank(cid), cid)).alias("clm_keys"),
        F.count_if(env.isin("debug", "staging")).alias("debug"))
    plat = F.upper(F.col("platform"))
    per_name = (scan.where(~name.isin(list(excluded)) & plat.isin("IOS", "ANDROID"))
                .groupBy("event_name")
                .agg(F.count_if((ts < F.lit(t0)) & (plat == "IOS")).alias("bi"),
                     F.count_if((ts < F.lit(t0)) & (plat == "ANDROID")).alias("ba"),
                     F.count_if((ts >= F.lit(t0)) & (plat == "IOS")).alias("wi"),
                     F.count_if((ts >= F.lit(t0)) & (plat == "ANDROID")).alias("wa"))
                .where((F.col("bi") + F.col("ba")) > min_baseline))
    b = ratio(F.col("bi"), F.col("ba"))
    r = ratio(F.col("wi"), F.col("wa"))
    drift = F.when(F.col("wa") == 0, F.lit(100.0)).otherwise(
        F.try_divide(F.lit(100.0) * F.abs(r - b), b))
    def check(name, value, limit, below):
        return F.struct(F.lit(name).alias("check_name"), value.cast("double").alias("value"),
                        F.lit(limit).cast("double").alias("_max"), F.lit(below).alias("_lt"))
    # Each check is a row of its own aggregate; no join is needed to put them together.
    counts = w.select(F.inline(F.array(
        check("transaction_id_null_pct", pct(F.col("pay_blank"), F.col("pay")), 0.0, False),
        check("claim_id_null_pct", pct(F.col("clm_blank"), F.col("clm")), 0.0, False),
        check("duplicate_payments", F.col("pay_keyed") - F.col("pay_keys"), 0.0, False),
        check("duplicate_claims", F.col("clm_keyed") - F.col("clm_keys"), 0.0, False),
        check("debug_events", F.col("debug"), 0.0, False))))
    parity = per_name.agg(F.max(drift).alias("parity")).select(
        F.inline(F.array(check("parity_drift_pct", F.col("parity"), max_drift_pct, True))))
    rows = counts.unionByName(parity)
    passed = F.when(F.col("value").isNull(), True).when(
        F.col("_lt"), F.col("value") < F.col("_max")).otherwise(F.col("value") == F.col("_max"))
    rows = rows.select("check_name", "value", passed.alias("passed"))
    overall = rows.agg(F.bool_and("passed").alias("passed")).select(
        F.lit("overall").alias("check_name"), F.lit(None).cast("double").alias("value"), "passed")
    return rows.unionByName(overall)


def quality_before_after(ev: DataFrame, taxonomy: DataFrame,
                         before=("2025-09-01", "2025-09-21"),
                         after=("2025-09-22", "2025-10-12")) -> DataFrame:
    """Null rates, claim duplication, bad names and catalog coverage per period and platform."""
    date = F.col("event_date")
    period = (F.when(date.between(F.lit(dt.date.fromisoformat(before[0])),
                                  F.lit(dt.date.fromisoformat(before[1]))), "before")
              .when(date.between(F.lit(dt.date.fromisoformat(after[0])),
                                 F.lit(dt.date.fromisoformat(after[1]))), "after"))
    plat = F.upper(F.col("platform"))
    rows = (ev.where(plat.isin("IOS", "ANDROID"))
            .withColumn("period", period).where(F.col("period").isNotNull())
            .withColumn("_plat", plat))
    name = F.col("event_name")
    pay, clm = name == "payment_completed", name == "claim_submitted"
    key_events = name.isin("payment_completed", "claim_submitted", "login_success",
                           "signup_completed")
    cid = s("claim_id")
    bad_name = name.rlike(C.NON_SNAKE_PATTERN) | name.isin(C.DEPRECATED_EVENTS)
    g = rows.groupBy("period", "_plat").agg(
        F.count_if(pay).alias("pay"), F.count_if(pay & blank(s("transaction_id"))).alias("pay_b"),
        F.count_if(key_events).alias("key"), F.count_if(key_events & blank(s("user_id"))).alias("key_b"),
        F.count_if(clm & not_blank(cid)).alias("clm"),
        F.count_distinct(F.when(clm & not_blank(cid), cid)).alias("clm_k"),
        F.count_distinct(F.when(bad_name, name)).alias("bad"))
    cat = bounded_broadcast(
        taxonomy.where(~F.col("deprecated"))
        .select(F.col("event_name").alias("_n"),
                F.explode(F.transform("platforms", lambda p: F.upper(p))).alias("_cp")))
    seen = rows.select(F.col("period").alias("_sp"), F.col("_plat").alias("_spl"),
                       F.col("event_name").alias("_sn")).distinct()
    listed = F.broadcast(cat.select("_cp").distinct())
    cov_base = g.select("period", "_plat").join(listed, F.col("_plat") == F.col("_cp"))
    cov = (cov_base.join(cat, ["_cp"])
           .join(seen, (F.col("period") == F.col("_sp")) & (F.col("_plat") == F.col("_spl"))
                 & (F.col("_n") == F.col("_sn")), "left")
           .groupBy("period", "_plat")
           .agg(F.count(F.lit(1)).alias("_listed"), F.count("_sn").alias("_seen")))
    j = g.join(cov, ["period", "_plat"], "left")
    def metric(name, value):
        return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
    metrics = F.array(
        metric("transaction_id_null_pct", pct(F.col("pay_b"), F.col("pay"))),
        metric("user_id_null_pct", pct(F.col("key_b"), F.col("key"))),
        metric("claim_duplication_pct", pct(F.col("clm") - F.col("clm_k"), F.col("clm"))),
        metric("bad_name_count", F.col("bad")),
        metric("catalog_coverage_pct", pct(F.col("_seen"), F.col("_listed"))))
    return j.select("period", F.col("_plat").alias("platform"), F.inline(metrics))
