"""Seven-stage claim submission funnel.

Events of authenticated users are rolled into claim attempts (one shuffle on the attempt
key, with partial aggregation, so even the attempt of all ``''`` claim ids stays cheap), then
attempts are counted per platform and claim type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import pct, round_half_away
from telemetry_dq.functions.params import app_version, i, s
from telemetry_dq.operators.scan import scan_events

ATTEMPT_BUCKET_MICROS = 1_800_000_000


def version_part(idx: int) -> Column:
    """Integer value of one dotted part of ``app_info.version``; NULL if missing or not a number."""
    return F.get(F.split(app_version(), "[.]"), idx).try_cast("int")


def exclude_versions(ev: DataFrame, platform: str = "ANDROID", major: int = 4,
                     below_minor: int = 12) -> DataFrame:
    """Drop rows of ``platform`` builds ``major.x`` with x below ``below_minor``.

    Three-valued logic: a row is kept only when the platform, the major or the minor test is
    definitely false, so an Android row with an unreadable version is dropped.
    """
    excluded = ((F.upper(F.col("platform")) == F.lit(platform))
                & (version_part(0) == F.lit(major))
                & (version_part(1) < F.lit(below_minor)))
    return ev.where(~excluded)


def attempt_key(bucket_micros: int = ATTEMPT_BUCKET_MICROS) -> Column:
    """``claim_id`` when sent, else ``<device>-<epoch bucket of 30 minutes>``."""
    fallback = F.concat(F.col("user_pseudo_id"), F.lit("-"),
                        F.floor(F.col("event_timestamp") / F.lit(bucket_micros)).cast("string"))
    return F.coalesce(s("claim_id"), fallback)


def claim_attempts(ev: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 30,
                   events=tuple(C.FUNNEL_EVENTS)) -> DataFrame:
    """One row per claim attempt with stage flags and first start and submit times."""
    rows = scan_events(ev, as_of, days, include=events).where(s("user_id").isNotNull())
    rows = exclude_versions(rows).select(
        attempt_key().alias("attempt_key"), "event_name", "event_timestamp", "platform",
        s("claim_type").alias("claim_type"), i("step_index").alias("step_index"))
    name = F.col("event_name")
    step = F.col("step_index")
    aggs = [F.upper(F.max("platform")).alias("platform"),
            F.coalesce(F.max("claim_type"), F.lit("unknown")).alias("claim_type"),
            F.bool_or(name == "claim_started").alias("did_start")]
    for k in range(1, 5):
        aggs.append(F.bool_or((name == "claim_step_completed") & (step == k))
                    .alias(f"did_step_{k}"))
    aggs += [F.bool_or(name == "document_uploaded").alias("did_upload"),
             F.bool_or(name == "claim_submitted").alias("did_submit"),
             F.min(F.when(name == "claim_started", F.col("event_timestamp"))).alias("ts_started"),
             F.min(F.when(name == "claim_submitted", F.col("event_timestamp")))
             .alias("ts_submitted")]
    out = rows.groupBy("attempt_key").agg(*aggs)
    flags = ["did_start"] + [f"did_step_{k}" for k in range(1, 5)] + ["did_upload", "did_submit"]
    return out.select("attempt_key", "platform", "claim_type",
                      *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
                      "ts_started", "ts_submitted")


def minutes_to_submit() -> Column:
    return (F.col("ts_submitted") - F.col("ts_started")) / F.lit(60_000_000.0)


STAGES = [("started", "did_start"), ("step_1", "did_step_1"), ("step_2", "did_step_2"),
          ("step_3", "did_step_3"), ("step_4", "did_step_4"), ("uploaded", "did_upload"),
          ("submitted", "did_submit")]

RATES = [("cvr_start_to_s1", "step_1", "started"), ("cvr_s1_to_s2", "step_2", "step_1"),
         ("cvr_s2_to_s3", "step_3", "step_2"), ("cvr_s3_to_s4", "step_4", "step_3"),
         ("cvr_s4_to_upload", "uploaded", "step_4"),
         ("cvr_upload_to_submit", "submitted", "uploaded"),
         ("overall_cvr", "submitted", "started")]

# Alert rules of the funnel report, most severe first: (flag text, column, test, threshold).
FUNNEL_ALERTS = [("P0 overall_cvr", "overall_cvr", "<", 55.0),
                 ("P1 cvr_s2_to_s3", "cvr_s2_to_s3", "<", 72.0),
                 ("P1 cvr_s3_to_s4", "cvr_s3_to_s4", "<", 74.0),
                 ("P1 cvr_upload_to_submit", "cvr_upload_to_submit", "<", 85.0),
                 ("P2 p90_minutes", "p90_minutes", ">", 45.0)]


def funnel_conversion(attempts: DataFrame, by=("platform", "claim_type")) -> DataFrame:
    """Started attempts per segment: seven stage counts, rates and exact time quantiles.

    Quantiles are discrete (an observed value). Durations are rounded to 0.1 minute before the
    percentile, which gives the same result (rounding is monotone) and bounds the per-group
    buffer by the number of distinct rounded durations rather than by the number of attempts.
    """
    started = attempts.where(F.col("did_start"))
    dur = F.when(F.col("ts_started").isNotNull() & F.col("ts_submitted").isNotNull(),
                 round_half_away(minutes_to_submit(), 1))
    started = started.withColumn("_minutes", dur)
    aggs = [F.count_if(F.col(flag)).alias(name) for name, flag in STAGES]
    aggs.append(F.count_if(F.col("did_submit") & F.col("did_upload")).alias("_sub_docs"))
    for q, label in ((0.25, "p25_minutes"), (0.5, "p50_minutes"), (0.9, "p90_minutes")):
        aggs.append(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY _minutes)").alias(label))
    g = started.groupBy(*by).agg(*aggs)
    for name, num, den in RATES:
        g = g.withColumn(name, pct(F.col(num), F.col(den), 1))
    g = g.withColumn("pct_submitted_with_docs", pct(F.col("_sub_docs"), F.col("submitted"), 1))
    return g.drop("_sub_docs")


def funnel_flag(alerts=FUNNEL_ALERTS) -> Column:
    out = None
    for text, col, op, threshold in alerts:
        cond = (F.col(col) < threshold) if op == "<" else (F.col(col) > threshold)
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


FUNNEL_COLUMNS = (["platform", "claim_type"] + [n for n, _ in STAGES] + [n for n, _, _ in RATES]
                  + ["p25_minutes", "p50_minutes", "p90_minutes", "pct_submitted_with_docs",
                     "alert_flag"])


def funnel_report(ev: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """The funnel per platform and claim type with an alert flag, most severe first."""
    report = funnel_conversion(claim_attempts(ev, as_of)).withColumn("alert_flag", funnel_flag())
    severity = (F.when(F.col("alert_flag").startswith("P0"), 0)
                .when(F.col("alert_flag").startswith("P1"), 1)
                .when(F.col("alert_flag").startswith("P2"), 2).otherwise(3))
    return report.select(*FUNNEL_COLUMNS).orderBy(severity, "platform", "claim_type")


def time_to_submit_approx(attempts: DataFrame, by=("platform", "claim_type"),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate p25, p50, p90 minutes from start to submit per segment.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory stays bounded however
    large a group is; with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    started = attempts.where(F.col("did_start"))
    timed = F.col("ts_started").isNotNull() & F.col("ts_submitted").isNotNull()
    started = started.withColumn("_minutes", F.when(timed, minutes_to_submit()))
    g = started.groupBy(*by).agg(
        F.count_if(timed).alias("n_timed"),
        F.percentile_approx("_minutes", [0.25, 0.5, 0.9], accuracy).alias("_q"))
    return g.select(*by, "n_timed",
                    *[round_half_away(F.get(F.col("_q"), k), 1).alias(name)
                      for k, name in enumerate(["p25_minutes", "p50_minutes", "p90_minutes"])])
