"""Jobs over a folder of tables: each reads what it needs, runs its operators and returns a
DataFrame. Jobs that store results write them where result tables are kept (see
``telemetry_dq.session.table_path``) unless a path is given, and return the table read back.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the documented defaults.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import ALERT_COLUMNS
from telemetry_dq.functions.params import not_blank, s
from telemetry_dq.operators import (anomaly, checks, consent, funnel, gate, reconcile, rules,
                                    scorecards, taxonomy, trusted, validity)
from telemetry_dq.plans import gated_events, validation
from telemetry_dq.session import apply_job_conf, cut_lineage, table_path
from telemetry_dq.sources import event_log
from telemetry_dq.sources.sinks import write_partitions, write_table
from telemetry_dq.sources.tables import (EVENT_COLUMNS, EVENT_KEY_COLUMNS, EVENT_SCHEMA, read_consent_records,
                                         read_events, read_table, table_file)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_events(spark, data_dir)


# ---- validation checks ------------------------------------------------------------------

def null_identifiers(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Check 1: key events without user, transaction or claim identifiers (D-14..D-1)."""
    return checks.null_identifiers(_events(spark, data_dir), as_of)


def duplicate_conversions(spark: SparkSession, data_dir: str,
                          as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Check 2: repeated conversion keys within a day and platform (D-7..D-1)."""
    return checks.duplicate_conversions(_events(spark, data_dir), as_of)


def naming_compliance(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Check 3: deprecated or non-snake-case names still firing (D-30..D-1)."""
    return checks.naming_compliance(_events(spark, data_dir), as_of)


def platform_parity(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Check 4: iOS/Android ratio of the last week against the 30 days before."""
    return checks.platform_parity(_events(spark, data_dir), as_of)


def sequence_integrity(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Check 5: conversions with no earlier start on the same device and day (D-7..D-1)."""
    return checks.sequence_integrity(_events(spark, data_dir), as_of)


def daily_validation_run(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF,
                         results_path: str | None = None) -> DataFrame:
    """Daily job: the five checks for ``as_of``, routed and written to the results table."""
    path = results_path or table_path(spark, data_dir, "validation_results")
    return validation.daily_validation_run(
        spark, _events(spark, data_dir), read_table(spark, data_dir, "alert_routes"), path, as_of)


def validation_backfill(spark: SparkSession, data_dir: str, first_date="2025-09-15",
                        last_date=C.DEFAULT_AS_OF, results_path: str | None = None) -> DataFrame:
    """Backfill of the daily run: one complete results partition per run date."""
    path = results_path or table_path(spark, data_dir, "validation_results")
    return validation.validation_backfill(
        spark, _events(spark, data_dir), read_table(spark, data_dir, "alert_routes"), path,
        first_date, last_date)


def alert_routing_delivery(spark: SparkSession, data_dir: str, at: dt.datetime = dt.datetime(2025, 10, 13, 12),
                           results_path: str | None = None) -> DataFrame:
    """Alerts of the backfilled validation results that are due for escalation at a given time (UTC)."""
    path = results_path or table_path(spark, data_dir, "validation_results")
    validation_backfill(spark, data_dir, results_path=path)
    return validation.due_alerts(spark.read.parquet(path), read_table(spark, data_dir, "alert_routes"), at)


# ---- loading and flattening -------------------------------------------------------------

def event_log_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the exported event files into the event table partitioned by event_date.

    Files refused for their schema are listed with the reason in a table beside it, ``<table>_refused``.
    """
    path = table or table_path(spark, data_dir, "event_log")
    loaded = event_log.load_event_log(spark, [table_file(data_dir, "app_events")], path)
    write_table(spark.createDataFrame(list(loaded.refused.items()), "file string, reason string"), f"{path}_refused")
    if loaded.refused:
        warnings.warn(f"{len(loaded.refused)} event files refused; see {path}_refused", stacklevel=2)
    return loaded.table


def flatten_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the event table with the common parameters as typed columns."""
    path = table or table_path(spark, data_dir, "flat_events")
    return event_log.store_flat_events(spark, _events(spark, data_dir), path)


# ---- funnel -----------------------------------------------------------------------------

def claim_attempts(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """One row per claim attempt of authenticated users over D-30..D-1."""
    return funnel.claim_attempts(_events(spark, data_dir), as_of)


def claim_funnel_report(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Seven-stage claim funnel per platform and claim type with an alert flag."""
    return funnel.funnel_report(_events(spark, data_dir), as_of)


def claim_time_to_submit_approx(spark: SparkSession, data_dir: str,
                                as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Approximate minutes from claim start to submission per platform and claim type."""
    return funnel.time_to_submit_approx(funnel.claim_attempts(_events(spark, data_dir), as_of))


def funnel_sanity(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Per-platform sanity of the claim funnel against its baseline."""
    return scorecards.funnel_sanity(funnel.funnel_report(_events(spark, data_dir), as_of))


# ---- volume -----------------------------------------------------------------------------

def daily_event_volume(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Daily counts per platform and event over D-37..D-1, automatic events excluded."""
    return anomaly.daily_volume(_events(spark, data_dir), as_of)


def daily_event_volume_filled(spark: SparkSession, data_dir: str,
                              as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Daily counts with missing days filled as zero."""
    return anomaly.daily_volume_filled(_events(spark, data_dir), as_of)


def rolling_volume_baseline(spark: SparkSession, data_dir: str,
                            as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Rolling seven-row mean and deviation of daily volume, with the previous count."""
    return anomaly.rolling_baseline(anomaly.daily_volume(_events(spark, data_dir), as_of))


def volume_anomaly_report(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF,
                          min_baseline: int = 100) -> DataFrame:
    """Abnormal daily volume in the last week against a rolling seven-row baseline."""
    return anomaly.volume_anomalies(_events(spark, data_dir), as_of, min_baseline=min_baseline)


def volume_anomaly_report_filled(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF,
                                 min_baseline: int = 100) -> DataFrame:
    """The anomaly report on the zero-filled series, so outages can alert."""
    return anomaly.volume_anomalies(_events(spark, data_dir), as_of, fill_gaps=True,
                                    min_baseline=min_baseline)


def payment_volume_drop(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Days with completed-payment volume more than 15% below its 7-day mean."""
    return anomaly.volume_drop(_events(spark, data_dir), as_of)


# ---- consent ----------------------------------------------------------------------------

def _with_consent(spark: SparkSession, data_dir: str, events: DataFrame | None = None, with_place: bool = False) -> DataFrame:
    ev = _events(spark, data_dir)
    facts = consent.consent_facts(ev, read_consent_records(spark, data_dir))
    return consent.consent_state(events if events is not None else ev, facts, with_place=with_place)


def first_open_consent_audit(spark: SparkSession, data_dir: str,
                             as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """New installs of the previous day that sent custom events before answering consent."""
    return consent.first_open_consent_audit(_events(spark, data_dir), as_of)


def consent_state_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its device's analytics consent at that moment."""
    return _with_consent(spark, data_dir).select(*EVENT_KEY_COLUMNS, "consent_state")


def events_before_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """P-01: custom events sent while consent was denied or unknown."""
    ev = _events(spark, data_dir)
    custom = ev.where(consent.is_custom()).select("event_name", "event_timestamp",
                                                  "user_pseudo_id")
    return consent.events_before_consent(_with_consent(spark, data_dir, custom))


def user_id_before_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """P-02: events with a user id while consent was not granted."""
    ev = _events(spark, data_dir)
    with_uid = ev.where(not_blank(s("user_id"))).select("event_timestamp", "user_pseudo_id",
                                                         "event_params")
    return consent.user_id_before_consent(_with_consent(spark, data_dir, with_uid))


def first_session_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """P-03: first sessions without a consent answer, and with consent before custom events."""
    return consent.first_session_consent(_events(spark, data_dir))


def consent_source_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """P-04: consent events without a consent source, per date and event."""
    return consent.consent_source_present(_events(spark, data_dir))


# ---- ingest gate ------------------------------------------------------------------------

def missing_required_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent required parameters of each event's contract."""
    out = gate.missing_required(_events(spark, data_dir),
                                read_table(spark, data_dir, "param_contracts"))
    return (out.where(F.col("missing_keys").isNotNull())
            .select(*EVENT_KEY_COLUMNS, "missing_keys",
                    F.col("missing_count").cast("int").alias("missing_count")))


def consent_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom events pass only with granted consent."""
    ev = _events(spark, data_dir).select(*EVENT_KEY_COLUMNS)
    return gate.consent_gate(_with_consent(spark, data_dir, ev))


def tracker_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarding payload header of each custom event."""
    return gate.build_payload(_events(spark, data_dir))


def gate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker gate for claim submissions."""
    rows = _events(spark, data_dir).where(F.col("event_name") == "claim_submitted")
    return gate.gate_claims(_with_consent(spark, data_dir, rows))


def gate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker gate for completed payments."""
    rows = _events(spark, data_dir).where(F.col("event_name") == "payment_completed")
    return gate.gate_payments(_with_consent(spark, data_dir, rows))


def batch_ingest_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate every stored event; write accepted and quarantine tables; return both."""
    base = out_dir or table_path(spark, data_dir, "ingest_gate")
    gated_events.store_gated_events(_with_consent(spark, data_dir), base)
    return gated_events.read_gated_events(spark, base).select(*EVENT_KEY_COLUMNS, "accepted", "reject_reason")


def quarantine_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate every stored event, then repair what was quarantined for its deprecated keys and move it to the
    accepted table. To replay gate tables as they are, use ``gated_events.replay_quarantine``."""
    base = out_dir or table_path(spark, data_dir, "replayed_gate")
    gated_events.store_gated_events(_with_consent(spark, data_dir), base)
    return gated_events.replay_quarantine(spark, base)


def trusted_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the table that reports should read, partitioned by event_date, and beside it, in ``<table>_dropped``,
    how many rows were left out for each reason."""
    path = table or table_path(spark, data_dir, "trusted_events")
    kept, dropped = trusted.trusted_events(_with_consent(spark, data_dir, with_place=True), read_table(spark, data_dir, "event_catalog"))
    write_table(kept, path, "event_date")
    write_table(dropped, f"{path}_dropped")
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


# ---- facts and reconciliation -----------------------------------------------------------

def _facts_job(spark, data_dir, builder, name, table):
    path = table or table_path(spark, data_dir, name)
    facts = builder(_events(spark, data_dir), read_table(spark, data_dir, "event_catalog"))
    write_table(facts, path)
    return spark.read.parquet(path)


def payment_fact_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per transaction, earliest payment_completed after legacy renames."""
    return _facts_job(spark, data_dir, reconcile.payment_facts, "payment_facts", table)


def claim_fact_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per claim_id, earliest claim submission after legacy renames."""
    return _facts_job(spark, data_dir, reconcile.claim_facts, "claim_facts", table)


def conflicting_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions reported both completed and failed."""
    return reconcile.conflicting_outcomes(_events(spark, data_dir))


def reconcile_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payment events against the provider's successful payments (gap < 2%)."""
    return reconcile.reconcile_payment_counts(_events(spark, data_dir),
                                              read_table(spark, data_dir, "payment_ledger"))


def reconcile_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily claim submissions against accepted claim requests (gap < 1%)."""
    return reconcile.reconcile_claim_counts(_events(spark, data_dir),
                                            read_table(spark, data_dir, "claim_requests"))


def transaction_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful provider transactions found in the events (> 99%)."""
    return reconcile.transaction_match_rate(_events(spark, data_dir),
                                            read_table(spark, data_dir, "payment_ledger"))


def crm_user_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of authenticated user ids found in the customer records."""
    return reconcile.crm_user_match_rate(_events(spark, data_dir),
                                         read_table(spark, data_dir, "crm_users"))


def revenue_gap_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of 3+ days with analytics revenue more than 2% off the provider's, per currency."""
    facts = reconcile.payment_facts(_events(spark, data_dir),
                                    read_table(spark, data_dir, "event_catalog"))
    return reconcile.revenue_gap_streaks(facts, read_table(spark, data_dir, "payment_ledger"))


def claim_confirmation_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim submissions before acceptance, without acceptance, or acceptances without event."""
    return reconcile.claim_confirmation_timing(_events(spark, data_dir),
                                               read_table(spark, data_dir, "claim_requests"))


def payment_confirmation_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events before success, without success, or successes without event."""
    return reconcile.payment_confirmation_timing(_events(spark, data_dir),
                                                 read_table(spark, data_dir, "payment_ledger"))


def event_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """QA verdict per conversion event."""
    ev = _events(spark, data_dir)
    facts = consent.consent_facts(ev, read_consent_records(spark, data_dir))
    return validity.event_validity(
        ev, facts, read_table(spark, data_dir, "param_contracts"),
        reconcile.payment_confirmation_timing(ev, read_table(spark, data_dir, "payment_ledger")),
        reconcile.claim_confirmation_timing(ev, read_table(spark, data_dir, "claim_requests")))


# ---- rules ------------------------------------------------------------------------------

def rule_catalog_run(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """All sixteen quality rules in one run, written partitioned by event_date."""
    path = table or table_path(spark, data_dir, "rule_results")
    # Rule results are small aggregates; one task per date keeps one file per partition.
    results = cut_lineage(rules.evaluate_rules(_events(spark, data_dir)), "rule_results")
    write_partitions(results.repartition("event_date"), path, "event_date")
    dates = results.select("event_date").distinct()
    back = spark.read.option("basePath", path).parquet(path)
    return back.join(dates, "event_date", "left_semi").select(*[c for c, _ in ALERT_COLUMNS])


def rule_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of rule evaluations that pass."""
    return rules.rule_pass_rate(rules.evaluate_rules(_events(spark, data_dir)))


def rule_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-01: authenticated key events must carry user_id."""
    return rules.rule_by_id(_events(spark, data_dir), "C-01")


def rule_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-02: payment and refund events must carry transaction_id."""
    return rules.rule_by_id(_events(spark, data_dir), "C-02")


def rule_claim_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-03: claim submission and outcome events must carry claim_id."""
    return rules.rule_by_id(_events(spark, data_dir), "C-03")


def rule_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-04: completed payments must carry a positive numeric amount."""
    return rules.rule_by_id(_events(spark, data_dir), "C-04")


def rule_step_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-05: onboarding steps must carry a step_index in 1..6."""
    return rules.rule_by_id(_events(spark, data_dir), "C-05")


def rule_auth_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-06: login and signup events must carry auth_method."""
    return rules.rule_by_id(_events(spark, data_dir), "C-06")


def rule_document_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-07: document uploads must carry document_type."""
    return rules.rule_by_id(_events(spark, data_dir), "C-07")


def rule_unique_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """U-01: a transaction_id appears on one completed payment only."""
    return rules.rule_by_id(_events(spark, data_dir), "U-01")


def rule_unique_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """U-02: a claim_id appears on one claim submission only."""
    return rules.rule_by_id(_events(spark, data_dir), "U-02")


def rule_unique_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """U-03: a device completes each onboarding step once."""
    return rules.rule_by_id(_events(spark, data_dir), "U-03")


def rule_snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF-01: event names are snake case."""
    return rules.rule_by_id(_events(spark, data_dir), "CF-01")


def rule_deprecated(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF-02: no traffic on deprecated event names."""
    return rules.rule_by_id(_events(spark, data_dir), "CF-02")


def rule_auth_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF-03: auth_method is one of its approved values."""
    return rules.rule_by_id(_events(spark, data_dir), "CF-03")


def rule_error_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF-04: error_type is one of its approved values."""
    return rules.rule_by_id(_events(spark, data_dir), "CF-04")


def rule_claim_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF-05: claim_type is one of its approved values."""
    return rules.rule_by_id(_events(spark, data_dir), "CF-05")


def rule_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF-06: platform is exactly IOS or ANDROID."""
    return rules.rule_by_id(_events(spark, data_dir), "CF-06")


def duplicate_gap_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated conversions classified by the gap to the previous copy."""
    return rules.duplicate_gaps(_events(spark, data_dir))


def timeliness_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay rules per date and platform."""
    return validity.timeliness_rules(_events(spark, data_dir))


def consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules on related events and values that must agree."""
    return validity.consistency_rules(_events(spark, data_dir))


# ---- taxonomy ---------------------------------------------------------------------------

def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic labelled against the approved taxonomy."""
    return taxonomy.classify_events(_events(spark, data_dir),
                                    read_table(spark, data_dir, "event_catalog"))


def canonicalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecated event names renamed to their successors."""
    return taxonomy.canonicalize_events(_events(spark, data_dir),
                                        read_table(spark, data_dir, "event_catalog"))


def migrate_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecated parameter keys renamed inside the bag."""
    return taxonomy.migrate_params(_events(spark, data_dir))


def validate_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter contract violations per event, key and kind."""
    return taxonomy.validate_params(_events(spark, data_dir),
                                    read_table(spark, data_dir, "param_contracts"))


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in parameters; values are never output."""
    return taxonomy.pii_scan(_events(spark, data_dir))


def platform_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per P0/P1 catalog event: platform presence and parameter-key parity."""
    return taxonomy.platform_coverage(_events(spark, data_dir),
                                      read_table(spark, data_dir, "event_catalog"))


def non_production_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debug and staging events in production data."""
    return taxonomy.non_production_events(_events(spark, data_dir))


# ---- scorecards -------------------------------------------------------------------------

def release_scorecard(spark: SparkSession, data_dir: str, version: str = "4.14.1",
                      platform: str = "ANDROID") -> DataFrame:
    """Post-release checks over the 48 hours after a rollout."""
    t = scorecards.release_time(read_table(spark, data_dir, "app_releases"), version, platform)
    return scorecards.release_scorecard(_events(spark, data_dir), t)


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key quality figures of two periods per platform."""
    return scorecards.quality_before_after(_events(spark, data_dir),
                                           read_table(spark, data_dir, "event_catalog"))
