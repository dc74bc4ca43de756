"""Properties: results do not depend on how the input is partitioned, and clean traffic
raises no alert (all rows are made up or taken from the test tables)."""

from __future__ import annotations

import datetime as dt

import pytest

from telemetry_dq.operators import checks, consent, rules
from telemetry_dq.sources.tables import read_events
from tests.conftest import as_multiset
from tests.helpers import day_us, event, events_df

AS_OF = dt.date(2025, 10, 13)


@pytest.mark.parametrize("build", [
    lambda ev: checks.validation_suite(ev, AS_OF),
    lambda ev: rules.evaluate_rules(ev),
    lambda ev: consent.consent_state(ev, consent.consent_facts(ev)).select(
        "event_timestamp", "user_pseudo_id", "event_name", "consent_state"),
])
def test_repartitioning_changes_nothing(spark, sf0001, build):
    ev = read_events(spark, sf0001)
    base = as_multiset(build(ev).collect())
    assert base
    for shuffled in (ev.repartition(7), ev.repartition(3, "user_pseudo_id"), ev.coalesce(1)):
        assert as_multiset(build(shuffled).collect()) == base


def _clean_day(day, n_devices=6):
    rows = []
    for k in range(n_devices):
        dev = f"{k:032x}"
        plat = "IOS" if k % 2 else "ANDROID"
        t = day_us(day, 3600 + 600 * k)
        common = [("user_id", f"u{k}"), ("session_id", str(t // 1_000_000)), ("environment", "production"),
                  ("app_version", "4.13.2")]
        rows += [event("consent_granted", t, dev, plat, params=[("consent_source", "first_launch"),
                                                                ("consent_analytics", "granted")]),
                 event("purchase_initiated", t + 1_000_000, dev, plat, params=common),
                 event("payment_completed", t + 2_000_000, dev, plat,
                       params=common + [("transaction_id", f"T{day}{k}"), ("amount", 9.99), ("currency", "EUR"),
                                        ("payment_method", "card"), ("claim_id", "")]),
                 event("claim_started", t + 3_000_000, dev, plat,
                       params=common + [("claim_id", f"C{day}{k}"), ("claim_type", "health")]),
                 event("claim_submitted", t + 4_000_000, dev, plat,
                       params=common + [("claim_id", f"C{day}{k}"), ("claim_type", "health"),
                                        ("has_documents", "true")])]
    return rows


def test_clean_traffic_raises_no_alert(spark):
    rows = []
    for k in range(1, 15):
        rows += _clean_day(AS_OF - dt.timedelta(days=k))
    ev = events_df(spark, rows)
    assert checks.null_identifiers(ev, AS_OF).count() == 0
    assert checks.duplicate_conversions(ev, AS_OF).count() == 0
    assert checks.naming_compliance(ev, AS_OF).count() == 0
    assert checks.sequence_integrity(ev, AS_OF).count() == 0
    graded = rules.evaluate_rules(ev)
    assert graded.where("alert_status <> 'OK'").count() == 0
    states = consent.consent_state(ev, consent.consent_facts(ev))
    assert states.where("consent_state <> 'granted'").count() == 0


def test_consent_state_on_device_partitioned_input_with_union_partitioning(spark, sf0001):
    # Spark's own default: unions inherit identical input partitionings.
    before = spark.conf.get("spark.sql.unionOutputPartitioning")
    spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    try:
        ev = read_events(spark, sf0001)
        expect = as_multiset(consent.consent_state(ev, consent.consent_facts(ev)).collect())
        by_device = ev.repartition(3, "user_pseudo_id")
        got = consent.consent_state(by_device, consent.consent_facts(by_device)).collect()
        assert as_multiset(got) == expect
    finally:
        spark.conf.set("spark.sql.unionOutputPartitioning", before)


def _catalog(spark, folder):
    return spark.read.parquet(f"{folder}/event_catalog.parquet")


@pytest.mark.parametrize("name", ["funnel", "facts", "gaps", "coverage", "pii", "volume", "first_session",
                                  "validity_order", "conflicts"])
def test_more_operators_ignore_partitioning(spark, sf0001, name):
    from telemetry_dq.operators import anomaly, funnel, ordering, reconcile, taxonomy
    from pyspark.sql import functions as F
    cat = _catalog(spark, sf0001)
    build = {
        "funnel": lambda ev: funnel.funnel_report(ev, AS_OF),
        "facts": lambda ev: reconcile.payment_facts(ev, cat),
        "gaps": lambda ev: rules.duplicate_gaps(ev),
        "coverage": lambda ev: taxonomy.platform_coverage(ev, cat),
        "pii": lambda ev: taxonomy.pii_scan(ev),
        "volume": lambda ev: anomaly.rolling_baseline(anomaly.daily_volume(ev, AS_OF)),
        "first_session": lambda ev: consent.first_session_consent(ev),
        "validity_order": lambda ev: ordering.previous_in_key(
            ev.select("event_name", "user_pseudo_id", "event_timestamp", "received_at"),
            ["user_pseudo_id"], ["event_timestamp", "received_at"]),
        "conflicts": lambda ev: reconcile.conflicting_outcomes(ev),
    }[name]
    before = spark.conf.get("spark.sql.unionOutputPartitioning")
    spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    try:
        ev = read_events(spark, sf0001)
        base = as_multiset(build(ev).collect())
        assert base
        for shuffled in (ev.repartition(5), ev.repartition(3, "user_pseudo_id"),
                         ev.repartition(4, F.col("event_name"))):
            assert as_multiset(build(shuffled).collect()) == base
    finally:
        spark.conf.set("spark.sql.unionOutputPartitioning", before)
