"""Hand-built cases for the semantics that are easy to get wrong (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telemetry_dq.functions.params import d, i, s
from telemetry_dq.operators import anomaly, checks, consent, funnel, gate, reconcile, rules, taxonomy, validity
from tests.helpers import BASE_US, day_us, event, events_df

AS_OF = dt.date(2025, 10, 13)
D1 = dt.date(2025, 10, 12)


def test_param_lookup_first_entry_exact_slot(spark):
    rows = [event("x", day_us(D1), params=[("a", "1"), ("a", "2"), ("n", 5)]),
            event("x", day_us(D1), params=None)]
    got = (events_df(spark, rows)
           .select(s("a").alias("a"), s("n").alias("n_as_string"), i("n").alias("n"),
                   s("missing").alias("m")).collect())
    assert tuple(got[0]) == ("1", None, 5, None)
    assert tuple(got[1]) == (None, None, None, None)


def test_null_identifiers_counts_twice_and_grades_p1(spark):
    rows = [event("payment_completed", day_us(D1), params=[("amount", 9.5)])]
    for k in range(100):
        rows.append(event("logout", day_us(D1, k), platform="ANDROID",
                          params=[] if k < 3 else [("user_id", "u")]))
    out = {r["event_name"]: r for r in checks.null_identifiers(events_df(spark, rows), AS_OF).collect()}
    assert out["payment_completed"]["anomaly_count"] == 2
    assert out["payment_completed"]["anomaly_rate_pct"] == 200.0
    assert out["payment_completed"]["alert_status"] == "CRITICAL"
    assert out["logout"]["alert_status"] == "WARNING"
    rows.append(event("logout", day_us(D1, 500), platform="ANDROID", params=[]))
    out = {r["event_name"]: r for r in checks.null_identifiers(events_df(spark, rows), AS_OF).collect()}
    assert out["logout"]["alert_status"] == "CRITICAL"


def test_duplicate_conversions_null_keys_repeat(spark):
    rows = [event("claim_submitted", day_us(D1, k), params=p)
            for k, p in enumerate([[("claim_id", "a")], [("claim_id", "a")], []])]
    rows.append(event("claim_submitted", day_us(D1 - dt.timedelta(days=1)), params=[("claim_id", "a")]))
    out = checks.duplicate_conversions(events_df(spark, rows), AS_OF).collect()
    assert len(out) == 1
    assert (out[0]["anomaly_count"], out[0]["anomaly_rate_pct"]) == (2, 66.67)


def test_naming_compliance(spark):
    names = ["documentUploaded", "step_done", "a-b", "claim_draft_saved", "app_open", "x\ny"]
    rows = [event(n, day_us(D1)) for n in names]
    got = {r["event_name"] for r in checks.naming_compliance(events_df(spark, rows), AS_OF).collect()}
    assert got == {"documentUploaded", "step_done", "a-b", "x\ny"}


def _parity_rows(name, base, recent):
    rows = []
    base_day, recent_day = dt.date(2025, 9, 20), dt.date(2025, 10, 8)
    for plat, n in zip(["IOS", "ANDROID"], base):
        rows += [event(name, day_us(base_day, k), platform=plat) for k in range(n)]
    for plat, n in zip(["IOS", "ANDROID"], recent):
        rows += [event(name, day_us(recent_day, k), platform=plat) for k in range(n)]
    return rows


def test_platform_parity_cases(spark):
    rows = (_parity_rows("e_warn", (150, 150), (140, 100)) + _parity_rows("e_crit", (150, 150), (160, 100))
            + _parity_rows("e_zero", (150, 150), (50, 0)) + _parity_rows("e_none", (150, 150), (0, 0))
            + _parity_rows("e_small", (100, 100), (10, 100)))
    got = {r["event_name"]: r for r in checks.platform_parity(events_df(spark, rows), AS_OF).collect()}
    assert set(got) == {"e_warn", "e_crit", "e_zero"}
    assert (got["e_warn"]["alert_status"], got["e_warn"]["anomaly_rate_pct"]) == ("WARNING", 40.0)
    assert (got["e_crit"]["alert_status"], got["e_crit"]["anomaly_rate_pct"]) == ("CRITICAL", 60.0)
    assert got["e_zero"]["alert_status"] == "CRITICAL" and got["e_zero"]["anomaly_rate_pct"] is None
    assert got["e_warn"]["event_date"] == AS_OF


def test_sequence_integrity_orphans(spark):
    t = day_us(D1, 3600)
    prev_day = D1 - dt.timedelta(days=1)
    rows = [event("purchase_initiated", t, device="a"), event("payment_completed", t, device="a"),
            event("purchase_initiated", day_us(prev_day, 86399), device="b"),
            event("payment_completed", day_us(D1, 1), device="b"),
            event("purchase_initiated", t, device="c"), event("payment_completed", t + 1, device="c"),
            event("payment_completed", t, device=None)]
    out = checks.sequence_integrity(events_df(spark, rows), AS_OF).collect()
    assert sum(r["total"] for r in out) == 3


def test_version_filter(spark):
    cases = [("ANDROID", "4.9.3"), ("ANDROID", "4.11.0"), ("ANDROID", "4.12.1"), ("ANDROID", "3.9.0"),
             ("ANDROID", None), ("IOS", None), (None, "4.9.0"), ("ANDROID", "4.x")]
    rows = [event("claim_started", day_us(D1, k), platform=p, version=v) for k, (p, v) in enumerate(cases)]
    kept = funnel.exclude_versions(events_df(spark, rows)).select("platform", "app_info.version").collect()
    assert {(r[0], r[1]) for r in kept} == {("ANDROID", "4.12.1"), ("ANDROID", "3.9.0"), ("IOS", None)}


def test_funnel_split_attempt_and_exact_quantiles(spark):
    rows = [event("claim_started", day_us(D1, 0), params=[("user_id", "u")]),
            event("claim_submitted", day_us(D1, 60), params=[("user_id", "u"), ("claim_id", "c1")])]
    att = funnel.claim_attempts(events_df(spark, rows), AS_OF)
    rep = funnel.funnel_conversion(att).collect()
    assert (rep[0]["started"], rep[0]["submitted"]) == (1, 0)
    rows = []
    for k, minutes in enumerate([1, 2, 3, 4]):
        cid = f"c{k}"
        rows += [event("claim_started", day_us(D1, 1000 * k), params=[("user_id", "u"), ("claim_id", cid)]),
                 event("claim_submitted", day_us(D1, 1000 * k + 60 * minutes),
                       params=[("user_id", "u"), ("claim_id", cid)])]
    rep = funnel.funnel_conversion(funnel.claim_attempts(events_df(spark, rows), AS_OF)).collect()[0]
    assert (rep["p25_minutes"], rep["p50_minutes"], rep["p90_minutes"]) == (1.0, 2.0, 4.0)


def test_anomaly_thresholds_are_exact(spark):
    def series(last):
        counts = [90, 110, last]
        start = AS_OF - dt.timedelta(days=len(counts))
        return [(start + dt.timedelta(days=k), "IOS", "e", c) for k, c in enumerate(counts)]
    expect = {120: None, 121: "WARNING", 130: "WARNING", 131: "CRITICAL"}
    for last, status in expect.items():
        daily = spark.createDataFrame(series(last), "event_date date, platform string, event_name string, daily_count bigint")
        out = anomaly.grade_anomalies(daily, AS_OF).collect()
        assert (out[0]["alert_status"] if out else None) == status
    flat = [(AS_OF - dt.timedelta(days=8 - k), "IOS", "e", 100 if k < 7 else 1000) for k in range(8)]
    daily = spark.createDataFrame(flat, "event_date date, platform string, event_name string, daily_count bigint")
    assert anomaly.grade_anomalies(daily, AS_OF).count() == 0


def test_consent_state_ties_and_own_fact(spark):
    t = day_us(D1, 100)
    rows = [event("consent_granted", t, device="a"), event("consent_declined", t, device="a"),
            event("search_performed", t, device="a"),
            event("consent_granted", t, device="b"), event("search_performed", t + 1, device="b"),
            event("search_performed", t, device="c"), event("search_performed", t, device=None)]
    ev = events_df(spark, rows)
    got = consent.consent_state(ev, consent.consent_facts(ev)).select(
        "user_pseudo_id", "event_name", "consent_state").collect()
    states = {(r[0], r[1]): r[2] for r in got}
    assert states[("a", "search_performed")] == "denied"
    assert states[("a", "consent_granted")] == "denied"
    assert states[("b", "consent_granted")] == "granted"
    assert states[("b", "search_performed")] == "granted"
    assert states[("c", "search_performed")] == "unknown"
    assert states[(None, "search_performed")] == "unknown"


def test_first_open_audit_decline_counts_as_answer(spark):
    rows = [event("first_open", day_us(D1, 0)), event("consent_declined", day_us(D1, 1)),
            event("search_performed", day_us(D1, 2))]
    r = consent.first_open_consent_audit(events_df(spark, rows), AS_OF).collect()[0]
    assert tuple(r) == (1, 0, 0, 0.0)
    r = consent.first_open_consent_audit(events_df(spark, rows[1:]), AS_OF).collect()[0]
    assert tuple(r) == (0, 0, 0, None)


def test_gate_payment_amounts(spark):
    base = [("user_id", "u"), ("transaction_id", "t"), ("currency", "EUR"), ("payment_method", "card")]
    amounts = [None, 0.0, "49.99", float("nan"), 49.99, 12]
    rows = [event("consent_granted", day_us(D1, 0))]
    for k, a in enumerate(amounts):
        params = base + ([] if a is None else [("amount", a)])
        rows.append(event("payment_completed", day_us(D1, 10 + k), params=params))
    ev = events_df(spark, rows)
    out = gate.gate_payments(consent.consent_state(ev, consent.consent_facts(ev))).orderBy("event_timestamp")
    reasons = [r["reject_reason"] for r in out.collect()]
    assert reasons == ["missing:amount", "invalid_amount", "invalid_amount", "invalid_amount", None, None]


def test_gate_claims_renders_documents(spark):
    rows = [event("claim_submitted", day_us(D1, k), params=[("user_id", "u"), ("claim_id", "c"),
                                                            ("claim_type", "health"), ("has_documents", v)])
            for k, v in enumerate(["false", "true", ""])]
    ev = events_df(spark, rows)
    out = gate.gate_claims(consent.consent_state(ev, consent.consent_facts(ev))).orderBy("event_timestamp")
    assert [r["has_documents"] for r in out.collect()] == ["false", "true", "false"]
    assert {r["reject_reason"] for r in out.collect()} == {"no_consent"}


def test_duplicate_gap_classes(spark):
    t = day_us(D1, 0)
    gaps = [0.999, 1.0, 30.0, 30.001]
    ts = [t]
    for g in gaps:
        ts.append(ts[-1] + int(round(g * 1e6)))
    rows = [event("payment_completed", x, params=[("transaction_id", "T")]) for x in ts]
    out = {r["gap_class"]: r["repeats"] for r in rules.duplicate_gaps(events_df(spark, rows)).collect()}
    assert out == {"callback_race": 1, "double_tap": 2, "retry_or_recreation": 1}


def test_unique_rule_charges_repeats_to_their_group(spark):
    rows = [event("payment_completed", day_us(D1 - dt.timedelta(days=1)), params=[("transaction_id", "T")]),
            event("payment_completed", day_us(D1), params=[("transaction_id", "T")]),
            event("payment_completed", day_us(D1, 5), params=[("transaction_id", "")])]
    out = {r["event_date"]: r for r in rules.rule_by_id(events_df(spark, rows), "U-01").collect()}
    assert out[D1]["anomaly_count"] == 1 and out[D1]["alert_status"] == "CRITICAL"
    assert out[D1 - dt.timedelta(days=1)]["anomaly_count"] == 0


def test_reconcile_gap_of_exactly_two_percent_fails(spark):
    ev = spark.createDataFrame([(D1, 102)], "event_date date, event_count bigint")
    led = spark.createDataFrame([(D1, 100)], "event_date date, ledger_count bigint")
    assert reconcile.reconcile_counts(ev, led, 2.0).collect()[0]["alert_status"] == "CRITICAL"
    ev = spark.createDataFrame([(D1, 101)], "event_date date, event_count bigint")
    assert reconcile.reconcile_counts(ev, led, 2.0).collect()[0]["alert_status"] == "OK"


def test_revenue_streak_is_last_three_days(spark):
    gaps = [3, 3, 2, 3, 3, 3]
    days = [dt.date(2025, 10, 1) + dt.timedelta(days=k) for k in range(6)]
    facts = spark.createDataFrame([(dd, 100.0 + g, "EUR") for dd, g in zip(days, gaps)],
                                  "event_date date, amount double, currency string")
    ledger = spark.createDataFrame(
        [(k, "succeeded", 100.0, "EUR", dt.datetime(dd.year, dd.month, dd.day, 12)) for k, dd in enumerate(days)],
        "ledger_entry_id bigint, status string, amount double, currency string, confirmed_at timestamp")
    ledger = ledger.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    out = reconcile.revenue_gap_streaks(facts, ledger).collect()
    assert [(r["streak_start"], r["streak_end"], r["days"]) for r in out] == [(days[3], days[5], 3)]


def test_migrate_params_existing_key_wins_and_idempotent(spark):
    rows = [event("x", day_us(D1), params=[("uid", "old"), ("user_id", "new")]),
            event("x", day_us(D1, 1), params=[("a", "1"), ("uid", "old")]),
            event("x", day_us(D1, 2), params=None)]
    once = taxonomy.migrate_params(events_df(spark, rows))
    twice = taxonomy.migrate_params(once)
    keys = [[p["key"] for p in (r["event_params"] or [])] for r in once.orderBy("event_timestamp").collect()]
    assert keys == [["user_id"], ["a", "user_id"], []]
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.orderBy("event_timestamp").collect()[2]["event_params"] is None


def test_canonicalize_is_idempotent(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/event_catalog.parquet")
    rows = [event(n, day_us(D1)) for n in ["submit_claim", "Submit_Claim", "documentUploaded", "x"]]
    once = taxonomy.canonicalize_events(events_df(spark, rows), catalog)
    names = sorted(r["event_name"] for r in once.collect())
    assert names == ["Submit_Claim", "claim_submitted", "document_uploaded", "x"]
    twice = taxonomy.canonicalize_events(once, catalog)
    assert sorted(r["event_name"] for r in twice.collect()) == names


def test_amount_rule_reads_double_slot_only(spark):
    rows = [event("payment_completed", day_us(D1, k), params=p)
            for k, p in enumerate([[("amount", 10.0)], [("amount", 10)], [("amount", "10")], []])]
    got = events_df(spark, rows).select(d("amount").alias("a")).collect()
    assert [r["a"] for r in got] == [10.0, None, None, None]
    out = rules.rule_by_id(events_df(spark, rows), "C-04").collect()[0]
    assert out["anomaly_count"] == 3


def test_approximate_quantiles_within_rank_tolerance(spark, sf001):
    import math
    from telemetry_dq.sources.tables import read_events
    att = funnel.claim_attempts(read_events(spark, sf001), AS_OF)
    approx = {(r["platform"], r["claim_type"]): r for r in funnel.time_to_submit_approx(att).collect()}
    timed = (att.where(F.col("did_start") & F.col("ts_started").isNotNull() & F.col("ts_submitted").isNotNull())
             .select("platform", "claim_type",
                     ((F.col("ts_submitted") - F.col("ts_started")) / F.lit(60_000_000.0)).alias("m"))
             .collect())
    groups = {}
    for r in timed:
        groups.setdefault((r["platform"], r["claim_type"]), []).append(r["m"])
    assert approx and any(v["n_timed"] for v in approx.values())
    for key, row in approx.items():
        values = sorted(groups.get(key, []))
        assert row["n_timed"] == len(values)
        for q, col in ((0.25, "p25_minutes"), (0.5, "p50_minutes"), (0.9, "p90_minutes")):
            if not values:
                assert row[col] is None
                continue
            n = len(values)
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            allowed = {math.copysign(math.floor(abs(v) * 10 + 0.5) / 10, v)
                       for rank, v in enumerate(values, start=1) if abs(rank - target) <= slack}
            assert row[col] in allowed


def test_timeliness_rules_grade_late_and_skewed_clocks(spark):
    hour = 3_600_000_000
    t = day_us(D1, 0)
    rows = [event("search_performed", t, received_delay_us=1_000_000),
            event("search_performed", t + 1, received_delay_us=2 * hour),
            event("search_performed", t + 2, received_delay_us=30 * hour),
            event("search_performed", t + 3, received_delay_us=-10 * 60_000_000)]
    got = {r["check_id"]: r for r in validity.timeliness_rules(events_df(spark, rows)).collect()}
    assert (got["T-01"]["anomaly_count"], got["T-01"]["alert_status"]) == (2, "WARNING")
    assert (got["T-02"]["anomaly_count"], got["T-02"]["alert_status"]) == (1, "WARNING")
    assert (got["T-03"]["anomaly_count"], got["T-03"]["alert_status"]) == (1, "WARNING")
    assert (got["T-04"]["anomaly_count"], got["T-04"]["alert_status"]) == (0, "OK")
    assert all(r["total"] == 4 for r in got.values())


def test_consistency_rules(spark):
    t = day_us(D1, 100)
    rows = [event("payment_completed", t, params=[("transaction_id", "T1"), ("amount", 5.0), ("currency", "EUR")]),
            event("payment_completed", t + 5, params=[("transaction_id", "T1"), ("amount", 6.0), ("currency", "EUR")]),
            event("payment_completed", t + 9, params=[("transaction_id", "T2"), ("amount", 5.0), ("currency", "EUR")]),
            event("screen_view", t, device="d2", params=[("session_id", str(t // 1_000_000 + 60))]),
            event("screen_view", t, device="d3", platform="IOS"),
            event("screen_view", t, device="d3", platform="android")]
    got = validity.consistency_rules(events_df(spark, rows)).collect()
    cs1 = [r for r in got if r["check_id"] == "CS-01"]
    assert sum(r["anomaly_count"] for r in cs1) == 2 and sum(r["total"] for r in cs1) == 3
    cs2 = [r for r in got if r["check_id"] == "CS-02"]
    assert sum(r["anomaly_count"] for r in cs2) == 1
    cs3 = [r for r in got if r["check_id"] == "CS-03"]
    assert sum(r["anomaly_count"] for r in cs3) == 2


def test_scan_extract_and_keep_first(spark):
    from telemetry_dq.operators.ordering import keep_first
    from telemetry_dq.operators.scan import extract_params, scan_events
    rows = [event("a", day_us(AS_OF)), event("a", day_us(D1), params=[("n", 3), ("s", "x")]),
            event("b", day_us(D1 - dt.timedelta(days=13))), event("a", day_us(D1 - dt.timedelta(days=14)))]
    ev = events_df(spark, rows)
    kept = scan_events(ev, AS_OF, days=14)
    assert kept.count() == 2
    assert scan_events(ev, AS_OF, days=14, include=["a"]).count() == 1
    assert scan_events(ev, AS_OF, days=14, exclude=["a"]).count() == 1
    got = extract_params(ev, {"n": "int", "s": "string", "x": "float"}, keep=False).collect()
    assert {(r["n"], r["s"], r["x"]) for r in got} == {(3, "x", None), (None, None, None)}
    df = spark.createDataFrame([("k", 2, None), ("k", 1, "b"), ("k", 1, None), ("j", 5, "z")],
                               "k string, t int, p string")
    first = {r["k"]: (r["t"], r["p"], r["n"]) for r in keep_first(df, ["k"], ["t", "p"], "n").collect()}
    assert first == {"k": (1, None, 3), "j": (5, "z", 1)}


def test_sessions_named_by_their_start_and_a_suffix(spark):
    start = BASE_US // 1_000_000
    ids = [f"{start}_abc", f"{start + 1}_abc", f"{start + 1}", "abc", "", f"{start + 1}abc"]
    ev = events_df(spark, [event("search_performed", BASE_US, params=[("session_id", i)]) for i in ids])
    found = validity.consistency_rules(ev).where("check_id = 'CS-02'").first()
    assert (found.total, found.anomaly_count) == (6, 2)
