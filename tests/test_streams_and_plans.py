"""Stream restarts, the bucketed consent lookup against brute force, and plan properties.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from telemetry_dq.operators import checks, consent, reconcile, rules
from telemetry_dq.operators.gate import consent_gate, gate_events
from telemetry_dq.session import table_path
from telemetry_dq.sources.tables import EVENT_SCHEMA
from telemetry_dq.streaming import gates
from telemetry_dq.streaming import jobs as stream_jobs
from tests.helpers import BASE_US, event, events_df


def _brute_consent(rows):
    facts = {}
    for r in rows:
        name, ts, dev, bag = r[2], r[1], r[3], r[6] or []
        v = {"consent_granted": "granted", "consent_declined": "denied"}.get(name)
        if name == "consent_updated":
            first = next((p for p in bag if p["key"] == "consent_analytics"), None)
            sv = first["value"]["string_value"] if first else None
            v = sv if sv in ("granted", "denied") else None
        if v and dev is not None:
            facts.setdefault(dev, []).append((ts, v == "denied", v))
    out = []
    for r in rows:
        dev, ts = r[3], r[1]
        best = None
        for f in facts.get(dev, []) if dev is not None else []:
            if f[0] <= ts and (best is None or (f[0], f[1]) > (best[0], best[1])):
                best = f
        out.append((r[2], ts, dev, best[2] if best else "unknown"))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_consent_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    names = ["consent_granted", "consent_declined", "consent_updated", "search_performed",
             "payment_completed", "screen_view"]
    rows = []
    for k in range(400):
        dev = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        ts = BASE_US + rnd.randrange(0, 20) * rnd.choice([1, 30_000_000, 90_000_000])
        name = rnd.choice(names)
        params = [("consent_analytics", rnd.choice(["granted", "denied", "maybe"]))] \
            if name == "consent_updated" else []
        rows.append(event(name, ts, device=dev, params=params))
    rows += rows[:20]  # exact repeats
    ev = events_df(spark, rows)
    got = consent.consent_state(ev, consent.consent_facts(ev), bucket_micros=60_000_000)
    got = sorted((tuple(r) for r in got.select("event_name", "event_timestamp", "user_pseudo_id",
                                               "consent_state").collect()), key=repr)
    assert got == _brute_consent(rows)


def _write_batches(spark, rows, folder, parts):
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for n in range(parts):
        chunk = rows[n * size:(n + 1) * size]
        spark.createDataFrame(chunk, EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{n}")
        for f in os.listdir(f"{folder}/part{n}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{folder}/part{n}/{f}", f"{folder}/app_events_{n:03d}.parquet")


def _gate_rows():
    rows = []
    for k in range(60):
        name = ["payment_completed", "claim_submitted", "search_performed"][k % 3]
        params = [("user_id", "u"), ("transaction_id", f"t{k % 7}"), ("amount", 5.0 if k % 4 else 0.0),
                  ("currency", "EUR"), ("payment_method", "card"), ("claim_id", f"c{k % 5}"),
                  ("claim_type", "health")]
        if k % 6 == 0:
            params = params[1:]
        rows.append(event(name, BASE_US + k * 600_000_000, device=f"d{k % 4}", params=params))
    return rows


def test_stream_gate_restart_keeps_each_row_once(spark, scratch):
    rows = _gate_rows()
    src = f"{scratch}/landing"
    _write_batches(spark, rows[:40], src, 2)
    out, ckpt = f"{scratch}/gate", f"{scratch}/gate_ckpt"
    gates.run_stream_gate(gates.read_event_stream(spark, src), out, ckpt)
    # More files land; the restarted stream picks up only the new ones.
    spark.createDataFrame(rows[40:], EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/late")
    for f in os.listdir(f"{scratch}/late"):
        if f.endswith(".parquet"):
            shutil.copy(f"{scratch}/late/{f}", f"{src}/app_events_999.parquet")
    gates.run_stream_gate(gates.read_event_stream(spark, src), out, ckpt)
    gates.run_stream_gate(gates.read_event_stream(spark, src), out, ckpt)
    got = gates.read_gate_tables(spark, out)
    assert got.count() == len(rows)
    assert got.select("event_timestamp").distinct().count() == len(rows)
    # The batch gate without the consent test agrees row for row.
    expect = gate_events(events=events_df(spark, rows), use_consent=False)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expect.collect()), key=repr)


def test_stream_dedup_spacing_and_coverage(spark, scratch):
    rows = []
    for k in range(40):
        key = f"t{k % 5}"
        ts = BASE_US + (k // 5) * 20 * 60_000_000 + (k % 3) * 1_000_000
        rows.append(event("payment_completed", ts, params=[("transaction_id", key)]))
    rows.append(event("payment_completed", BASE_US, params=[]))
    rows.append(event("payment_completed", BASE_US, params=[]))
    src = f"{scratch}/landing"
    _write_batches(spark, rows, src, 3)
    out = f"{scratch}/dedup"
    gates.run_conversion_dedup(gates.read_event_stream(spark, src, files_per_batch=1), out, f"{scratch}/dedup_ckpt")
    kept = spark.read.parquet(out).collect()
    blanks = [r for r in kept if not r["business_key"]]
    assert len(blanks) == 2
    by_key = {}
    for r in kept:
        if r["business_key"]:
            by_key.setdefault(r["business_key"], []).append(r["event_timestamp"])
    assert set(by_key) == {f"t{k}" for k in range(5)}
    for ts in by_key.values():
        ts.sort()
        assert all(b - a > gates.DEDUP_DELAY_MICROS for a, b in zip(ts, ts[1:]))


RECORDS = ("user_pseudo_id string, consent_analytics string, consent_marketing string, "
           "consent_personalization string, consent_source string, changed_at timestamp")


def _decisions(df):
    return sorted(((r["event_timestamp"], r["user_pseudo_id"], r["consent_state"], r["accepted"]) for r in df.collect()), key=repr)


def test_stream_consent_matches_batch_on_ordered_input(spark, scratch):
    rows = []
    for k in range(30):
        name = ["search_performed", "payment_completed", "consent_declined", "search_performed", "consent_granted"][k % 5]
        rows.append(event(name, BASE_US + k * 60_000_000, device=[None, "d0", "d1", "d2"][k % 4]))
    src = f"{scratch}/landing"
    _write_batches(spark, rows, src, 3)
    before, between = (dt.datetime.fromtimestamp(BASE_US / 1e6 + s) for s in (-3600, 450))
    records = spark.createDataFrame(
        [("d0", "granted", "granted", "granted", "settings", before), ("d1", "denied", "granted", "granted", None, between),
         ("d2", "granted", "granted", "granted", None, None)], RECORDS)
    gates.run_consent_gate(gates.read_event_stream(spark, src, files_per_batch=1), records, f"{scratch}/out", f"{scratch}/ckpt")
    assert len(os.listdir(f"{scratch}/out/rows")) == 3
    ev = events_df(spark, rows)
    batch = consent_gate(consent.consent_state(ev, consent.consent_facts(ev, records)))
    found = _decisions(spark.read.parquet(f"{scratch}/out/rows"))
    assert found == _decisions(batch)
    assert {x[2] for x in found} == {"granted", "denied", "unknown"}


def test_late_events_see_the_consent_of_their_time(spark, scratch):
    minute = 60_000_000
    rows = [event("consent_granted", BASE_US + minute), event("consent_declined", BASE_US + 50 * minute),
            event("search_performed", BASE_US + 20 * minute), event("search_performed", BASE_US + 60 * minute)]
    src = f"{scratch}/landing"
    _write_batches(spark, rows, src, 4)
    gates.run_consent_gate(gates.read_event_stream(spark, src, files_per_batch=1), spark.createDataFrame([], RECORDS), f"{scratch}/out", f"{scratch}/ckpt")
    found = _decisions(spark.read.parquet(f"{scratch}/out/rows").where("event_name = 'search_performed'"))
    assert [x[2:] for x in found] == [("granted", True), ("denied", False)]


def test_dedup_compares_with_both_sides_of_what_was_kept(spark):
    delay = gates.DEDUP_DELAY_MICROS
    columns = "event_name string, business_key string, event_timestamp bigint, received_at bigint, user_pseudo_id string"
    kept = spark.createDataFrame([("p", "k", 10 * delay, 0, "d")], columns)
    times = [9 * delay - 1, 9 * delay, 10 * delay, 11 * delay, 12 * delay + 1]
    rows = spark.createDataFrame([("p", f"k{n}", t, 0, "d") for n, t in enumerate(times)], columns)
    for n, t in enumerate(times):
        one = rows.where(F.col("business_key") == f"k{n}").withColumn("business_key", F.lit("k"))
        assert gates.spaced_conversions(one, kept).count() == (abs(t - 10 * delay) > delay)
    others = [("p", "other", t, r, d) for t, r, d in [(0, 1, "a"), (0, 1, None), (delay, 0, "a"), (2 * delay + 1, 0, "a")]]
    blanks = [("p", None, 0, 0, "a")] * 2 + [("p", "", 0, 0, "a")]
    found = gates.spaced_conversions(spark.createDataFrame(others + blanks, columns), kept)
    assert sorted((r.business_key or "", r.event_timestamp) for r in found.collect()) == [("", 0)] * 3 + [("other", 0), ("other", 2 * delay + 1)]


@pytest.mark.parametrize("job", [stream_jobs.stream_ingest_gate, stream_jobs.stream_consent_gate, stream_jobs.stream_conversion_dedup])
def test_a_table_written_anew_is_read_from_the_start(spark, scratch, job):
    ev = events_df(spark, [event("payment_completed", BASE_US + k, params=[]) for k in range(12)])  # blank keys: all rows stay
    spark.createDataFrame([], RECORDS).write.parquet(f"{scratch}/consent_records.parquet")
    for _ in range(2):
        ev.coalesce(2).write.mode("overwrite").parquet(f"{scratch}/app_events.parquet")
        assert job(spark, scratch).count() == 12
    ev.limit(5).coalesce(1).write.mode("append").parquet(f"{scratch}/app_events.parquet")
    assert job(spark, scratch).count() == 17


def test_table_paths_depend_on_the_folder_only(spark, monkeypatch, scratch):
    paths = set()
    for folder in ("/", scratch):
        monkeypatch.chdir(folder)
        paths |= {table_path(spark, f"{scratch}/data", "t"), table_path(spark, f"file://{scratch}/data/", "t")}
    assert len(paths) == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_push_filters_and_avoid_python(spark, sf001):
    ev = spark.read.schema(EVENT_SCHEMA).parquet(f"{sf001}/app_events.parquet")
    for df in [checks.null_identifiers(ev), checks.platform_parity(ev), checks.sequence_integrity(ev),
               rules.evaluate_rules(ev), consent.consent_state(ev, consent.consent_facts(ev))]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    plan = _plan(checks.null_identifiers(ev))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,2025-09-29)" in plan
    assert "ReadSchema: struct<event_date:date,event_name:string,platform:string,app_info" in plan


def test_fact_tables_read_their_own_events_only(spark, sf001):
    ev = spark.read.schema(EVENT_SCHEMA).parquet(f"{sf001}/app_events.parquet")
    taxonomy = spark.read.parquet(f"{sf001}/event_catalog.parquet")
    assert "In(event_name, [claim_submitted,submit_claim])" in _plan(reconcile.claim_facts(ev, taxonomy))
    assert "EqualTo(event_name,payment_completed)" in _plan(reconcile.payment_facts(ev, taxonomy))


def test_bucketed_previous_matches_plain_lag(spark):
    from pyspark.sql import Window
    from telemetry_dq.operators.ordering import previous_in_key
    rnd = random.Random(7)
    rows = [(rnd.choice(["k1", "k1", "k1", "k2", None]), BASE_US + rnd.randrange(0, 50) * rnd.choice([1, 40_000_000]),
             rnd.randrange(0, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, event_timestamp bigint, tie int").dropDuplicates()
    got = previous_in_key(df, ["k"], ["event_timestamp", "tie"], bucket_micros=60_000_000)
    w = Window.partitionBy("k").orderBy("event_timestamp", "tie")
    expect = (df.withColumn("prev_ts", F.lag("event_timestamp").over(w))
              .withColumn("is_first", F.row_number().over(w) == 1))
    cols = ["k", "event_timestamp", "tie", "prev_ts", "is_first"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, expect.select(*cols).collect()), key=repr)


def test_consent_stream_holds_no_parameters_it_does_not_read(spark, scratch, monkeypatch):
    rows = [event("search_performed", BASE_US, params=[("query", "a long text")]),
            event("consent_updated", BASE_US + 1, params=[("consent_analytics", "granted")])]
    events_df(spark, rows).write.parquet(f"{scratch}/landed")
    held, facts = [], gates.consent_facts

    def seen(batch):
        held.extend(batch.collect())
        return facts(batch)

    monkeypatch.setattr(gates, "consent_facts", seen)
    records = spark.createDataFrame([], "user_pseudo_id string, changed_at timestamp, consent_analytics string")
    gates.run_consent_gate(gates.read_event_stream(spark, f"{scratch}/landed"), records, f"{scratch}/out", f"{scratch}/out/_checkpoint")
    assert {r.event_name for r in held} == {"search_performed", "consent_updated"}
    assert {r.event_name for r in held if r.event_params is not None} == {"consent_updated"}


def test_events_are_grouped_into_consent_buckets_once(spark):
    ev = events_df(spark, [event("search_performed", BASE_US, params=None)])
    plan = consent.consent_state(ev, consent.consent_facts(ev))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # the facts of each bucket, and the buckets of facts and events together
