"""Tables that jobs build on one another: gated events and their replay, trusted events, due alerts.

All rows are made up for the tests; expected rows are written by hand or by a plain loop.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from telemetry_dq.functions.params import packed_bag, unpacked_bag
from telemetry_dq.operators import consent
from telemetry_dq.operators.taxonomy import migrate_params
from telemetry_dq.operators.trusted import trusted_events
from telemetry_dq.plans import gated_events, jobs
from telemetry_dq.sources import event_log, snapshots
from telemetry_dq.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA, read_consent_records, read_events, read_table
from tests.helpers import BASE_US, event, events_df

PAYMENT = [("user_id", "u"), ("amount", 5.0), ("currency", "EUR"), ("payment_method", "card")]


def _gated(spark):
    rows = [event("payment_completed", BASE_US, params=[*PAYMENT, ("txn", "t1")]),                         # recovered
            event("payment_completed", BASE_US, params=[*PAYMENT, ("txn", "t1")]),                         # its copy too
            event("payment_completed", BASE_US + 1, params=[*PAYMENT, ("txn", "t2")], device="refused"),   # consent lacking
            event("payment_completed", BASE_US + 2, params=PAYMENT),                                       # no id at all
            event("payment_completed", BASE_US + 3, params=[*PAYMENT, ("transaction_id", "t3")]),          # accepted at once
            event("search_performed", BASE_US + 4, params=None, device="refused")]
    state = F.when(F.col("user_pseudo_id") == "refused", "denied").otherwise("granted")
    return events_df(spark, rows).withColumn("consent_state", state)


def _all_events(spark, base):
    return Counter((r.event_timestamp, r.accepted) for r in gated_events.read_gated_events(spark, base).collect())


def test_replay_moves_repaired_events_once(spark, scratch):
    base = f"{scratch}/gate"
    gated_events.store_gated_events(_gated(spark), base)
    assert _all_events(spark, base) == {(BASE_US, False): 2, (BASE_US + 1, False): 1, (BASE_US + 2, False): 1, (BASE_US + 3, True): 1, (BASE_US + 4, False): 1}
    found = gated_events.replay_quarantine(spark, base).orderBy("event_timestamp").collect()
    lacking = "missing:transaction_id"
    assert [(r.event_timestamp - BASE_US, r.first_reason, r.reject_reason, r.recovered) for r in found] == [
        (0, lacking, None, True), (0, lacking, None, True), (1, lacking, "no_consent", False), (2, lacking, lacking, False),
        (4, "no_consent", "no_consent", False)]
    after = {(BASE_US, True): 2, (BASE_US + 1, False): 1, (BASE_US + 2, False): 1, (BASE_US + 3, True): 1, (BASE_US + 4, False): 1}
    assert _all_events(spark, base) == after
    stored = gated_events.read_gated_events(spark, base)
    keys = {r.event_timestamp - BASE_US: {p.key for p in r.event_params or []} & {"txn", "transaction_id"} for r in stored.collect()}
    assert keys == {0: {"transaction_id"}, 1: {"txn"}, 2: set(), 3: {"transaction_id"}, 4: set()}
    again = gated_events.replay_quarantine(spark, base)
    assert again.where("recovered").count() == 0 and again.count() == 3
    assert _all_events(spark, base) == after


def test_a_replay_that_stops_half_way_changes_nothing(spark, scratch, monkeypatch):
    base = f"{scratch}/gate"
    gated_events.store_gated_events(_gated(spark), base)
    before = _all_events(spark, base)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(snapshots, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        gated_events.replay_quarantine(spark, base)
    assert _all_events(spark, base) == before
    assert gated_events.replay_quarantine(spark, base).where("recovered").count() == 2
    with pytest.raises(RuntimeError):  # a job that began before another one ended
        snapshots.publish(spark, base, 1, {})


def test_gate_and_replay_write_each_event_once(spark, scratch):
    base, steps = f"{scratch}/gate", Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")) / "_steps"
    before = set(steps.glob("*"))

    def written():
        return spark.read.option("recursiveFileLookup", "true").parquet(base).count()

    gated_events.store_gated_events(_gated(spark), base)
    assert written() == 6
    gated_events.replay_quarantine(spark, base)
    assert written() == 6 + 5 and set(steps.glob("*")) == before


@pytest.mark.parametrize("ids, held", [(["t1", "t2"], 0), ([""], 1)])
def test_one_of_the_gate_tables_may_be_empty(spark, scratch, ids, held):
    base = f"{scratch}/gate"
    rows = [event("payment_completed", BASE_US, params=[*PAYMENT, ("transaction_id", i)]) for i in ids]
    gated_events.store_gated_events(events_df(spark, rows).withColumn("consent_state", F.lit("granted")), base)
    assert gated_events.replay_quarantine(spark, base).count() == held
    assert gated_events.read_gated_events(spark, base).where("not accepted").count() == held
    assert gated_events.read_gated_events(spark, base).count() == len(ids)


def test_packed_parameters_come_back_unchanged(spark):
    value = "named_struct('string_value', {}, 'int_value', {}, 'double_value', {})".format
    values = [value("'x'", "1L", "double('NaN')"), value("cast(X'FF41' as string)", "9223372036854775807L", "-0.0D"),
              value("''", "null", "1e300D"), value("null", "null", "null"), "null"]
    bag = ", ".join(f"named_struct('key', 'k{n}', 'value', {v})" for n, v in enumerate(values))
    kind = EVENT_SCHEMA["event_params"].dataType
    rows = spark.range(4).select(F.expr(f"case id when 0 then array({bag}, null, named_struct('key', null, 'value', null)) "
                                        f"when 1 then array() when 2 then array(null) end").cast(kind).alias("event_params"))
    back = rows.withColumn("sent", F.col("event_params")).withColumn("event_params", packed_bag()).repartition(3).select("sent", unpacked_bag(kind).alias("back"))
    assert back.schema["back"].dataType == kind
    assert back.where("sent <=> back and hash(sent) = hash(back)").count() == 4


def test_replay_of_the_whole_table_keeps_every_event(spark, sf001, scratch):
    base = f"{scratch}/gate"
    found = jobs.quarantine_replay(spark, sf001, base)
    stored = gated_events.read_gated_events(spark, base)
    assert stored.count() == read_events(spark, sf001).count()
    assert found.where("recovered").count() > 0
    assert stored.where("not accepted").count() == found.where("not recovered").count()


def _frozen(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(map(_frozen, value)) if isinstance(value, (list, tuple)) else value


def _param(row, key):
    return next((p.value.string_value for p in row.event_params or [] if p.key == key), None)


def _last(value):
    return (value is None, value or "")


def _plainly_trusted(rows, renames):
    """The same rules as a loop over the rows; parameter keys are already up to date."""
    dropped, seen, kept, first = Counter(), set(), [], {}
    for r in rows:
        row = r.asDict() | {"event_name": renames.get(r.event_name, r.event_name), "platform": r.platform and r.platform.upper()}
        name = row["event_name"]
        key = _param(r, {"payment_completed": "transaction_id", "claim_submitted": "claim_id"}.get(name))
        automatic = name in ("first_open", "consent_granted", "consent_declined", "app_open", "session_start", "screen_view")
        identity = _frozen([row[c] for c in EVENT_COLUMNS])
        if _param(r, "environment") in ("debug", "staging"):
            dropped["non_production"] += 1
        elif not automatic and r.consent_state != "granted":
            dropped["no_consent"] += 1
        elif name in ("payment_completed", "claim_submitted") and not key:
            dropped["no_key"] += 1
        elif identity in seen:
            dropped["redelivered"] += 1
        elif seen.add(identity) or name not in ("payment_completed", "claim_submitted"):
            kept.append(identity)
        else:
            order = (row["event_timestamp"], row["received_at"], _last(row["user_pseudo_id"]), _last(row["platform"]))
            dropped["repeated_conversion"] += (name, key) in first
            if (name, key) not in first or order < first[name, key][0]:
                first[name, key] = (order, identity)
    return Counter(kept) + Counter(i for _, i in first.values()), +dropped


@pytest.mark.parametrize("parts", [1, 7])
def test_trusted_events_equal_a_plain_loop(spark, sf001, parts):
    ev = read_events(spark, sf001)
    taxonomy = read_table(spark, sf001, "event_catalog")
    nan = [event("search_performed", BASE_US, device="d", params=[("score", float("nan")), ("x", None)])] * 3
    grant = event("consent_granted", BASE_US - 1, device="d")
    ev = ev.unionByName(events_df(spark, [*nan, grant])).repartition(parts)
    with_state = consent.consent_state(ev, consent.consent_facts(ev, read_consent_records(spark, sf001)))
    kept, dropped = trusted_events(with_state, taxonomy)
    renames = {r.event_name: r.replaced_by for r in taxonomy.where("deprecated").collect()}
    expected, reasons = _plainly_trusted(migrate_params(with_state).collect(), renames)
    found = Counter(_frozen(list(r)) for r in kept.select(*EVENT_COLUMNS).collect())
    assert {r.reason: r.rows for r in dropped.collect()} == reasons
    assert set(reasons) == {"non_production", "no_consent", "no_key", "redelivered", "repeated_conversion"}
    assert found == expected
    assert found.total() + reasons.total() == ev.count()


def _events_move(df) -> bool:
    """Whether reading ``df`` joins or shuffles its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Join" in plan or "Exchange" in plan


def test_loaded_events_are_read_back_without_a_join(spark, scratch):
    events = events_df(spark, [event("app_open", BASE_US + n, params=None) for n in range(3)])
    events.write.parquet(f"{scratch}/landed")
    loaded = event_log.load_event_log(spark, f"{scratch}/landed", f"{scratch}/log")
    assert loaded.table.count() == 3
    assert not _events_move(loaded.table)


def test_flat_events_are_read_back_without_a_join(spark, scratch):
    events = events_df(spark, [event("app_open", BASE_US + n, params=None) for n in range(3)])
    flat = event_log.store_flat_events(spark, events, f"{scratch}/flat")
    assert flat.count() == 3
    assert not _events_move(flat)


def test_copies_are_found_where_consent_was_looked_up(spark, sf0001):
    """Events are shuffled for the consent lookup and not again to find repeated deliveries, with the same result."""
    rows = [event("search_performed", BASE_US + n % 3, device=device, params=[("x", "y")]) for n in range(9) for device in ("d", None)]
    debug = [event("search_performed", BASE_US, device="d", params=[("environment", "debug")])] * 2
    ev = events_df(spark, [event("consent_granted", BASE_US - 1, device="d"), *rows, *debug]).repartition(3)
    facts, taxonomy = consent.consent_facts(ev), read_table(spark, sf0001, "event_catalog")
    placed = consent.consent_state(ev, facts, with_place=True)

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(placed.groupBy(*EVENT_COLUMNS, "consent_state", *consent.PLACE).count()) == shuffles(placed)
    for with_state in (placed, placed.drop(*consent.PLACE)):
        kept, dropped = trusted_events(with_state, taxonomy)
        assert kept.columns == EVENT_COLUMNS and kept.count() == 4
        assert {r.reason: r.rows for r in dropped.collect()} == {"no_consent": 9, "non_production": 2, "redelivered": 6}
