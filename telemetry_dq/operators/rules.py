"""The catalogued quality rules: completeness (C), uniqueness (U) and format (CF).

Every rule is graded per (event_date, platform, event_name) in the alert schema, with ``OK``
rows kept. ``evaluate_rules`` runs many rules in one pass:

* row rules become one ``count_if`` each inside a single aggregate over one scan; the rows
  of the aggregate are unpacked to one row per applicable rule with ``inline``;
* uniqueness rules find the first row of every key with a partial ``min`` aggregate (no
  window, so a key with a huge number of copies is still spread over many tasks); the
  repeats of a group are its keyed rows minus the first rows that fall in it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import pct, strict_grade, to_alerts
from telemetry_dq.functions.params import blank, d, i, not_blank, s
from telemetry_dq.operators.ordering import previous_in_key

GROUP = ["event_date", "platform", "event_name"]


@dataclass(frozen=True)
class Rule:
    rule_id: str
    events: tuple[str, ...] | None     # None: every event name
    priority: str
    critical: float | None = None      # percent, strict
    warning: float | None = None       # percent, strict
    fails: Callable[[], Column] | None = None          # row rules
    key: Callable[[], list[Column]] | None = None      # uniqueness rules

    def applies(self) -> Column:
        if self.events is None:
            return F.lit(True)
        return F.col("event_name").isin(list(self.events))


def _amount_fails() -> Column:
    a = d("amount")
    return a.isNull() | F.isnan(a) | (a <= 0)


def _step_fails() -> Column:
    v = i("step_index")
    return v.isNull() | ~v.between(1, 6)


def _not_in(key: str, values: list[str]) -> Column:
    v = s(key)
    return v.isNotNull() & ~v.isin(values)


RULES = [
    Rule("C-01", ("payment_completed", "claim_submitted", "login_success", "logout"), "P0",
         critical=1.0, warning=0.0, fails=lambda: blank(s("user_id"))),
    Rule("C-02", ("payment_completed", "payment_refunded"), "P0", critical=0.0,
         fails=lambda: blank(s("transaction_id"))),
    Rule("C-03", ("claim_submitted", "claim_approved", "claim_rejected"), "P0", critical=0.0,
         fails=lambda: blank(s("claim_id"))),
    Rule("C-04", ("payment_completed",), "P0", critical=0.0, fails=_amount_fails),
    Rule("C-05", ("onboarding_step_completed",), "P1", critical=5.0, warning=2.0,
         fails=_step_fails),
    Rule("C-06", ("login_success", "signup_completed"), "P1", warning=1.0,
         fails=lambda: blank(s("auth_method"))),
    Rule("C-07", ("document_uploaded",), "P2", warning=3.0,
         fails=lambda: blank(s("document_type"))),
    Rule("U-01", ("payment_completed",), "P0", critical=0.0,
         key=lambda: [s("transaction_id")]),
    Rule("U-02", ("claim_submitted",), "P0", critical=0.0, key=lambda: [s("claim_id")]),
    Rule("U-03", ("onboarding_step_completed",), "P1", warning=1.0,
         key=lambda: [F.col("user_pseudo_id"), i("step_index")]),
    Rule("CF-01", None, "P1", warning=0.0,
         fails=lambda: F.col("event_name").rlike(C.NON_SNAKE_PATTERN)),
    Rule("CF-02", None, "P1", warning=0.0,
         fails=lambda: F.col("event_name").isin(C.DEPRECATED_EVENTS)),
    Rule("CF-03", ("login_success", "signup_completed"), "P1", warning=0.0,
         fails=lambda: _not_in("auth_method", C.AUTH_METHODS)),
    Rule("CF-04", ("error_occurred",), "P2", warning=5.0,
         fails=lambda: _not_in("error_type", C.ERROR_TYPES)),
    Rule("CF-05", ("claim_started", "claim_step_completed", "claim_submitted"), "P1",
         warning=0.0, fails=lambda: _not_in("claim_type", C.CLAIM_TYPES)),
    Rule("CF-06", None, "P2", warning=0.0,
         fails=lambda: F.col("platform").isNull() | ~F.col("platform").isin(C.VALID_PLATFORMS)),
]

RULES_BY_ID = {r.rule_id: r for r in RULES}


def _key_string(rule: Rule) -> Column:
    """The rule's key as one string (NULL when any part is NULL or blank).

    Single-part keys keep their exact value; composite keys are JSON-encoded, which keeps
    distinct keys distinct.
    """
    parts = rule.key()
    ok = F.lit(True)
    for p in parts:
        ok = ok & p.isNotNull() & (p.cast("string") != F.lit(""))
    value = parts[0] if len(parts) == 1 else F.to_json(
        F.struct(*[p.alias(f"k{n}") for n, p in enumerate(parts)]))
    return F.when(rule.applies() & ok, value.cast("string"))


def unique_firsts(keyed: DataFrame) -> DataFrame:
    """Per rule and group: how many keys have their first row there.

    The first row of a key is the smallest (event_timestamp, received_at, platform with
    NULL first); it is found with a partial ``min`` aggregate per (rule, key).
    """
    order = F.struct("event_timestamp", "received_at",
                     F.col("platform").isNotNull().alias("_p"), "platform", "event_date",
                     "event_name")
    return (keyed.select("check_id", "_key", order.alias("_o"))
            .groupBy("check_id", "_key").agg(F.min("_o").alias("_f"))
            .select("check_id", F.col("_f.event_date").alias("event_date"),
                    F.col("_f.platform").alias("platform"),
                    F.col("_f.event_name").alias("event_name"))
            .groupBy("check_id", *GROUP).agg(F.count(F.lit(1)).alias("_firsts")))


def _grade(df: DataFrame, rule_col: str = "check_id") -> DataFrame:
    rate = F.try_divide(F.lit(100.0) * F.col("anomaly_count"), F.col("total").cast("double"))
    status = None
    for r in RULES:
        g = strict_grade(rate, r.critical, r.warning)
        status = (F.when(F.col(rule_col) == r.rule_id, g) if status is None
                  else status.when(F.col(rule_col) == r.rule_id, g))
    prio = None
    for r in RULES:
        prio = (F.when(F.col(rule_col) == r.rule_id, F.lit(r.priority)) if prio is None
                else prio.when(F.col(rule_col) == r.rule_id, F.lit(r.priority)))
    return (df.withColumn("priority", prio)
            .withColumn("anomaly_rate_pct", pct(F.col("anomaly_count"), F.col("total"), 2))
            .withColumn("alert_status", status))


def evaluate_rules(ev: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Grade each rule per date, platform and event; OK rows included.

    One projection of the scan feeds two branches: a single aggregate with the row count,
    one failure counter per row rule and one keyed-row counter per uniqueness rule; and, for
    the uniqueness rules, one entry per applicable (rule, key) for the first-row search.
    """
    rules = list(rules or RULES)
    row_rules = [r for r in rules if r.fails is not None]
    uniq_rules = [r for r in rules if r.key is not None]
    applies_any = F.lit(False)
    for r in rules:
        applies_any = applies_any | r.applies()
    flags = [(r.applies() & r.fails()).alias(f"_f{n}") for n, r in enumerate(row_rules)]
    keys = [_key_string(r).alias(f"_k{n}") for n, r in enumerate(uniq_rules)]
    proj = ev.where(applies_any).select(*GROUP, "event_timestamp", "received_at", *flags, *keys)
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(f"_f{n}").alias(f"_f{n}") for n in range(len(row_rules))]
    aggs += [F.count(f"_k{n}").alias(f"_k{n}") for n in range(len(uniq_rules))]
    totals = proj.groupBy(*GROUP).agg(*aggs)
    entries = [F.struct(F.lit(r.rule_id).alias("check_id"), r.applies().alias("_applies"),
                        F.col(f"_f{n}").alias("anomaly_count"),
                        F.lit(0).cast("bigint").alias("_keyed"))
               for n, r in enumerate(row_rules)]
    entries += [F.struct(F.lit(r.rule_id).alias("check_id"), r.applies().alias("_applies"),
                         F.lit(0).cast("bigint").alias("anomaly_count"),
                         F.col(f"_k{n}").alias("_keyed"))
                for n, r in enumerate(uniq_rules)]
    out = (totals.select(*GROUP, "total", F.inline(F.array(*entries)))
           .where(F.col("_applies")).drop("_applies"))
    if uniq_rules:
        keyed = (proj.select(*GROUP, "event_timestamp", "received_at", F.explode(F.array(*[
                    F.struct(F.lit(r.rule_id).alias("check_id"), F.col(f"_k{n}").alias("_key"))
                    for n, r in enumerate(uniq_rules)])).alias("_e"))
                 .select(*GROUP, "event_timestamp", "received_at", "_e.check_id", "_e._key")
                 .where(F.col("_key").isNotNull()))
        firsts = unique_firsts(keyed)
        cond = [out["check_id"] == firsts["check_id"]] + [out[c].eqNullSafe(firsts[c]) for c in GROUP]
        out = (out.join(firsts, cond, "left")
               .select(out["check_id"], *[out[c] for c in GROUP], "total",
                       (out["anomaly_count"] + out["_keyed"]
                        - F.coalesce(F.col("_firsts"), F.lit(0))).alias("anomaly_count")))
    return to_alerts(_grade(out))


def rule_by_id(ev: DataFrame, rule_id: str) -> DataFrame:
    return evaluate_rules(ev, [RULES_BY_ID[rule_id]])


def rule_pass_rate(results: DataFrame) -> DataFrame:
    """Daily share of rule evaluations that are OK."""
    g = results.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(F.col("alert_status") == "OK").alias("passed"))
    return g.withColumn("pass_rate_pct", pct(F.col("passed"), F.col("evaluations"), 1))


def conversion_keys(ev: DataFrame) -> DataFrame:
    """payment_completed and claim_submitted rows with their non-blank business key."""
    name = F.col("event_name")
    key = (F.when(name == "payment_completed", s("transaction_id"))
           .when(name == "claim_submitted", s("claim_id")))
    return (ev.where(name.isin("payment_completed", "claim_submitted"))
            .withColumn("business_key", key)
            .where(not_blank(F.col("business_key"))))


def duplicate_gaps(ev: DataFrame, race_seconds: float = 1.0,
                   tap_seconds: float = 30.0) -> DataFrame:
    """Classify each repeated conversion by the time since the previous copy of its key.

    < 1 s callback race; 1-30 s double tap; > 30 s retry or screen recreation. The previous
    copy is found per time bucket with a carry-in, so a key with very many copies is not
    ordered in a single task.
    """
    rows = conversion_keys(ev).select(*GROUP, "event_timestamp", "received_at", "business_key")
    ordered = previous_in_key(rows, ["event_name", "business_key"],
                              ["event_timestamp", "received_at"], prev_col="_prev")
    gaps = (ordered.where(F.col("_prev").isNotNull())
            .withColumn("_gap", (F.col("event_timestamp") - F.col("_prev")) / F.lit(1e6)))
    cls = (F.when(F.col("_gap") < race_seconds, "callback_race")
           .when(F.col("_gap") <= tap_seconds, "double_tap")
           .otherwise("retry_or_recreation"))
    return (gaps.withColumn("gap_class", cls)
            .groupBy(*GROUP, "gap_class")
            .agg(F.count(F.lit(1)).alias("repeats"),
                 F.count_distinct("business_key").alias("keys")))
