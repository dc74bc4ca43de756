"""The ingest gate: the tracker's per-event validation, applied to whole tables.

Every row is kept and labelled with ``accepted`` and ``reject_reason`` (NULL when accepted),
so one job can split good rows from a quarantine table. Required keys come from the parameter
contracts, a small fixed table joined by broadcast after a size check; the per-row test is a
higher-order function over the parameter bag, so nothing is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions.params import d, i, not_blank, present, s
from telemetry_dq.operators.consent import is_custom
from telemetry_dq.sources.tables import EVENT_KEY_COLUMNS, bounded_broadcast

# Row identity of the per-event gate outputs that hold one event name only.
GATED_ROW_COLUMNS = ["event_date", "event_timestamp", "user_pseudo_id", "received_at"]

CONSENT_GATE_COLUMNS = EVENT_KEY_COLUMNS + ["consent_state", "accepted"]

CLAIM_REQUIRED = ["user_id", "claim_id", "claim_type"]
PAYMENT_REQUIRED = ["user_id", "transaction_id", "amount", "currency", "payment_method"]


def _present_in_bag(key: Column) -> Column:
    """``present`` for a key held in a column (used inside array lambdas)."""
    e = F.get(F.filter(F.col("event_params"), lambda p: p["key"] == key), 0)["value"]
    return F.coalesce((e["string_value"].isNotNull() & (e["string_value"] != F.lit("")))
                      | e["int_value"].isNotNull() | e["double_value"].isNotNull(), F.lit(False))


def required_keys(contracts: DataFrame) -> DataFrame:
    """``(event_name, required)`` with the sorted required keys of each contract row."""
    return (contracts.where(F.col("required"))
            .groupBy("event_name")
            .agg(F.array_sort(F.collect_set("param_key")).alias("required")))


def missing_required(ev: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``missing_keys`` (sorted absent required keys) and ``missing_count``.

    Required keys are the event's own contract rows plus the ``*`` rows for custom events.
    Rows of events with no required key get NULL in both columns.
    """
    req = bounded_broadcast(required_keys(contracts))
    own = req.where(F.col("event_name") != "*").select(
        F.col("event_name").alias("_own_name"), F.col("required").alias("_own"))
    star = req.where(F.col("event_name") == "*").select(
        F.col("event_name").alias("_star_name"), F.col("required").alias("_star"))
    joined = (ev.join(own, ev["event_name"] == own["_own_name"], "left")
              .withColumn("_star_key", F.when(is_custom(), F.lit("*")))
              .join(star, F.col("_star_key") == star["_star_name"], "left"))
    keys = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(F.col("_own"), F.array().cast("array<string>")),
        F.coalesce(F.col("_star"), F.array().cast("array<string>")))))
    missing = F.filter(F.col("_keys"), lambda k: ~_present_in_bag(k))
    out = (joined.withColumn("_keys", keys)
           .withColumn("missing_keys", F.when(F.size("_keys") > 0, missing))
           .withColumn("missing_count", F.when(F.size("_keys") > 0, F.size("missing_keys")))
           .drop("_own_name", "_own", "_star_key", "_star_name", "_star", "_keys"))
    return out


def missing_reason(keys: list[str]) -> Column:
    """``missing:<k1>,<k2>`` over the absent keys in the given order, else NULL."""
    absent = F.array_compact(F.array(*[F.when(~present(k), F.lit(k)) for k in keys]))
    return F.when(F.size(absent) > 0, F.concat(F.lit("missing:"), F.array_join(absent, ",")))


def claim_reason(consent: Column | None) -> Column:
    r = missing_reason(CLAIM_REQUIRED)
    if consent is not None:
        r = F.coalesce(r, F.when(consent != "granted", F.lit("no_consent")))
    return r


def payment_amount() -> Column:
    return F.coalesce(d("amount"), i("amount").cast("double"))


def payment_reason(consent: Column | None) -> Column:
    amount = payment_amount()
    invalid = amount.isNull() | F.isnan(amount) | (amount <= 0)
    r = F.coalesce(missing_reason(PAYMENT_REQUIRED),
                   F.when(invalid, F.lit("invalid_amount")))
    if consent is not None:
        r = F.coalesce(r, F.when(consent != "granted", F.lit("no_consent")))
    return r


def render_has_documents() -> Column:
    v = s("has_documents")
    return F.when(v.isNull() | (v == "") | (v == "false"), F.lit("false")).otherwise("true")


def gate_claims(with_state: DataFrame) -> DataFrame:
    """Claim submissions: required identifiers, document flag rendering, then consent."""
    rows = with_state.where(F.col("event_name") == "claim_submitted")
    reason = claim_reason(F.col("consent_state"))
    return rows.select(*GATED_ROW_COLUMNS, s("claim_id").alias("claim_id"),
                       render_has_documents().alias("has_documents"),
                       reason.isNull().alias("accepted"), reason.alias("reject_reason"))


def gate_payments(with_state: DataFrame) -> DataFrame:
    """Completed payments: required fields, a positive numeric amount, then consent."""
    rows = with_state.where(F.col("event_name") == "payment_completed")
    reason = payment_reason(F.col("consent_state"))
    claim = s("claim_id")
    return rows.select(*GATED_ROW_COLUMNS, s("transaction_id").alias("transaction_id"),
                       F.when(not_blank(claim), claim).otherwise(F.lit("")).alias("claim_id"),
                       reason.isNull().alias("accepted"), reason.alias("reject_reason"))


def gate_reason(consent: Column | None) -> Column:
    """Reject reason of any row: the claim and payment gates, consent for other custom
    events (skipped when ``consent`` is None), else accepted."""
    name = F.col("event_name")
    other = F.lit(None).cast("string")
    if consent is not None:
        other = F.when(is_custom() & (consent != "granted"), F.lit("no_consent"))
    return (F.when(name == "claim_submitted", claim_reason(consent))
            .when(name == "payment_completed", payment_reason(consent))
            .otherwise(other))


def gate_events(with_state: DataFrame | None = None, events: DataFrame | None = None,
                use_consent: bool = True) -> DataFrame:
    """Every row with ``accepted`` and ``reject_reason``."""
    df = with_state if with_state is not None else events
    reason = gate_reason(F.col("consent_state") if use_consent else None)
    return df.select(*EVENT_KEY_COLUMNS, reason.isNull().alias("accepted"),
                     reason.alias("reject_reason"))


def consent_gate(with_state: DataFrame) -> DataFrame:
    """Accept a custom event only when consent is granted; automatic events always pass."""
    return with_state.select(*EVENT_KEY_COLUMNS, "consent_state",
                             (~is_custom() | (F.col("consent_state") == "granted"))
                             .alias("accepted"))


def build_payload(ev: DataFrame) -> DataFrame:
    """Forwarding header of each custom event: name, environment and page name defaults."""
    keys = F.filter(F.transform(F.col("event_params"), lambda p: p["key"]),
                    lambda k: k.isNotNull())
    return (ev.where(is_custom())
            .select("event_date", "event_timestamp", "user_pseudo_id", "received_at",
                    F.col("event_name").alias("event"),
                    F.coalesce(s("environment"), F.lit("production")).alias("environment"),
                    F.coalesce(s("page_name"), F.lit("")).alias("page_name"),
                    F.coalesce(F.size(F.array_distinct(keys)), F.lit(0)).cast("int")
                    .alias("param_count")))
