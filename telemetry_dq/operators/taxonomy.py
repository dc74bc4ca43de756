"""Event taxonomy and parameter contracts: classification, legacy renames, parameter
validation, personal-data scan, platform coverage and non-production traffic.

Catalog and contract tables are small and fixed; they are joined by broadcast after a size
check. Event traffic is aggregated before it meets them wherever the output allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.params import present, s
from telemetry_dq.operators.consent import is_custom
from telemetry_dq.sources.tables import EVENT_COLUMNS, bounded_broadcast


def classify_events(ev: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Traffic per (event_name, platform) labelled approved, deprecated, unknown or
    unlisted_platform against the catalog (names match exactly)."""
    traffic = ev.groupBy("event_name", "platform").agg(F.count(F.lit(1)).alias("events"))
    cat = bounded_broadcast(taxonomy.select(
        F.col("event_name").alias("_name"), "category", "priority", "owner_team", "deprecated",
        "platforms"))
    j = traffic.join(cat, traffic["event_name"] == cat["_name"], "left")
    listed = F.exists(F.col("platforms"), lambda p: F.upper(p) == F.upper(F.col("platform")))
    status = (F.when(F.col("_name").isNull(), "unknown")
              .when(F.col("deprecated"), "deprecated")
              .when(F.col("platform").isNull() | ~F.coalesce(listed, F.lit(False)),
                    "unlisted_platform")
              .otherwise("approved"))
    return j.select("event_name", "platform", "events", "category", "priority", "owner_team",
                    status.alias("status"))


def canonicalize_events(ev: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rename deprecated names to their catalogued successors; idempotent."""
    renames = bounded_broadcast(
        taxonomy.where(F.col("deprecated") & F.col("replaced_by").isNotNull())
        .select(F.col("event_name").alias("_old"), F.col("replaced_by").alias("_new")))
    j = ev.join(renames, ev["event_name"] == renames["_old"], "left")
    return j.select(*[F.coalesce(F.col("_new"), F.col("event_name")).alias("event_name")
                      if c == "event_name" else F.col(c) for c in ev.columns])


def events_named(ev: DataFrame, taxonomy: DataFrame, name: str) -> DataFrame:
    """The rows that are called ``name`` today, under that name.

    Its former names come from the small fixed catalog first, so the scan reads no parameters of other events.
    """
    former = taxonomy.where(F.col("deprecated") & (F.col("replaced_by") == name)).select("event_name").distinct().collect()
    rows = ev.where(F.col("event_name").isin([name, *(r.event_name for r in former)]))
    return canonicalize_events(rows, taxonomy).where(F.col("event_name") == name)


def migrate_params(ev: DataFrame, renames: dict[str, str] | None = None,
                   bag: str = "event_params") -> DataFrame:
    """Rename deprecated parameter keys inside the bag.

    When the row already carries the new key, the old-key entries are dropped and the
    existing entries win; otherwise old-key entries take the new key in place. Idempotent.

    The renames must be disjoint (no new key is another rename's old key), so all of them are
    applied in one expression over the original bag: a filter that drops superseded old-key
    entries, then a transform that renames the rest. The bag is read as a plain column, so
    the expression stays small even when later filters are pushed through it.
    """
    renames = dict(renames or C.PARAM_RENAMES)
    if set(renames) & set(renames.values()):
        raise ValueError("parameter renames must be disjoint")
    col = F.col(bag)
    def carries(key):
        return F.coalesce(F.exists(col, lambda p: p["key"] == F.lit(key)), F.lit(False))

    has_new = {old: carries(new) for old, new in renames.items()}

    def superseded(p):
        out = F.lit(False)
        for old in renames:
            out = out | (F.coalesce(p["key"] == F.lit(old), F.lit(False)) & has_new[old])
        return out

    def rename(p):
        key = p["key"]
        for old, new in renames.items():
            key = F.when(p["key"] == F.lit(old), F.lit(new)).otherwise(key)
        return F.struct(key.alias("key"), p["value"].alias("value"))

    migrated = F.transform(F.filter(col, lambda p: ~superseded(p)), rename)
    return ev.withColumn(bag, migrated)


def _contract_arrays(contracts: DataFrame) -> DataFrame:
    rule = F.struct("param_key", "value_type", "required", "allowed_values",
                    F.col("min_value").cast("double").alias("min_value"),
                    F.col("max_value").cast("double").alias("max_value"))
    return (contracts.dropDuplicates(["event_name", "param_key"])
            .groupBy("event_name").agg(F.collect_list(rule).alias("rules")))


def _with_entry(c: Column) -> Column:
    """Pair one contract rule with the value of the row's first entry of its key.

    Done once per rule, so the lookup is not repeated for every violation test (expressions
    inside array lambdas are not shared).
    """
    e = F.get(F.filter(F.col("event_params"), lambda p: p["key"] == c["param_key"]), 0)["value"]
    return F.struct(c.alias("c"), e.alias("e"))


def _violations(x: Column) -> Column:
    """Violation kinds of one (contract rule, entry value) pair."""
    c, e = x["c"], x["e"]
    is_present = F.coalesce((e["string_value"].isNotNull() & (e["string_value"] != F.lit("")))
                            | e["int_value"].isNotNull() | e["double_value"].isNotNull(),
                            F.lit(False))
    slot_missing = (F.when(c["value_type"] == "string", e["string_value"].isNull())
                    .when(c["value_type"] == "int", e["int_value"].isNull())
                    .when(c["value_type"] == "float", e["double_value"].isNull())
                    .otherwise(F.lit(False)))
    number = (F.when(c["value_type"] == "int", e["int_value"].cast("double"))
              .when(c["value_type"] == "float", e["double_value"]))
    out_of_range = ((number < c["min_value"]) | (number > c["max_value"]))
    bad_enum = (c["allowed_values"].isNotNull() & e["string_value"].isNotNull()
                & ~F.array_contains(c["allowed_values"], e["string_value"]))
    kinds = F.array(
        F.when(c["required"] & ~is_present, F.lit("missing_required")),
        F.when(is_present & slot_missing, F.lit("wrong_type")),
        F.when(is_present & bad_enum, F.lit("bad_enum")),
        F.when(is_present & F.coalesce(out_of_range, F.lit(False)), F.lit("out_of_range")))
    return F.transform(F.array_compact(kinds),
                       lambda k: F.struct(c["param_key"].alias("param_key"), k.alias("kind")))


def validate_params(ev: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contract violations per event, key and kind (repeats counted).

    Each row meets its event's contract as one array (broadcast join on the name), so only
    violations are exploded and shuffled.
    """
    arrays = bounded_broadcast(_contract_arrays(contracts))
    own = arrays.where(F.col("event_name") != "*").select(
        F.col("event_name").alias("_own_name"), F.col("rules").alias("_own"))
    star = arrays.where(F.col("event_name") == "*").select(
        F.col("event_name").alias("_star_name"), F.col("rules").alias("_star"))
    rows = (ev.select("event_name", "event_params")
            .join(own, F.col("event_name") == own["_own_name"], "left")
            .withColumn("_star_key", F.when(is_custom(), F.lit("*")))
            .join(star, F.col("_star_key") == star["_star_name"], "left"))
    empty = F.array().cast(own.schema["_own"].dataType)
    rules = F.concat(F.coalesce(F.col("_own"), empty), F.coalesce(F.col("_star"), empty))
    paired = F.transform(rules, _with_entry)
    contract_hits = F.flatten(F.transform(F.col("_paired"), _violations))
    currency_bad = (present("currency")
                    & ~F.coalesce(s("currency").rlike("^[A-Z]{3}$")
                                  & (F.length(s("currency")) == 3), F.lit(False)))
    currency_hit = F.when(currency_bad, F.array(F.struct(F.lit("currency").alias("param_key"),
                                                         F.lit("bad_currency").alias("kind"))))
    key_hits = F.transform(
        F.filter(F.coalesce(F.col("event_params"), F.array()),
                 lambda p: F.coalesce(p["key"].rlike(C.NON_SNAKE_PATTERN), F.lit(False))),
        lambda p: F.struct(p["key"].alias("param_key"), F.lit("non_snake_key").alias("kind")))
    no_hits = F.array().cast("array<struct<param_key:string,kind:string>>")
    hits = F.concat(contract_hits, F.coalesce(currency_hit, no_hits),
                    F.coalesce(key_hits, no_hits))
    return (rows.withColumn("_paired", paired)
            .select("event_name", F.explode(hits).alias("_h"))
            .groupBy("event_name", F.col("_h.param_key").alias("param_key"),
                     F.col("_h.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("violations")))


def pii_scan(ev: DataFrame, denied_keys=tuple(C.PII_DENIED_KEYS),
             email=C.EMAIL_PATTERN, phone=C.PHONE_PATTERN) -> DataFrame:
    """Parameters holding e-mail addresses or phone numbers, and keys meant for personal data.

    Every entry is tested (not only the first per key); only findings leave the task, and no
    value is ever output.
    """
    def findings(p):
        v = p["value"]["string_value"]
        # Cheap necessary conditions first: an address needs an '@', a phone number nine
        # digits; only values passing them reach the regular expressions.
        digits = F.length(F.regexp_replace(v, "[^0-9]", ""))
        kinds = F.array(F.when(v.contains("@") & v.rlike(email), F.lit("email")),
                        F.when((digits >= 9) & v.rlike(phone), F.lit("phone")),
                        F.when(p["key"].isin(list(denied_keys)), F.lit("denied_key")))
        return F.transform(F.array_compact(kinds),
                           lambda k: F.struct(p["key"].alias("param_key"), k.alias("finding")))
    hits = F.flatten(F.transform(F.coalesce(F.col("event_params"), F.array()), findings))
    return (ev.select("event_name", "user_pseudo_id", F.explode(hits).alias("_h"))
            .groupBy("event_name", F.col("_h.param_key").alias("param_key"),
                     F.col("_h.finding").alias("finding"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("user_pseudo_id").alias("devices")))


def platform_coverage(ev: DataFrame, taxonomy: DataFrame,
                      priorities=("P0", "P1")) -> DataFrame:
    """Per important catalog event: which listed platforms send it and with which keys.

    Key sets are collected per (event, platform) from distinct per-row key combinations, so
    the aggregate buffer is bounded by the variety of payloads, not by traffic.
    """
    cat = bounded_broadcast(
        taxonomy.where(F.col("priority").isin(list(priorities)) & ~F.col("deprecated"))
        .select("event_name", F.transform("platforms", lambda p: F.upper(p)).alias("_listed")))
    plat = F.upper(F.col("platform"))
    row_keys = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("event_params"), F.array()), lambda p: p["key"]),
        lambda k: k.isNotNull())))
    seen = (ev.where(plat.isin("IOS", "ANDROID"))
            .join(cat.select(F.col("event_name").alias("_n")), F.col("event_name") == F.col("_n"),
                  "left_semi")
            .select("event_name", plat.alias("_plat"), row_keys.alias("_keys"))
            .groupBy("event_name", "_plat").agg(F.collect_set("_keys").alias("_sets"))
            .select("event_name", "_plat",
                    F.array_sort(F.array_distinct(F.flatten("_sets"))).alias("_keys")))
    ios = seen.where(F.col("_plat") == "IOS").select(F.col("event_name").alias("_i"),
                                                    F.col("_keys").alias("ios_keys"))
    android = seen.where(F.col("_plat") == "ANDROID").select(F.col("event_name").alias("_a"),
                                                            F.col("_keys").alias("android_keys"))
    empty = F.array().cast("array<string>")
    j = (cat.join(ios, cat["event_name"] == ios["_i"], "left")
         .join(android, cat["event_name"] == android["_a"], "left"))
    ios_sent = F.col("_i").isNotNull()
    android_sent = F.col("_a").isNotNull()
    ik = F.coalesce(F.col("ios_keys"), empty)
    ak = F.coalesce(F.col("android_keys"), empty)
    ios_listed = F.array_contains("_listed", "IOS")
    android_listed = F.array_contains("_listed", "ANDROID")
    parity = ((~ios_listed | ios_sent) & (~android_listed | android_sent)
              & (~(ios_listed & android_listed) | (ik == ak)))
    return j.select("event_name", ios_sent.alias("ios_sent"), android_sent.alias("android_sent"),
                    ik.alias("ios_keys"), ak.alias("android_keys"),
                    F.array_sort(F.array_except(ik, ak)).alias("ios_only_keys"),
                    F.array_sort(F.array_except(ak, ik)).alias("android_only_keys"),
                    parity.alias("parity"))


def non_production_events(ev: DataFrame, environments=("debug", "staging")) -> DataFrame:
    """Debug and staging events found in production data, per date, platform, environment."""
    env = s("environment")
    return (ev.where(env.isin(list(environments)))
            .groupBy("event_date", "platform", env.alias("environment"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_pseudo_id").alias("devices")))


def select_events(ev: DataFrame) -> DataFrame:
    """The event columns in their declared order."""
    return ev.select(*EVENT_COLUMNS)
