"""Daily volume series and rolling z-score anomalies.

Events are counted per date, platform and event first (partial aggregation), so each series
holds at most one row per day and every window partition is tiny. Means, deviations and
z-scores come from exact integer sums (count n, sum S, sum of squares Q), so a threshold
of exactly 2 or 3 is decided exactly: |z| > k  <=>  (n*x - S)^2 > k^2 * (n*Q - S^2).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import day_window, priority_rank, round_half_away
from telemetry_dq.operators.scan import scan_events

SERIES = ["platform", "event_name"]


def daily_volume(ev: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 37,
                 excluded=tuple(C.VOLUME_EXCLUDED_EVENTS)) -> DataFrame:
    """Rows per date, platform (as stored) and event over D-37..D-1; empty days have no row."""
    return (scan_events(ev, as_of, days, exclude=excluded)
            .groupBy("event_date", "platform", "event_name")
            .agg(F.count(F.lit(1)).alias("daily_count")))


def fill_days(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per series and date in [first, last]; 0 where the series had no row.

    Each series collects at most one entry per day (bounded by the window length), so no
    join is needed and a NULL platform stays a value of its own.
    """
    per_series = daily.groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("event_date", "daily_count"))).alias("_m"))
    dates = F.sequence(F.lit(first), F.lit(last))
    return (per_series.select(*SERIES, "_m", F.explode(dates).alias("event_date"))
            .select("event_date", *SERIES,
                    F.coalesce(F.try_element_at("_m", F.col("event_date")),
                               F.lit(0).cast("bigint")).alias("daily_count")))


def daily_volume_filled(ev: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 37) -> DataFrame:
    first, last = day_window(as_of, days)
    return fill_days(daily_volume(ev, as_of, days), first, last)


def _sums(daily: DataFrame, rows: int) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("event_date").rowsBetween(-rows, -1)
    x = F.col("daily_count").cast("decimal(38,0)")
    return (daily
            .withColumn("_n", F.count("daily_count").over(w).cast("decimal(38,0)"))
            .withColumn("_s", F.sum(x).over(w))
            .withColumn("_q", F.sum(x * x).over(w))
            .withColumn("prev_day_count",
                        F.lag("daily_count").over(Window.partitionBy(*SERIES).orderBy("event_date"))))


def _stats(df: DataFrame) -> DataFrame:
    n, s_, q = F.col("_n"), F.col("_s"), F.col("_q")
    var_num = n * q - s_ * s_
    has = n > 0
    return (df.withColumn("_var_num", F.when(has, var_num))
            .withColumn("rolling_avg_7d",
                        F.when(has, s_.cast("double") / n.cast("double")))
            .withColumn("rolling_stddev_7d",
                        F.when(has, F.sqrt(var_num.cast("double")) / n.cast("double"))))


def rolling_baseline(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean and population deviation of the previous ``rows`` rows, and the previous count."""
    out = _stats(_sums(daily, rows))
    return out.select("event_date", *SERIES, "daily_count", "rolling_avg_7d",
                      "rolling_stddev_7d", "prev_day_count")


def event_priority(p0=tuple(C.ANOMALY_P0_EVENTS), p1=tuple(C.ANOMALY_P1_EVENTS)) -> Column:
    name = F.col("event_name")
    return F.when(name.isin(list(p0)), "P0").when(name.isin(list(p1)), "P1").otherwise("P2")


def _fixed(col: Column, digits: int) -> Column:
    return col.cast(f"decimal(38,{digits})").cast("string")


ANOMALY_COLUMNS = ["event_date", "platform", "event_name", "event_priority", "daily_count",
                   "rolling_avg_7d", "rolling_stddev_7d", "z_score", "dod_change_pct",
                   "alert_status", "direction", "alert_message"]


def grade_anomalies(daily: DataFrame, as_of, recent_days: int = 7, rows: int = 7,
                    min_baseline: int = 100, critical_z: int = 3,
                    warning_z: int = 2) -> DataFrame:
    """Grade the last ``recent_days`` of each series against its rolling baseline."""
    stats = _stats(_sums(daily, rows))
    first_recent, _ = day_window(as_of, recent_days)
    n, s_ = F.col("_n"), F.col("_s")
    x = F.col("daily_count").cast("decimal(38,0)")
    dev_num = n * x - s_
    dev2 = dev_num * dev_num
    var_num = F.col("_var_num")
    status = (F.when(dev2 > F.lit(critical_z * critical_z) * var_num, "CRITICAL")
              .when(dev2 > F.lit(warning_z * warning_z) * var_num, "WARNING")
              .otherwise("OK"))
    direction = F.when(dev_num < 0, "DROP").when(dev_num > 0, "SPIKE").otherwise("STABLE")
    z = F.try_divide(dev_num.cast("double"), F.sqrt(var_num.cast("double")))
    prev = F.col("prev_day_count")
    dod = F.when(prev.isNotNull() & (prev != 0),
                 round_half_away(F.lit(100.0) * (F.col("daily_count") - prev) / prev, 1))
    graded = (stats.where((F.col("event_date") >= F.lit(first_recent)) & (n > 0)
                          & (var_num > 0) & (s_ >= F.lit(min_baseline) * n))
              .withColumn("alert_status", status)
              .where(F.col("alert_status") != "OK")
              .withColumn("direction", direction)
              .withColumn("event_priority", event_priority())
              .withColumn("rolling_avg_7d", round_half_away(F.col("rolling_avg_7d"), 1))
              .withColumn("rolling_stddev_7d", round_half_away(F.col("rolling_stddev_7d"), 1))
              .withColumn("z_score", round_half_away(z, 2))
              .withColumn("dod_change_pct", dod))
    change = F.coalesce(_fixed(F.abs(F.col("dod_change_pct")), 1), F.lit("?"))
    message = F.concat(F.lit("["), F.col("alert_status"), F.lit("] "), F.col("event_name"),
                       F.lit(" on "), F.col("platform"), F.lit(" — "),
                       F.col("daily_count").cast("string"), F.lit(" events vs "),
                       _fixed(F.col("rolling_avg_7d"), 1), F.lit(" expected (z="),
                       _fixed(F.col("z_score"), 2), F.lit(", "), F.col("direction"),
                       F.lit(", "), change, F.lit("% DoD)"))
    return (graded.withColumn("alert_message", message)
            .select(*ANOMALY_COLUMNS)
            .orderBy(priority_rank(F.col("event_priority")),
                     F.when(F.col("alert_status") == "CRITICAL", 0).otherwise(1),
                     F.abs(F.col("z_score")).desc()))


def volume_anomalies(ev: DataFrame, as_of=C.DEFAULT_AS_OF, fill_gaps: bool = False,
                     min_baseline: int = 100) -> DataFrame:
    """Abnormal daily volume in the last week against a rolling seven-row baseline.

    With ``fill_gaps`` the series has a zero row for every missing day, so an outage can be
    graded as a DROP.
    """
    daily = daily_volume_filled(ev, as_of) if fill_gaps else daily_volume(ev, as_of)
    return grade_anomalies(daily, as_of, min_baseline=min_baseline)


def volume_drop(ev: DataFrame, as_of=C.DEFAULT_AS_OF, event: str = "payment_completed",
                pct: int = 15, days: int = 7, recent_days: int = 7) -> DataFrame:
    """Days in the last week whose volume of ``event`` is more than ``pct``% below the mean
    of the seven calendar days before (zero-filled, all platforms together)."""
    first, last = day_window(as_of, recent_days + days)
    counts = (ev.where(F.col("event_date").between(F.lit(first), F.lit(last))
                       & (F.col("event_name") == event))
              .groupBy("event_date").agg(F.count(F.lit(1)).alias("daily_count"))
              .withColumn("platform", F.lit(None).cast("string"))
              .withColumn("event_name", F.lit(event)))
    filled = fill_days(counts, first, last)
    w = Window.partitionBy(*SERIES).orderBy("event_date").rowsBetween(-days, -1)
    s7 = F.sum("daily_count").over(w)
    recent_first, _ = day_window(as_of, recent_days)
    out = (filled.withColumn("_s7", s7)
           .where(F.col("event_date") >= F.lit(recent_first))
           .withColumn("rolling_avg_7d", F.col("_s7") / F.lit(float(days)))
           .where((F.col("_s7") > 0)
                  & (F.col("daily_count") * F.lit(100 * days) < F.col("_s7") * F.lit(100 - pct))))
    return out.select("event_date", "daily_count", "rolling_avg_7d",
                      (F.lit(100.0) * (F.col("rolling_avg_7d") - F.col("daily_count"))
                       / F.col("rolling_avg_7d")).alias("drop_pct"),
                      F.lit("P0").alias("priority"))
