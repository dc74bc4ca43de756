"""Rounding, safe ratios, the alert schema and sort keys shared by the checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALERT_COLUMNS = [
    ("check_id", "string"),
    ("event_date", "date"),
    ("platform", "string"),
    ("event_name", "string"),
    ("app_version", "string"),
    ("priority", "string"),
    ("total", "bigint"),
    ("anomaly_count", "bigint"),
    ("anomaly_rate_pct", "double"),
    ("alert_status", "string"),
]


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double half away from zero on its binary value.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d``: engines agree on this form, unlike their
    built-in ``round`` on doubles. NULL stays NULL.
    """
    scale = float(10 ** digits)
    x = col.cast("double")
    return (F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, digits: int | None = None) -> Column:
    """``100 * num / den``, optionally rounded; NULL when ``den`` is 0."""
    value = F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))
    return value if digits is None else round_half_away(value, digits)


def to_alerts(df: DataFrame) -> DataFrame:
    """Project to the ten alert columns with their types, adding NULL for absent ones."""
    cols = []
    for name, dtype in ALERT_COLUMNS:
        c = F.col(name) if name in df.columns else F.lit(None)
        cols.append(c.cast(dtype).alias(name))
    return df.select(*cols)


def status_rank(col: Column) -> Column:
    return F.when(col == "CRITICAL", 0).when(col == "WARNING", 1).otherwise(2)


def priority_rank(col: Column) -> Column:
    return (F.when(col == "P0", 0).when(col == "P1", 1).when(col == "P2", 2).otherwise(3))


def strict_grade(rate: Column, critical: float | None, warning: float | None) -> Column:
    """CRITICAL above ``critical``, WARNING above ``warning``, else OK (strict comparisons)."""
    out = None
    if critical is not None:
        out = F.when(rate > F.lit(critical), F.lit("CRITICAL"))
    if warning is not None:
        cond = rate > F.lit(warning)
        out = F.when(cond, F.lit("WARNING")) if out is None else out.when(cond, F.lit("WARNING"))
    return out.otherwise(F.lit("OK")) if out is not None else F.lit("OK")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_window(as_of, first: int, last: int = 1) -> tuple[dt.date, dt.date]:
    """Inclusive date range D-``first`` .. D-``last`` relative to ``as_of``."""
    d = as_date(as_of)
    return d - dt.timedelta(days=first), d - dt.timedelta(days=last)


def in_days(as_of, first: int, last: int = 1, col: str = "event_date") -> Column:
    lo, hi = day_window(as_of, first, last)
    return F.col(col).between(F.lit(lo), F.lit(hi))
