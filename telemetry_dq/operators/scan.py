"""Scanning the event log: run-date windows, name lists and typed parameter columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_dq.functions import catalog as C
from telemetry_dq.functions.grading import in_days
from telemetry_dq.functions.params import app_version, d, event_ts, i, s

SLOTS = {"string": s, "int": i, "float": d, "double": d}


def scan_events(ev: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 1, last: int = 1,
                include=None, exclude=None) -> DataFrame:
    """Events of D-``days``..D-``last`` (inclusive) relative to ``as_of``, optionally only the
    names in ``include`` or without those in ``exclude``.

    The filters are literals on ``event_date`` and ``event_name``, so they reach the Parquet
    scan (and prune ``event_date`` partitions of a partitioned table).
    """
    out = ev.where(in_days(as_of, days, last))
    if include is not None:
        out = out.where(F.col("event_name").isin(list(include)))
    if exclude is not None:
        out = out.where(~F.col("event_name").isin(list(exclude)))
    return out


def extract_params(ev: DataFrame, params: dict[str, str], keep: bool = True) -> DataFrame:
    """Lift parameters to typed columns: ``{key: 'string' | 'int' | 'float'}``.

    Each key reads its first entry's slot of that type (NULL when absent or sent in another
    slot). Also adds ``event_ts`` and ``app_version``. With ``keep`` the input columns stay.
    """
    cols = [SLOTS[kind](key).alias(key) for key, kind in params.items()]
    base = [F.col(c) for c in ev.columns] if keep else []
    return ev.select(*base, event_ts().alias("event_ts"), app_version().alias("app_version"),
                     *cols)
