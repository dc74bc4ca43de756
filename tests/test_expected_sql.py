"""Each job with a SQL statement of its result is compared with DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from telemetry_dq.plans import jobs
from telemetry_dq.streaming import jobs as stream_jobs
from telemetry_dq.plans.expected import expected_sql
from tests.conftest import as_multiset, data_root

TABLES = ["app_events", "payment_ledger", "claim_requests", "crm_users", "consent_records",
          "event_catalog", "param_contracts", "alert_routes", "app_releases"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    rows = [tuple(_plain(v) for v in r) for r in cur.fetchall()]
    return cols, rows


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def spark_rows(df):
    rows = []
    for r in df.collect():
        rows.append(tuple(_plain(v.asDict() if hasattr(v, "asDict") else v) for v in r))
    return df.columns, rows


CASES = sorted(expected_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root()), folder)
    cols_d, rows_d = duck_rows(path, expected_sql()[name])
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    cols_s, rows_s = spark_rows(job(spark, path))
    assert cols_s == cols_d
    assert as_multiset(rows_s) == as_multiset(rows_d)


# At the larger scale these results are no longer empty or near-empty.
LARGER = ["volume_anomaly_report", "volume_anomaly_report_filled", "platform_parity",
          "payment_volume_drop", "revenue_gap_streaks", "sequence_integrity", "funnel_sanity"]
