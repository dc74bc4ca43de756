"""Builders for small event tables used by the unit tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from telemetry_dq.sources.tables import EVENT_SCHEMA

DAY_US = 86_400_000_000
BASE_US = int(dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def param(key, value):
    if isinstance(value, bool):
        return {"key": key, "value": {"string_value": str(value).lower(), "int_value": None,
                                      "double_value": None}}
    if isinstance(value, int):
        return {"key": key, "value": {"string_value": None, "int_value": value,
                                      "double_value": None}}
    if isinstance(value, float):
        return {"key": key, "value": {"string_value": None, "int_value": None,
                                      "double_value": value}}
    return {"key": key, "value": {"string_value": value, "int_value": None,
                                  "double_value": None}}


def event(name, ts_us, device="dev1", platform="IOS", version="4.13.2", params=None,
          received_delay_us=1_000_000):
    ts = dt.datetime.fromtimestamp(ts_us / 1e6, tz=dt.timezone.utc)
    received = ts + dt.timedelta(microseconds=received_delay_us)
    bag = None if params is None else [param(k, v) if not isinstance(v, dict) else v
                                       for k, v in params]
    return (ts.date(), ts_us, name, device, platform,
            None if version is None else {"version": version}, bag,
            received.replace(tzinfo=None))


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def day_us(date: dt.date, seconds: int = 0) -> int:
    return int(dt.datetime(date.year, date.month, date.day,
                           tzinfo=dt.timezone.utc).timestamp() * 1_000_000) + seconds * 1_000_000
