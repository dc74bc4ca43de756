"""Schemas of the event log and its side tables, and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
])

PARAM_ENTRY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

# The analytics export: one row per event.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("app_info", T.StructType([T.StructField("version", T.StringType())])),
    T.StructField("event_params", T.ArrayType(PARAM_ENTRY)),
    T.StructField("received_at", T.TimestampType()),
])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Columns that identify an event row in per-event outputs.
EVENT_KEY_COLUMNS = ["event_date", "event_timestamp", "event_name", "user_pseudo_id",
                     "received_at"]


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_file(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with the declared export schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(table_file(data_dir, "app_events"))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_ledger")


def read_claim_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_requests")


def read_consent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consent_records")


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast-hint a dimension table only after checking that it is small.

    The check counts the (small, fixed) table once. Beyond ``max_rows`` the table is returned
    unhinted and the planner picks a shuffled join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
