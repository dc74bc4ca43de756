"""Streaming jobs over a folder of tables: the event files of ``data_dir`` are read as a
stream, processed until drained, and the result tables are returned as read back.

Output and checkpoint folders stay where result tables are kept; rerunning a job resumes
from its checkpoint, so rows are neither lost nor repeated. If the event table was written anew
in the meantime, the job starts afresh (see ``gates.landing_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_dq.operators.gate import CONSENT_GATE_COLUMNS
from telemetry_dq.session import apply_job_conf, table_path
from telemetry_dq.sources.tables import read_consent_records, table_file
from telemetry_dq.streaming import gates


def _stream(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> tuple[DataFrame, str]:
    """The event stream, and the folder for results and checkpoint."""
    apply_job_conf(spark)
    table = table_file(data_dir, "app_events")
    return gates.read_event_stream(spark, table), f"{out_dir or table_path(spark, data_dir, name)}/{gates.landing_id(spark, table)}"


def stream_ingest_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming gate: accepted and quarantine tables, exactly once across restarts."""
    stream, base = _stream(spark, data_dir, "stream_ingest_gate", out_dir)
    gates.run_stream_gate(stream, base, f"{base}/_checkpoint")
    return gates.read_gate_tables(spark, base)


def stream_conversion_dedup(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Streaming removal of repeated conversions within a 30-minute event-time delay."""
    stream, base = _stream(spark, data_dir, "stream_conversion_dedup", out_dir)
    gates.run_conversion_dedup(stream, f"{base}/rows", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/rows").select(*gates.DEDUP_COLUMNS)


def stream_consent_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming consent gate: device consent kept across batches; custom events gated."""
    stream, base = _stream(spark, data_dir, "stream_consent_gate", out_dir)
    gates.run_consent_gate(stream, read_consent_records(spark, data_dir), base, f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/rows").select(*CONSENT_GATE_COLUMNS)
