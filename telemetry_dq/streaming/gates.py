"""Structured Streaming versions of the ingest gate, the consent gate and conversion dedup.

Each stream reads event files as they land, a bounded number at a time, and hands every micro-batch to the
operators that also serve whole tables. A batch writes into ``batch_id=<n>`` folders with overwrite, so one that is
run again after a failure replaces its own output instead of adding to it.

What a stream must remember between batches is a table as well: the consent facts seen so far, and the
conversions kept so far. Both grow on storage, not in memory, and are read for the devices and times at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_dq.functions.params import blank, not_blank, s
from telemetry_dq.operators.consent import consent_facts, consent_state, stored_facts
from telemetry_dq.operators.gate import consent_gate, gate_events
from telemetry_dq.operators.ordering import previous_in_key
from telemetry_dq.sources.tables import EVENT_KEY_COLUMNS, EVENT_SCHEMA

DEDUP_DELAY_MICROS = 30 * 60 * 1_000_000
FILES_PER_BATCH = 64

FACTS_SCHEMA = "user_pseudo_id string, fact_ts bigint, consent string, batch_id bigint"


def _landed(spark: SparkSession, table: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path))


def read_event_stream(spark: SparkSession, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The event table at ``table`` as a stream with the declared export schema: a folder that files land
    in, or a single file."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(table)
    folder, _, name = table.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def landing_id(spark: SparkSession, table: str) -> str:
    """A name for what has landed at ``table``: it stays while files are added and changes when the table is written anew.

    It comes from the oldest file. Results and checkpoint of a stream are kept under it, so that a table
    that was replaced is read from the start instead of being added to the rows of the old one.
    """
    files = [(f.getModificationTime(), f.getPath().toString(), f.getLen()) for f in _landed(spark, table)
             if not f.getPath().getName().startswith(("_", "."))]
    return hashlib.sha1(repr(min(files, default=None)).encode()).hexdigest()[:12]


def _drain(stream: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None]) -> None:
    """Run ``write_batch`` on all that has landed and not been processed yet."""
    (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_stream_gate(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Validate arriving events and write accepted and quarantine tables until the input is
    drained (``availableNow``). Safe to stop and restart from ``checkpoint``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("accepted")).drop("reject_reason")
         .write.mode("overwrite").parquet(f"{out_dir}/accepted/batch_id={batch_id}"))
        (batch.where(~F.col("accepted"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        batch.unpersist()

    _drain(gate_events(events=stream, use_consent=False), checkpoint, write_batch)


def read_gate_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = EVENT_KEY_COLUMNS + ["accepted", "reject_reason"]
    acc = (spark.read.parquet(f"{out_dir}/accepted")
           .withColumn("reject_reason", F.lit(None).cast("string")))
    quar = spark.read.parquet(f"{out_dir}/quarantine")
    return acc.select(*cols).unionByName(quar.select(*cols))


# ---- conversion dedup --------------------------------------------------------------------

DEDUP_COLUMNS = ["event_date", "event_timestamp", "event_name", "user_pseudo_id",
                 "business_key", "received_at"]


def conversions(ev: DataFrame) -> DataFrame:
    """Completed payments and submitted claims with the key that should be unique."""
    name = F.col("event_name")
    key = F.when(name == "payment_completed", s("transaction_id")).otherwise(s("claim_id"))
    return (ev.where(name.isin("payment_completed", "claim_submitted"))
            .withColumn("business_key", key).select(*DEDUP_COLUMNS))


def spaced_conversions(rows: DataFrame, kept: DataFrame | None = None, delay_micros: int = DEDUP_DELAY_MICROS) -> DataFrame:
    """Drop repeated conversions from ``rows``, given those ``kept`` before.

    Of each (event_name, business_key) a row stays if its previous copy is more than ``delay_micros`` older, and if
    no row kept before lies within the delay on either side. So any two kept rows are further apart than that, and
    every key keeps one. Rows with a blank key all stay. Copies of one key are spread over tasks by time.
    """
    keys = ["event_name", "business_key"]
    keyed = previous_in_key(rows.where(not_blank(F.col("business_key"))), keys, ["event_timestamp", "received_at", "user_pseudo_id"])
    first = keyed.where(F.col("is_first") | (F.col("event_timestamp") - F.col("prev_ts") > delay_micros)).select(*rows.columns)
    if kept is not None:
        cell = F.floor(F.col("event_timestamp") / F.lit(delay_micros))
        near = kept.select(*keys, F.col("event_timestamp").alias("kept_ts"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
        first = first.withColumn("cell", cell)
        same = [first[c] == near[c] for c in (*keys, "cell")]
        first = first.join(near, [*same, F.abs(first["event_timestamp"] - near["kept_ts"]) <= delay_micros], "left_anti").drop("cell")
    return first.unionByName(rows.where(blank(F.col("business_key"))))


def run_conversion_dedup(stream: DataFrame, out_dir: str, checkpoint: str, delay_micros: int = DEDUP_DELAY_MICROS) -> None:
    """Write the conversions that stay to ``out_dir``; each batch is compared with what earlier ones kept."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept = None
        first, last = batch.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
        if batch_id and first is not None:
            kept = (batch.sparkSession.read.parquet(out_dir).where(F.col("batch_id") < batch_id)
                    .where(F.col("event_timestamp").between(first - delay_micros, last + delay_micros)))
        spaced_conversions(batch, kept, delay_micros).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        batch.unpersist()

    _drain(conversions(stream), checkpoint, write_batch)


# ---- consent gate ------------------------------------------------------------------------

def run_consent_gate(stream: DataFrame, records: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Pass or block custom events as they arrive, and write all events with their decision to ``out_dir/rows``.

    The consent facts of each batch are added to ``out_dir/facts``. An event is judged by the latest fact at or
    before its own time, whether that came with this batch, with an earlier one or from the stored history
    ``records``; so an event that arrives late still sees the consent of its moment. A decision isn't taken back when
    a fact arrives after the events that it covers.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Only changed consents are read from the parameters, so those of other events needn't be held.
        answers = F.when(F.col("event_name") == "consent_updated", F.col("event_params")).alias("event_params")
        batch = batch.select(*EVENT_KEY_COLUMNS, answers).persist()
        consent_facts(batch).write.mode("overwrite").parquet(f"{out_dir}/facts/batch_id={batch_id}")
        seen = (spark.read.schema(FACTS_SCHEMA).parquet(f"{out_dir}/facts").where(F.col("batch_id") <= batch_id)
                .drop("batch_id"))
        devices = batch.select("user_pseudo_id").distinct()
        facts = seen.unionByName(stored_facts(records)).join(devices, "user_pseudo_id", "left_semi")
        judged = consent_gate(consent_state(batch.select(*EVENT_KEY_COLUMNS), facts))
        judged.write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")
        batch.unpersist()

    _drain(stream, checkpoint, write_batch)
