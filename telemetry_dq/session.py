"""Spark session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC dates, adaptive execution with skew-join splitting, no
# union partitioning shortcut, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A union keeps no partitioning of its inputs: with it on, rows of one key coming from
    # two identically partitioned inputs were seen to end up apart in a later window.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "telemetry_dq",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``BASE_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``BASE_CONF`` on an existing session."""
    for key, value in BASE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def tables_root(spark: SparkSession) -> str:
    """Where result tables and stream checkpoints stay between applications: the folder named by
    ``spark.telemetry_dq.tables.dir``, else the session's warehouse directory."""
    return (spark.conf.get("spark.telemetry_dq.tables.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``, else where tables are kept.

    On a cluster one of the settings must name it: the default warehouse is a folder on the driver's machine.
    """
    named = [spark.conf.get(key, None) for key in ("spark.checkpoint.dir", "spark.telemetry_dq.tables.dir")]
    conf = spark.sparkContext.getConf()
    if not any(named) and not conf.contains("spark.sql.warehouse.dir") and not conf.get("spark.master", "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return (named[0] or tables_root(spark)).rstrip("/")


def _new_step(spark: SparkSession, name: str) -> str:
    """A new folder of the shared one for an intermediate table."""
    return f"{spark.sparkContext.getCheckpointDir() or shared_root(spark)}/_steps/{name}-{uuid.uuid4().hex}"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile gives the disk space of its shuffles back at once, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared one and read it back, so that later steps do not recompute it.

    A checkpoint would compute its last stage twice and store rows uncompressed. The folder, which starts with
    ``name``, stays: results that are still to be computed may need it.
    """
    spark = df.sparkSession
    path = _new_step(spark, name)
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``cut_lineage``, with the rows of each ``key`` in one file, so that later groupings by it move none of them."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _shuffles_freed(spark):
        df.repartition(files, key).write.bucketBy(files, key).option("path", _new_step(spark, name)).saveAsTable(table, format="parquet")
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name only: a table with a path of its own leaves its files
    return stored


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full, with its file system; a relative one starts from that system's working folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Default location of a result table derived from the tables in ``data_dir``.

    Tables built from different inputs live apart, so a rerun on the same input replaces its
    own partitions and nothing else. The same folder always gives the same location, however it is
    written and wherever the application was started.
    """
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    return f"{tables_root(spark)}/telemetry_dq/{tag}/{table}"
