"""Loading exported event files into the event table, and the flattened event table.

The event table is Parquet partitioned by ``event_date``; a load replaces exactly the date
partitions present in the loaded files and no others. Files are checked against the declared
export schema from their footers before any row is read; a file that lacks a column or has
another type is refused whole and reported, never partly loaded. Bad contents (dirty names,
NULL devices, odd timestamps) are never a reason to drop a row.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_dq.functions.params import app_version, d, event_ts, i, s
from telemetry_dq.sources.sinks import write_partitions
from telemetry_dq.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA

# The footer check below runs in Python workers; ship its code with the task so workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LoadResult:
    table: DataFrame                      # loaded dates of the event table, read back
    loaded_files: list[str] = field(default_factory=list)
    refused: dict[str, str] = field(default_factory=dict)   # file -> reason


def _types_match(expected: T.DataType, actual: T.DataType) -> bool:
    """Same type, ignoring nullability; struct fields must all be present with equal types
    (extra fields are allowed, as the declared schema selects what it needs)."""
    if isinstance(expected, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        found = {f.name: f.dataType for f in actual.fields}
        return all(f.name in found and _types_match(f.dataType, found[f.name])
                   for f in expected.fields)
    if isinstance(expected, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _types_match(expected.elementType,
                                                               actual.elementType)
    if isinstance(expected, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return type(expected) is type(actual)


def schema_problem(schema: T.StructType, expected: T.StructType = EVENT_SCHEMA) -> str | None:
    found = {f.name: f.dataType for f in schema.fields}
    for f in expected.fields:
        if f.name not in found:
            return f"missing column {f.name}"
        if not _types_match(f.dataType, found[f.name]):
            return f"column {f.name} has type {found[f.name].simpleString()}"
    return None


def list_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Data files under the given paths (Spark's own parallel file listing)."""
    return sorted(spark.read.format("parquet").load(paths).inputFiles())


FILES_PER_TASK = 64

# Hadoop-style scheme names that pyarrow knows under another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _footer_check(batches):
    """Per file: the schema problem read from its footer ('' when it matches), or
    ``checked = False`` when this worker cannot open the file or convert its schema."""
    import pandas as pd
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs
    from pyspark.sql.pandas.types import from_arrow_schema

    for pdf in batches:
        checked, problems = [], []
        for path in pdf["file"]:
            scheme, sep, rest = path.partition("://")
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}{sep}{rest}"
            try:
                filesystem, inner = pafs.FileSystem.from_uri(uri)
                with filesystem.open_input_file(inner) as fh:
                    schema = from_arrow_schema(pq.read_schema(fh))
            except Exception:
                checked.append(False)
                problems.append(None)
                continue
            checked.append(True)
            problems.append(schema_problem(schema) or "")
        yield pd.DataFrame({"file": pdf["file"], "checked": checked, "problem": problems})


def check_files(spark: SparkSession, files: list[str]) -> tuple[list[str], dict[str, str]]:
    """Split files into those matching the export schema and refused ones (footers only).

    Footers are read in parallel by tasks, ``FILES_PER_TASK`` files each; only files a task
    could not open (a file system its Python side does not support, an unreadable footer)
    are checked again by Spark's own schema read on the driver.
    """
    if not files:
        return [], {}
    tasks = max(1, -(-len(files) // FILES_PER_TASK))
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
    found = listed.mapInPandas(_footer_check, "file string, checked boolean, problem string")
    verdict = {r["file"]: (r["checked"], r["problem"]) for r in found.collect()}
    good, refused = [], {}
    for f in files:
        checked, problem = verdict[f]
        if not checked:
            problem = schema_problem(spark.read.parquet(f).schema)
        if problem:
            refused[f] = problem
        else:
            good.append(f)
    return good, refused


def load_event_log(spark: SparkSession, paths: list[str] | str, table_path: str) -> LoadResult:
    """Load export files into the partitioned event table and return the loaded dates."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = list_files(spark, paths)
    good, refused = check_files(spark, files)
    if not good:
        empty = spark.createDataFrame([], EVENT_SCHEMA)
        return LoadResult(empty, [], refused)
    rows = spark.read.schema(EVENT_SCHEMA).parquet(*good).select(*EVENT_COLUMNS)
    write_partitions(rows, table_path, "event_date")
    back = spark.read.schema(EVENT_SCHEMA).option("basePath", table_path).parquet(table_path)
    return LoadResult(_same_dates(back, rows).select(*EVENT_COLUMNS), good, refused)


def _same_dates(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The partitions of ``table`` for the dates in ``rows``: a list of days picks folders, so no event is shuffled for it."""
    dates = [r.event_date for r in rows.select("event_date").distinct().collect()]
    return table.where(F.col("event_date").isin([day for day in dates if day is not None]))


FLAT_STRING_KEYS = ["user_id", "session_id", "claim_id", "claim_type", "transaction_id",
                    "currency", "payment_method", "environment"]

FLAT_COLUMNS = (["event_date", "event_timestamp", "event_ts", "event_name", "user_pseudo_id",
                 "platform", "app_version", "received_at"] + FLAT_STRING_KEYS
                + ["step_index", "amount"])


def flatten_events(ev: DataFrame) -> DataFrame:
    """Lift the common parameters into typed columns (first entry wins, exact slot)."""
    return ev.select("event_date", "event_timestamp", event_ts().alias("event_ts"), "event_name",
                     "user_pseudo_id", "platform", app_version().alias("app_version"),
                     "received_at", *[s(k).alias(k) for k in FLAT_STRING_KEYS],
                     i("step_index").alias("step_index"), d("amount").alias("amount"))


def store_flat_events(spark: SparkSession, ev: DataFrame, table_path: str) -> DataFrame:
    """Write the flattened table partitioned by ``event_date`` and read it back."""
    flat = flatten_events(ev)
    write_partitions(flat, table_path, "event_date")
    back = spark.read.option("basePath", table_path).parquet(table_path)
    return _same_dates(back, ev).select(*FLAT_COLUMNS)
