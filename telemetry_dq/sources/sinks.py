"""Writers for result tables.

Result tables are Parquet folders partitioned by a date column. A rerun replaces exactly the
partitions it covers: dynamic partition overwrite for data-driven partitions, and a direct
overwrite of the partition folder when one known partition must be replaced even by an empty
result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``; leave all others untouched."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def write_partition(df: DataFrame, path: str, partition_col: str, value) -> None:
    """Replace partition ``partition_col=value`` with ``df`` (which may be empty)."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    (df.drop(partition_col).write.mode("overwrite")
       .parquet(f"{path.rstrip('/')}/{partition_col}={value}"))


def read_partitions(spark: SparkSession, path: str, partition_col: str, schema_cols: list[str],
                    values: list | None = None) -> DataFrame:
    """Read a partitioned result table back, optionally only some partitions."""
    df = spark.read.option("basePath", path).parquet(path)
    if values is not None:
        df = df.where(F.col(partition_col).isin(list(values)))
    return df.select(*schema_cols)


def write_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace a whole table."""
    writer = df.write.mode("overwrite")
    if partition_col:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_col)
    writer.parquet(path)
