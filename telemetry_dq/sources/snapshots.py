"""Several result tables that change together.

Each table is a list of Parquet folders below one base folder. A small file names the folders that make up every
table, and a change takes effect when the next such file appears. Until then readers see the tables as they were,
so a job that stops half-way changes nothing and can simply run again. Folders are never changed or removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTS = "_snapshots"


def _folder(spark: SparkSession, base: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{LISTS}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def latest(spark: SparkSession, base: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the latest snapshot and the folders of each table in it; ``(0, {})`` if there is none."""
    files, path = _folder(spark, base)
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    number = max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)
    if not number:
        return 0, {}
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(path, f"{number:08d}.json"))
    try:
        return number, json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish(spark: SparkSession, base: str, after: int, tables: dict[str, list[str]]) -> None:
    """Make ``tables`` the snapshot that follows number ``after``; fails if another job was first."""
    files, path = _folder(spark, base)
    new = spark._jvm.org.apache.hadoop.fs.Path
    draft = new(path, f"_{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(tables).encode()))
    stream.close()
    target = new(path, f"{after + 1:08d}.json")
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"{base} was changed by another job meanwhile; run this one again")


def add_folder(df: DataFrame, base: str, table: str) -> str:
    """Write ``df`` to a new folder of ``table``; it belongs to the table once a snapshot names it."""
    name = f"{table}/part={uuid.uuid4().hex}"
    df.write.parquet(f"{base}/{name}")
    return name


def add_split_folders(df: DataFrame, base: str, tables: dict[bool, str], by: str) -> dict[str, str]:
    """Write ``df`` once, its rows dealt out to two ``tables`` by the boolean column ``by`` (not stored).

    Returns each table's new folder. As with ``add_folder``, it belongs to the table once a snapshot names it.
    """
    spark, part, folders = df.sparkSession, f"part={uuid.uuid4().hex}", {}
    df.write.partitionBy(by).parquet(f"{base}/_split/{part}")
    files, _ = _folder(spark, base)
    new = spark._jvm.org.apache.hadoop.fs.Path
    for value, table in tables.items():
        written, target = new(f"{base}/_split/{part}/{by}={str(value).lower()}"), new(f"{base}/{table}/{part}")
        if files.exists(written):
            files.mkdirs(target.getParent())
            if not files.rename(written, target):
                raise RuntimeError(f"{written} could not be moved to {target}")
            folders[table] = f"{table}/{part}"
        else:
            folders[table] = add_folder(df.where("false").drop(by), base, table)
    return folders


def read_snapshot(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The table as the latest snapshot has it."""
    _, tables = latest(spark, base)
    if table not in tables:
        raise FileNotFoundError(f"{base} has no table {table}")
    return spark.read.parquet(*[f"{base}/{name}" for name in tables[table]])
