"""Result tables: backfill partitions equal daily runs, reruns replace only their partitions,
and the loaders keep every row."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pyspark.sql.functions as F
import pytest

from telemetry_dq.plans import jobs
from telemetry_dq.sources import event_log
from telemetry_dq.sources.tables import EVENT_COLUMNS, read_events
from tests.conftest import as_multiset


def _rows(df):
    return as_multiset(df.collect())


def test_backfill_partitions_equal_daily_runs(spark, sf001, scratch):
    path = f"{scratch}/results"
    # A partial earlier run, then the full range: finished dates stay equal, missing ones fill.
    jobs.validation_backfill(spark, sf001, "2025-10-08", "2025-10-10", results_path=path)
    full = jobs.validation_backfill(spark, sf001, "2025-10-05", "2025-10-13", results_path=path)
    assert full.select("run_date").distinct().count() == 9
    for day in ["2025-10-05", "2025-10-09", "2025-10-13"]:
        d = dt.date.fromisoformat(day)
        daily = jobs.daily_validation_run(spark, sf001, as_of=d, results_path=f"{scratch}/daily")
        assert _rows(full.where(F.col("run_date") == F.lit(d))) == _rows(daily)


def test_daily_rerun_replaces_only_its_partition(spark, sf001, sf0001, scratch):
    path = f"{scratch}/results"
    a = jobs.daily_validation_run(spark, sf001, as_of="2025-10-12", results_path=path)
    a_rows, a_cols = _rows(a), a.columns
    jobs.daily_validation_run(spark, sf001, as_of="2025-10-13", results_path=path)
    # Rerun 2025-10-13 on other input; 2025-10-12 must stay as it was.
    b2 = _rows(jobs.daily_validation_run(spark, sf0001, as_of="2025-10-13", results_path=path))
    table = spark.read.parquet(path)
    assert _rows(table.where(F.col("run_date") == F.lit(dt.date(2025, 10, 12))).select(*a_cols)) == a_rows
    assert _rows(table.where(F.col("run_date") == F.lit(dt.date(2025, 10, 13))).select(*a_cols)) == b2


def test_event_log_load_refuses_bad_files(spark, sf001, scratch):
    good = f"{sf001}/app_events.parquet"
    bad_dir = f"{scratch}/bad"
    (spark.read.parquet(good).limit(5).withColumn("event_timestamp", F.col("event_timestamp").cast("string"))
     .coalesce(1).write.parquet(bad_dir))
    missing_dir = f"{scratch}/missing"
    spark.read.parquet(good).limit(5).drop("received_at").coalesce(1).write.parquet(missing_dir)
    res = event_log.load_event_log(spark, [good, bad_dir, missing_dir], f"{scratch}/table")
    assert len(res.refused) == 2 and len(res.loaded_files) == 1
    src = spark.read.parquet(good).select(*EVENT_COLUMNS)
    assert res.table.count() == src.count()
    assert res.table.exceptAll(src).count() == 0 and src.exceptAll(res.table).count() == 0


def test_footer_check_agrees_with_spark_schema_read(spark, sf001, scratch):
    good = f"{sf001}/app_events.parquet"
    src = spark.read.parquet(good).limit(5)
    src.withColumn("platform", F.lit(1)).coalesce(1).write.parquet(f"{scratch}/typed")
    src.drop("event_params").coalesce(1).write.parquet(f"{scratch}/noparams")
    src.coalesce(2).write.parquet(f"{scratch}/fine")
    files = event_log.list_files(spark, [good, f"{scratch}/typed", f"{scratch}/noparams",
                                         f"{scratch}/fine"])
    ok, refused = event_log.check_files(spark, files)
    by_driver = {f: event_log.schema_problem(spark.read.parquet(f).schema) for f in files}
    assert sorted(ok) == sorted(f for f, p in by_driver.items() if p is None)
    assert refused == {f: p for f, p in by_driver.items() if p is not None}
    assert len(refused) == 2


def test_footer_check_leaves_unopenable_files_to_the_fallback():
    import pandas as pd
    out = pd.concat(event_log._footer_check(iter([pd.DataFrame({"file": ["nosuchfs://x/y"]})])))
    assert out["checked"].tolist() == [False]


@pytest.mark.parametrize("name", ["payment_fact_table", "claim_fact_table"])
def test_fact_tables_rebuild_identically(spark, sf001, scratch, name):
    first = _rows(getattr(jobs, name)(spark, sf001, table=f"{scratch}/{name}"))
    again = _rows(getattr(jobs, name)(spark, sf001, table=f"{scratch}/{name}"))
    assert first == again


def test_batch_gate_tables_partition_the_input(spark, sf001, scratch):
    out = jobs.batch_ingest_gate(spark, sf001, out_dir=f"{scratch}/gate")
    acc = spark.read.parquet(f"{scratch}/gate/accepted").count()
    quar = spark.read.parquet(f"{scratch}/gate/quarantine")
    assert acc + quar.count() == read_events(spark, sf001).count() == out.count()
    assert quar.where(F.col("reject_reason").isNull()).count() == 0


def test_scorecard_refuses_unknown_release(spark, sf001):
    with pytest.raises(ValueError):
        jobs.release_scorecard(spark, sf001, version="0.0.0")


def test_results_outlive_the_application():
    """Two applications with one tables folder share result tables, whatever their checkpoint folders."""
    code = ("import sys; from telemetry_dq.session import *; s = build_session('local[1]'); "
            "print(table_path(s, '/data', 'results')); s.stop()")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = ["--conf", f"spark.telemetry_dq.tables.dir={folder}", "--conf", f"spark.checkpoint.dir={folder}/c", "pyspark-shell"]
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": " ".join(args)}
    paths = {subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True,
                            cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__)))).stdout.split()[-1] for _ in range(2)}
    assert len(paths) == 1 and paths.pop().startswith(folder)


def test_stream_reads_a_folder_table_but_no_neighbour(spark, sf001, scratch):
    from telemetry_dq.streaming import jobs as stream_jobs
    ev = read_events(spark, sf001).limit(300)
    ev.repartition(3).write.parquet(f"{scratch}/in/app_events.parquet")
    ev.write.parquet(f"{scratch}/in/app_events_old.parquet")
    assert stream_jobs.stream_ingest_gate(spark, f"{scratch}/in", f"{scratch}/out").count() == 300
