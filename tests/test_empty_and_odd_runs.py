"""Runs with nothing pending, changes to null, rejected rows and odd JSON lines.

All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from strata import jobs
from strata.operators import scd2
from strata.plans import customer

from .conftest import data_dir

HISTORY = "id string, login string, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp"


def test_a_change_to_null_in_a_one_row_batch_is_a_version(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("k", login, version, at + dt.timedelta(days=i)) for i, (login, version) in enumerate([("A", "v1"), (None, "v2"), ("B", "v3")])]
    batches = spark.createDataFrame(rows, "id string, login string, created_by string, batch_ts timestamp")
    merged = scd2.replay(spark.createDataFrame([], HISTORY), batches, "id", null_safe=True)
    assert [(r.login, r.is_current) for r in merged.orderBy("created_by").collect()] == [("A", "N"), (None, "N"), ("B", "Y")]


def test_merge_state_reads_open_rows_only(spark, tmp_path):
    rows = [("a", "x", "Y", None, "v1", None), ("a", "w", "N", None, "v0", None), ("b", "x", "N", None, "v1", None)]
    spark.createDataFrame(rows, HISTORY).write.parquet(f"{tmp_path}/history")
    state = scd2.open_row_state(spark.read.parquet(f"{tmp_path}/history"), "id", ["login"])
    assert [(r.id, r.o.vals.login) for r in state.collect()] == [("a", "x")]
    assert "EqualTo(is_current,Y)" in state._jdf.queryExecution().executedPlan().toString()


def test_nothing_pending_gives_every_column(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path)
    for name in ("customer_records", "customer_history", "job_specs", "delivery_files"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    files = spark.read.parquet(f"{source}/delivery_files.parquet")
    ledger = spark.read.parquet(f"{source}/processed_files.parquet")
    done = {"run_id": F.lit(1), "job_name": F.lit("x"), "file_path": F.concat("source_dir", "file_name"), "modified_at": F.col("arrived_at"), "processed_at": F.col("arrived_at")}
    files.withColumns(done).select([F.col(f.name).cast(f.dataType) for f in ledger.schema]).write.parquet(f"{folder}/processed_files.parquet")
    for job in (jobs.customer_raw_to_staging, jobs.customer_history_load, jobs.scd2_replay_delta, jobs.staged_csv_read, jobs.customer_ingest_stage):
        idle, busy = job(spark, folder), job(spark, source)
        assert idle.dtypes == busy.dtypes, job.__name__
    assert jobs.customer_raw_to_staging(spark, folder).count() == spark.read.parquet(f"{source}/customer_history.parquet").count()


def test_rejected_and_loadable_rows_make_up_the_batch(spark, tmp_path):
    rows = [(1, "a", "x", False), (1, "a", "x", False), (1, "b", "x", False), (1, "b", "y", False), (1, "c", "z", True), (1, None, "n", False), (2, "b", "x", False)]
    prepared = spark.createDataFrame(rows, "file_id long, id string, login string, _too_long boolean")
    loadable = customer.set_aside(prepared, "id", f"{tmp_path}/rejected", "file_id")
    rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert sorted((r.id, r.login, r.reason) for r in rejected) == [("b", "x", "conflict"), ("b", "y", "conflict"), ("c", "z", "too_long")]
    assert sorted(map(repr, loadable.collect())) == sorted(map(repr, customer.ok_rows(prepared, "id", "file_id").collect()))
    assert loadable.count() + len(rejected) == prepared.distinct().count()
