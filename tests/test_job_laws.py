"""Laws of the customer job over the shared tables."""

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import customer
from strata.plans.spec import load_spec
from strata.session import new_work_dir
from strata.sources.tables import Warehouse
from tests.conftest import data_dir
from tests.frames import spark_rows

AUDIT_FREE = jobs.HISTORY_VALUE_COLUMNS + ["etl_datetime", "created_by"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run(spark, request):
    folder = data_dir(request.param)
    work = new_work_dir(spark, "laws")
    out = jobs.customer_raw_to_staging(spark, folder, work=work)
    return folder, work, out


def test_second_run_changes_nothing(spark, run):
    folder, work, out = run
    again = jobs.customer_raw_to_staging(spark, folder, work=work)
    assert spark_rows(again.select(out.columns)) == spark_rows(out)


def test_input_rows_keep_their_values(spark, run):
    folder, _, out = run
    before = Warehouse(spark, folder).customer_history.select(AUDIT_FREE)
    assert before.exceptAll(out.select(AUDIT_FREE)).count() == 0


def test_one_open_row_per_loaded_key(spark, run):
    _, _, out = run
    fresh = out.where(F.col("etl_datetime") == F.lit(jobs.DEFAULT_RUN_TS).cast("timestamp")).where("c_customer_id is not null")
    keys = fresh.select("c_customer_id").distinct()
    opened = out.where("is_current = 'Y'").join(keys, "c_customer_id").groupBy("c_customer_id").count()
    assert opened.where("count != 1").count() == 0


def test_no_personal_data(spark, run):
    _, _, out = run
    lowered = {c.lower() for c in out.columns}
    assert not lowered & {"c_first_name", "c_last_name", "c_email_address"}


def test_delta_applied_to_history_gives_the_result(spark, run):
    folder, _, out = run
    delta = jobs.scd2_replay_delta(spark, folder)
    before = Warehouse(spark, folder).customer_history.withColumn("c_prefs", F.lit(None).cast("string")).select(jobs.MERGED)
    inserted = delta.where("action = 'insert'").drop("action")
    closed = delta.where("action = 'close'").drop("action")
    ident = AUDIT_FREE + ["c_prefs"]
    # Closing changes only the flag and end time; inserts add rows.
    assert spark_rows(out.select(ident)) == spark_rows(before.select(ident).unionByName(inserted.select(ident)))
    assert out.select(jobs.MERGED).exceptAll(before.unionByName(closed).unionByName(inserted)).count() == 0
    assert out.count() == before.count() + inserted.count()
    assert closed.where("is_current = 'Y'").count() == 0


def test_three_steps_equal_one_run(spark, run):
    folder, _, out = run
    loaded = jobs.customer_history_load(spark, folder)
    assert spark_rows(loaded) == spark_rows(out.select(jobs.MERGED))


def test_invalid_spec_fails_before_reading(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    spec = load_spec(wh.job_specs, "customer_staging_missing_col")
    with pytest.raises(ValueError):
        customer.open_run(
            spark,
            spec,
            delivery_files=wh.delivery_files,
            processed_files=wh.processed_files,
            records=wh.customer_records,
            history=wh.customer_history,
            run_ts=jobs.DEFAULT_RUN_TS,
            store="unused",
            staging="unused",
        )


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_two_runs_equal_one(spark, sf):
    folder = data_dir(sf)
    wh = Warehouse(spark, folder)
    spec = load_spec(wh.job_specs, "customer_staging")
    pending, _ = customer.batch_files(wh.delivery_files, wh.processed_files, spec["source"])
    versions = sorted(r["version"] for r in pending.select("version").distinct().collect())
    cut = versions[len(versions) // 2]
    later = pending.where(F.col("version") >= cut).select("file_id")
    first_listing = wh.delivery_files.join(later, "file_id", "left_anti")
    work = new_work_dir(spark, "two-runs")

    def run_with(listing):
        return customer.run_raw_to_staging(
            spark,
            spec,
            delivery_files=listing,
            processed_files=wh.processed_files,
            records=wh.customer_records,
            history=wh.customer_history,
            run_ts=jobs.DEFAULT_RUN_TS,
            store=f"{work}/store",
            staging=f"{work}/staging",
        )

    run_with(first_listing)
    twice = run_with(wh.delivery_files).select(jobs.MERGED)
    once = jobs.customer_raw_to_staging(spark, folder)
    assert spark_rows(twice) == spark_rows(once)


def test_failed_checks_can_stop_the_run(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    spec = load_spec(wh.job_specs, "customer_staging")
    work = new_work_dir(spark, "strict")
    with pytest.raises(customer.QualityError):
        customer.run_raw_to_staging(
            spark,
            spec,
            delivery_files=wh.delivery_files,
            processed_files=wh.processed_files,
            records=wh.customer_records,
            history=wh.customer_history,
            run_ts=jobs.DEFAULT_RUN_TS,
            store=f"{work}/store",
            staging=f"{work}/staging",
            on_quality_failure="raise",
        )
    # Nothing was published.
    from strata.sources import snapshots

    assert snapshots.latest_version(spark, f"{work}/store") is None


def test_restart_after_interruptions(spark):
    from strata.sources import snapshots

    folder = data_dir("sf0.001")
    wh = Warehouse(spark, folder)
    spec = load_spec(wh.job_specs, "customer_staging")
    work = new_work_dir(spark, "restart")
    args = dict(
        delivery_files=wh.delivery_files,
        processed_files=wh.processed_files,
        records=wh.customer_records,
        history=wh.customer_history,
        run_ts=jobs.DEFAULT_RUN_TS,
        store=f"{work}/store",
        staging=f"{work}/staging",
    )
    customer.run_raw_to_staging(spark, spec, stop_after="stage", **args)
    customer.run_raw_to_staging(spark, spec, stop_after="load", **args)
    # Readers still see no new table after the interrupted attempts.
    assert snapshots.latest_version(spark, f"{work}/store") is None
    resumed = customer.run_raw_to_staging(spark, spec, **args).select(jobs.MERGED)
    assert spark_rows(resumed) == spark_rows(jobs.customer_raw_to_staging(spark, folder))
    ledger = snapshots.read_part(spark, f"{work}/store", "ledger")
    pending, _ = customer.batch_files(wh.delivery_files, wh.processed_files, spec["source"])
    assert ledger.count() == wh.processed_files.count() + pending.count()
    added = ledger.join(wh.processed_files.select("run_id").distinct(), "run_id", "left_anti")
    assert added.groupBy("file_path", "modified_at").count().where("count > 1").count() == 0
