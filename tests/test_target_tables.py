"""Tables of the session catalog after each job: landing table, target table, marks."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import customer
from strata.sources import catalog
from tests.conftest import data_dir
from tests.frames import spark_rows
from tests.test_prepare_bruteforce import COLUMNS, prepared_rows

COMPARED = [c for c in COLUMNS if c not in ("c_customer_id", "created_by")]


def test_landing_table_holds_the_last_batch_alone(spark):
    folder = data_dir("sf0.01")
    records = pd.read_parquet(f"{folder}/customer_records.parquet")
    long_login = records.C_LOGIN.str.len() > 1000
    batches = [int(records[long_login].file_id.iloc[0]), jobs.default_file_id(spark, folder)]
    for file_id in batches:
        rows = jobs.landing_table_load(spark, folder, file_id)
        refused = rows.where("NOT loaded")
        table = spark.table("staging.tmp_customer")
        assert spark_rows(table.select(jobs.MERGED)) == spark_rows(rows.where("loaded").select(jobs.MERGED))
        assert {r.created_by for r in table.select("created_by").distinct().collect()} == {r.created_by for r in rows.select("created_by").distinct().collect()}
        assert refused.where("length(c_login) <= 1000").isEmpty()
    assert (long_login & (records.file_id == batches[0])).any()


def test_table_types_refuse_long_text(spark, tmp_path):
    columns = [{"column_name": "id", "data_type": "bigint"}, {"column_name": "name", "data_type": "string"}]
    rows = spark.createDataFrame([(1, "x" * 1000), (2, None)], "id long, name string")
    catalog.replace_rows(spark, "limits", "t", rows, columns, str(tmp_path))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        catalog.replace_rows(spark, "limits", "t", rows.withColumn("name", F.concat("name", F.lit("y"))), columns, str(tmp_path))
    catalog.replace_rows(spark, "limits", "t", rows.where("id = 2"), columns, str(tmp_path))
    assert [tuple(r) for r in spark.table("limits.t").collect()] == [(2, None)]


def _merged_by_day(folder):
    """The history after one run a day, merged row by row."""
    listing = pd.read_parquet(f"{folder}/delivery_files.parquet")
    done = pd.read_parquet(f"{folder}/processed_files.parquet")
    used = set(zip(done.file_path, done.size_bytes, done.modified_at))
    named = zip(listing.source_dir + listing.file_name, listing.size_bytes, listing.arrived_at)
    new = listing[(listing.feed == "customer") & pd.Series([file not in used for file in named])]
    new = new.assign(version=new.file_name.str.rsplit(".", n=1).str[0], day=new.arrived_at.dt.floor("D")).sort_values(["arrived_at", "file_id"])
    records = pd.read_parquet(f"{folder}/customer_records.parquet")
    table = pd.read_parquet(f"{folder}/customer_history.parquet").astype(object)
    rows = table.where(table.notna(), None).assign(c_prefs=None).to_dict("records")
    opened = {}
    for r in rows:
        if r["is_current"] == "Y" and r["c_customer_id"] is not None:
            opened.setdefault(r["c_customer_id"], []).append(r)
    for day, files in new.groupby("day"):
        run_ts = day + pd.Timedelta(days=1)
        for f in files.groupby("version").tail(1).sort_values("version").to_dict("records"):
            # A batch is one delivery, even where a record names another file.
            for *row, status in prepared_rows(records[records.file_id == f["file_id"]].assign(file_name=f["file_name"])):
                if status != "ok":
                    continue
                r = dict(zip(COLUMNS, row)) | {"is_current": "Y", "etl_datetime": run_ts, "deactivated_date": None}
                mine = opened.get(r["c_customer_id"], []) if r["c_customer_id"] is not None else []
                if mine:
                    last = max(mine, key=lambda o: (o["created_by"], o["etl_datetime"]))
                    changed = any(last[c] is not None and r[c] is not None and last[c] != r[c] for c in COMPARED)
                    if last["created_by"] > r["created_by"] or not changed:
                        continue
                    for o in mine:
                        o["is_current"], o["deactivated_date"] = "N", run_ts
                if r["c_customer_id"] is not None:
                    opened[r["c_customer_id"]] = [r]
                rows.append(r)
    return rows


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime()
    return int(v) if isinstance(v, float) else v


def test_daily_runs_equal_merging_row_by_row(spark, tmp_path):
    source, folder = data_dir("odd"), str(tmp_path)
    for name in ("customer_records", "customer_history", "job_specs", "processed_files"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    # The runs of the first days suffice; one of them has a correction.
    spark.read.parquet(f"{source}/delivery_files.parquet").where("arrived_at < '2024-03-08'").write.parquet(f"{folder}/delivery_files.parquet")
    got = jobs.customer_daily_runs(spark, folder)
    want = sorted(repr(tuple(_plain(r[c]) for c in jobs.MERGED)) for r in _merged_by_day(folder))
    assert sorted(repr(tuple(r)) for r in got.collect()) == want
    assert spark.table("staging.customer").select("part").distinct().count() > 2


def test_loaded_batches_are_not_loaded_again(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh, run = jobs._open_customer_run(spark, folder, jobs.DEFAULT_RUN_TS, str(tmp_path))
    customer.stage(run)
    assert customer.not_loaded(spark, run).count() == customer.read_staged(spark, run).count() > 0
    customer.mark_loaded(run)
    assert customer.not_loaded(spark, run).isEmpty()
    run.run_ts = "2024-04-02 00:00:00"
    customer.stage(run)
    assert customer.not_loaded(spark, run).count() == customer.read_staged(spark, run).count()
