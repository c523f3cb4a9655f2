"""Filling columns, recovering late changes and erasing customers, against plain Python.

The small histories, deliveries and requests are made up for the tests."""

import datetime as dt
import random

from strata import jobs
from strata.operators import erasure, recovery
from strata.sources import snapshots
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)
AUDIT = "is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp"
STORED = f"key string, a string, b long, {AUDIT}"


def _stored(draw, rows):
    made = [
        (draw.choice(["x", "y", "z", None]), draw.choice(["p", "q", None]), draw.choice([1, 2, None]), draw.choice("YN"), T0, f"v{draw.randrange(0, 9, 2)}", None)
        for _ in range(rows)
    ]
    return made + made[:3]


def _delivered(draw):
    return [(k, draw.choice(["p", "q", None]), draw.choice([1, 2, None]), f"v{v}") for k in ["x", "y", "z", "new"] for v in range(10) if draw.random() < 0.7]


def _sorted(rows):
    return sorted(map(repr, map(tuple, rows)))


def _agree(a, b):
    return all(x == y or x is None or y is None for x, y in zip(a, b))


def test_late_rows_become_closed_versions(spark):
    for seed in range(4):
        draw = random.Random(seed)
        stored, delivered = _stored(draw, 12), _delivered(draw)
        run = T0 + dt.timedelta(days=90)
        want = list(stored)
        for key, a, b, version in sorted(delivered, key=lambda r: r[3]):
            if not any(r[0] == key and r[3] == "Y" and r[5] > version for r in stored):
                continue
            before = [r for r in want if r[0] == key and r[5] <= version]
            newest = max((r[5] for r in before), default=None)
            if not any(r[5] == newest and _agree(r[1:3], (a, b)) for r in before):
                want.append((key, a, b, "N", run, version, run))
        table = spark.createDataFrame(stored, STORED)
        rows = spark.createDataFrame(delivered, "key string, a string, b long, created_by string")
        once = table.unionByName(recovery.late_versions(table, rows, "key", str(run)))
        assert _sorted(once.collect()) == _sorted(want)
        assert recovery.late_versions(once, rows, "key", str(run)).count() == 0


def test_empty_column_takes_the_latest_covered_value(spark):
    draw = random.Random(7)
    stored, delivered = _stored(draw, 30), _delivered(draw)
    want = []
    for row in stored:
        later = [r[5] for r in stored if r[0] == row[0] and r[5] > row[5]]
        covered = [(v, a) for k, a, _, v in delivered if k == row[0] and a is not None and row[5] <= v and (not later or v < min(later))]
        want.append((row[0], row[1] if row[1] is not None or not covered else max(covered)[1], *row[2:]))
    rows = spark.createDataFrame(delivered, "key string, a string, b long, created_by string")
    once = recovery.backfill(spark.createDataFrame(stored, STORED), rows, "key", "a")
    assert _sorted(once.collect()) == _sorted(want)
    assert _sorted(recovery.backfill(once, rows, "key", "a").collect()) == _sorted(want)


def test_backfill_job_changes_only_the_new_column(spark):
    before = jobs.customer_raw_to_staging(spark, data_dir("odd"))
    after = jobs.history_column_backfill(spark, data_dir("odd"))
    assert _sorted(before.drop("c_prefs").collect()) == _sorted(after.drop("c_prefs").collect())
    assert after.where("c_prefs IS NOT NULL").count() > before.where("c_prefs IS NOT NULL").count()


def test_late_changes_leave_stored_rows_alone(spark):
    stored = jobs.customer_raw_to_staging(spark, data_dir("odd"))
    once = jobs.recover_late_changes(spark, data_dir("odd"), stored)
    assert stored.exceptAll(once).count() == 0
    assert once.exceptAll(stored).where("is_current <> 'N'").count() == 0
    assert jobs.recover_late_changes(spark, data_dir("odd"), once).count() == once.count()


def test_requests_match_keys_in_any_case_and_spacing(spark):
    keys = ["CU1", " cu1 ", "CU1", "\tCU1", "CU2", "ſcu1", None, None, ""]
    rows = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "id string, n int")
    asked = spark.createDataFrame([("cu1",), ("CU1 ",), (None,)], "key string")
    left = erasure.without(rows, "id", asked)
    assert sorted(r.n for r in left.collect()) == [3, 4, 5, 6, 7, 8]
    assert [tuple(r) for r in erasure.erased_counts(rows, "id", rows.id.isNull(), asked).collect()] == [(False, "CU1", 3)]


def test_erasure_rewrites_tables_batches_and_quarantine(spark, tmp_path):
    folder, work = data_dir("odd"), str(tmp_path)
    jobs.customer_raw_to_staging(spark, folder, work=f"{work}/run")
    history = spark.read.parquet(f"{folder}/customer_history.parquet")
    asked = history.where("c_customer_id IS NOT NULL").select("c_customer_id").distinct()
    log = jobs.erase_customers(spark, folder, asked, staging=f"{work}/run/staging", store=f"{work}/new")
    gone = {r[0] for r in asked.select(erasure.normal_key("c_customer_id")).collect()}
    for name, key in (("customer_records", "C_CUSTOMER_ID"), ("customer_resends", "C_CUSTOMER_ID"), ("customer_history", "c_customer_id")):
        old = spark.read.parquet(f"{folder}/{name}.parquet")
        new = snapshots.read_part(spark, f"{work}/new/{name}", "rows")
        kept = [r for r in old.collect() if r[key] is None or r[key].strip(" ").upper() not in gone]
        assert _sorted(new.collect()) == _sorted(kept)
        assert log.where(f"table_name = '{name}'").agg({"rows_erased": "sum"}).first()[0] == old.count() - len(kept) > 0
    for path, kind, key in (("staged/customer", "csv", "C_CUSTOMER_ID"), ("quarantine", "parquet", "c_customer_id")):
        left = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').format(kind).load(f"{work}/new/{path}")
        assert not gone & {r[0].strip(" ").upper() for r in left.select(key).collect() if r[0]}
