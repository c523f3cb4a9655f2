"""Jobs that read or correct stored versions, against plain Python.

The small histories, facts and records are made up for the tests."""

import datetime as dt
import random

import pandas as pd
import pytest

from strata import jobs
from strata.operators import asof, expectations, history
from tests.conftest import data_dir
from tests.test_prepare_bruteforce import COLUMNS, prepared_rows

T0 = dt.datetime(2024, 1, 1)
HISTORY = "key string, a string, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp"


def _history(draw, rows=120):
    made = []
    for k in range(rows):
        start = T0 + dt.timedelta(hours=draw.randrange(60))
        end = draw.choice([None, start + dt.timedelta(hours=draw.randrange(0, 30))])
        made.append((draw.choice(["x", "y", "z", "X", None]), f"a{k % 7}", "Y" if end is None else "N", start, f"v{draw.randrange(9)}", end))
    return made + made[:5]


@pytest.mark.parametrize("slice_rows", [7, 1_000_000])
def test_facts_get_the_version_of_their_time(spark, slice_rows):
    draw = random.Random(slice_rows)
    stored = _history(draw)
    # One key holds a third of all facts and more.
    facts = [(n, draw.choice(["x", "x", "x", "y", "z", "none", None]), draw.choice([None, *[T0 + dt.timedelta(minutes=30 * m) for m in range(-4, 190)]])) for n in range(400)]
    facts += facts[:20]
    got = asof.attach_versions(
        spark.createDataFrame(facts, "n int, who string, at timestamp"), spark.createDataFrame(stored, HISTORY).withColumnRenamed("key", "who"), "who", "at", ["created_by", "etl_datetime"], slice_rows=slice_rows
    )
    want = []
    for n, who, at in facts:
        valid = [(v, start) for key, _, _, start, v, end in stored if who is not None and at is not None and key == who and start <= at and (end is None or end > at)]
        want.append((n, who, at, *max(valid, default=(None, None))))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def _rolled_back(rows, version):
    kept = [list(r) for r in rows if r[4] != version]
    for key in {r[0] for r in rows if r[0] is not None and r[4] == version}:
        gone = max((r for r in rows if r[0] == key and r[4] == version), key=lambda r: (r[3], r[2] == "Y", r[5] is None, r[5] or T0))
        heirs = [r for r in kept if r[0] == key and r[4] < version]
        if heirs:
            newest = max((r[4], r[3]) for r in heirs)
            heir = next(r for r in heirs if (r[4], r[3]) == newest)
            heir[2], heir[5] = gone[2], gone[5]
    return kept


def test_rollback_hands_over_to_the_version_before(spark):
    # No ties between different rows, so that the heir is certain.
    rows = list({(r[0], r[3], r[4]): r for r in _history(random.Random(4), 200)}.values())
    rows += [(None, "a", "Y", T0, "v3", None), (None, "a", "Y", T0, "v3", None), ("only", "a", "Y", T0, "v3", None)]
    table = spark.createDataFrame(rows, HISTORY)
    once = history.rollback(table, "key", "v3")
    assert sorted(map(repr, map(tuple, once.collect()))) == sorted(map(repr, map(tuple, _rolled_back(rows, "v3"))))
    assert sorted(map(repr, history.rollback(once, "key", "v3").collect())) == sorted(map(repr, once.collect()))
    assert sorted(map(repr, history.rollback(table, "key", "v33").collect())) == sorted(map(repr, table.collect()))


def test_one_of_equal_rows_takes_over(spark):
    older = ("k", "a", "N", T0, "v1", T0 + dt.timedelta(days=1))
    rows = [older, older, ("k", "b", "Y", T0 + dt.timedelta(days=1), "v2", None)]
    got = history.rollback(spark.createDataFrame(rows, HISTORY), "key", "v2").collect()
    assert sorted(r.is_current for r in got) == ["N", "Y"] and [r.deactivated_date for r in got if r.is_current == "Y"] == [None]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rollback_job_publishes_all_other_rows(spark, sf):
    table = spark.read.parquet(f"{data_dir(sf)}/customer_history.parquet")
    newest = table.agg({"created_by": "max"}).first()[0]
    got = jobs.history_batch_rollback(spark, data_dir(sf))
    values = [c for c in table.columns if c not in ("is_current", "deactivated_date")]
    assert got.select(values).exceptAll(table.where(table.created_by != newest).select(values)).isEmpty()
    assert got.count() == table.where(table.created_by != newest).count() < table.count()


def _resubmitted(folder, run_ts):
    resends = pd.read_parquet(f"{folder}/customer_resends.parquet")
    table = pd.read_parquet(f"{folder}/customer_history.parquet").astype(object)
    table = table.where(table.notna(), None)
    opened, changes = {}, []
    for h in table[table.is_current == "Y"].to_dict("records"):
        if h["c_customer_id"] is not None:
            opened.setdefault(h["c_customer_id"], []).append(h | {"stored": True, "c_prefs": None})
    values = [c for c in COLUMNS if c not in ("c_customer_id", "created_by")]
    resends["version"] = resends.file_name.str.rsplit(".", n=1).str[0]
    for version, batch in sorted(resends.groupby("version"), key=lambda b: b[0]):
        for *row, status in prepared_rows(batch):
            new = dict(zip(COLUMNS, row)) | {"is_current": "Y", "etl_datetime": run_ts, "deactivated_date": None, "stored": False}
            if status != "ok":
                changes.append(("reject", status, new | {"is_current": None, "etl_datetime": None}))
                continue
            mine = opened.get(new["c_customer_id"], []) if new["c_customer_id"] is not None else []
            if mine:
                last = max(mine, key=lambda h: (h["created_by"], h["etl_datetime"] if h["stored"] else pd.Timestamp.max.tz_localize("UTC")))
                if not any(last[c] is not None and new[c] is not None and last[c] != new[c] for c in values):
                    continue
                if last["created_by"] > version:
                    changes.append(("reject", "late", new | {"is_current": None, "etl_datetime": None}))
                    continue
                for h in mine:
                    h["is_current"], h["deactivated_date"] = "N", run_ts
                    if h["stored"]:
                        changes.append(("close", None, h))
            if new["c_customer_id"] is not None:
                opened[new["c_customer_id"]] = [new]
            changes.append(("insert", None, new))
    return changes


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_resubmission_equals_merging_row_by_row(spark, sf):
    run_ts = dt.datetime(2024, 4, 1)

    def text(v):
        if isinstance(v, pd.Timestamp):
            return v.tz_localize(None).to_pydatetime()
        return int(v) if isinstance(v, float) else v

    names = [c for c in COLUMNS if c != "c_prefs"] + ["c_prefs", "is_current", "etl_datetime", "deactivated_date"]
    want = sorted(repr((action, reason, *[text(r[c]) for c in names])) for action, reason, r in _resubmitted(data_dir(sf), run_ts))
    got = jobs.quarantine_resubmission(spark, data_dir(sf)).collect()
    assert {r.reason for r in got} >= {None, "too_long", "late"}
    assert sorted(repr((r.action, r.reason, *[r[c] for c in names])) for r in got) == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reconciliation_equals_comparing_both_sides(spark, sf):
    folder = data_dir(sf)
    listing = pd.read_parquet(f"{folder}/delivery_files.parquet")
    pending = {r.file_id for r in jobs.pending_delivery_files(spark, folder).collect()}
    used = listing[(listing.feed == "customer") & ~listing.file_id.isin(pending)].sort_values(["arrived_at", "file_id"])
    used = used.assign(version=used.file_name.str.rsplit(".", n=1).str[0]).groupby("version").tail(1)
    records, last = pd.read_parquet(f"{folder}/customer_records.parquet"), {}
    for f in used.sort_values("version").to_dict("records"):
        for *row, status in prepared_rows(records[records.file_id == f["file_id"]]):
            if status == "ok" and row[0] is not None:
                last[row[0]] = dict(zip(COLUMNS, row))
    now = {r.c_customer_id: r.asDict() for r in jobs.current_customers(spark, folder).collect()}
    want = []
    for key in last.keys() | now.keys():
        a, b = last.get(key), now.get(key)
        unequal = [c for c in sorted(COLUMNS[1:12]) if a and b and a[c] != (None if b[c] == "" else b[c])]
        if not a or not b or unequal:
            want.append((key, "unsourced" if not a else "missing" if not b else "different", unequal, a and a["created_by"], b and b["created_by"]))
    assert sorted(map(repr, map(tuple, jobs.source_reconciliation(spark, folder).collect()))) == sorted(map(repr, want))


def test_expectations_count_repeats_and_skip_nulls(spark):
    rows = [(1, "a", 2024, 2, 30), (1, "a", 2024, 2, 29), (1, "b", 2023, 2, 29), (1, None, None, 1, 1), (1, None, 0, 1, 1), (2, "a", 1, 13, 1)]
    table = spark.createDataFrame(rows, "batch int, k string, y int, m int, d int")
    expected = [
        expectations.Expectation("unique", ("k",)),
        expectations.Expectation("date", ("y", "m", "d"), expectations.real_date(table.y, table.m, table.d)),
    ]
    got = expectations.expectation_report(table, spark.range(1, 4).toDF("batch"), "batch", expected)
    assert sorted(map(tuple, got.collect())) == [
        (1, "date", 4, 3, False), (1, "unique", 3, 2, False), (2, "date", 1, 1, False), (2, "unique", 1, 0, True), (3, "date", 0, 0, True), (3, "unique", 0, 0, True),
    ]




def test_leaks_ignore_case_and_padding(spark):
    rows = [(1, "mr-SMITH", " Smith "), (1, "smith", ""), (1, "x", None), (2, "smit", "Smith"), (1, None, "Smith")]
    table = spark.createDataFrame(rows, "batch int, login string, name string")
    got = expectations.personal_data_leaks(table, "batch", {"login": table.login}, ["name"])
    assert [tuple(r) for r in got.collect()] == [(1, "login", "name", 1)]
