"""prepare_batch_for_merge against a plain pandas/Python computation."""

import json
import math

import pandas as pd
import pytest

from strata import jobs
from tests.conftest import data_dir


def brute_force(folder, file_id, file_name=None):
    r = pd.read_parquet(f"{folder}/customer_records.parquet")
    r = r[r.file_id == file_id]
    if file_name is not None:
        r = r.assign(file_name=file_name)
    return prepared_rows(r)


def prepared_rows(r):
    """The rows of one batch as the merge gets them, each with its status."""
    out = []
    for rec in r.to_dict("records"):
        email = rec["C_EMAIL_ADDRESS"]
        parts = email.split("@") if isinstance(email, str) else []
        domain = parts[1] if len(parts) > 1 else None
        bal = rec["C_ACCTBAL"]
        rounded = None if bal is None or (isinstance(bal, float) and math.isnan(bal)) else int(round(bal))
        prefs = rec["C_PREFS"]
        prefs_text = None
        if prefs is not None:
            prefs_text = json.dumps({k: v for k, v in prefs.items() if v is not None}, separators=(",", ":"), ensure_ascii=False)

        def blank(v):
            return None if v == "" else v

        def whole(v):
            return None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)

        row = (
            blank(rec["C_CUSTOMER_ID"]),
            whole(rec["C_CUSTOMER_SK"]),
            blank(rec["C_SALUTATION"]),
            blank(rec["C_PREFERRED_CUST_FLAG"]),
            whole(rec["C_BIRTH_DAY"]),
            whole(rec["C_BIRTH_MONTH"]),
            whole(rec["C_BIRTH_YEAR"]),
            blank(rec["C_BIRTH_COUNTRY"]),
            blank(rec["C_LOGIN"]),
            rounded,
            whole(rec["C_LAST_REVIEW_DATE_SK"]),
            blank(domain),
            rec["file_name"].rsplit(".", 1)[0],
            blank(prefs_text),
        )
        out.append(row)
    rows = list(dict.fromkeys(out))  # distinct, nulls equal
    per_key = {}
    for row in rows:
        if row[0] is not None:
            per_key[row[0]] = per_key.get(row[0], 0) + 1
    result = []
    for row in rows:
        long_ = any(isinstance(v, str) and len(v) > 1000 for v in row)
        status = "too_long" if long_ else ("conflict" if row[0] is not None and per_key[row[0]] >= 2 else "ok")
        result.append(row + (status,))
    return sorted(result, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_prepare_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    listing = pd.read_parquet(f"{folder}/delivery_files.parquet")
    # The default file, the first delivery and every corrected re-delivery.
    corrected = listing[listing.duplicated("file_name", keep="first") & (listing.feed == "customer")].file_id.tolist()
    for file_id in [jobs.default_file_id(spark, folder), int(listing.file_id.min()), *corrected]:
        got = sorted((tuple(r) for r in jobs.prepare_batch_for_merge(spark, folder, int(file_id)).collect()), key=repr)
        assert got == brute_force(folder, int(file_id)), file_id


COLUMNS = [
    "c_customer_id", "c_customer_sk", "c_salutation", "c_preferred_cust_flag", "c_birth_day", "c_birth_month",
    "c_birth_year", "c_birth_country", "c_login", "c_acctbal", "c_last_review_date_sk", "c_email_domain",
    "created_by", "c_prefs",
]


def correction_diff(folder):
    listing = pd.read_parquet(f"{folder}/delivery_files.parquet")
    listing = listing[listing.feed == "customer"]
    out = []
    for new in listing.to_dict("records"):
        earlier = listing[(listing.file_name == new["file_name"]) & (listing.arrived_at < new["arrived_at"])]
        if earlier.empty:
            continue
        old_id = int(earlier.sort_values(["arrived_at", "file_id"]).iloc[-1]["file_id"])
        sides = {}
        for side, fid in (("old", old_id), ("new", int(new["file_id"]))):
            for row in brute_force(folder, fid):
                sides.setdefault(row[0], {"old": set(), "new": set()})[side].add(row[:-1])
        for key, s in sides.items():
            if s["old"] == s["new"]:
                continue
            change = "withdrawn" if not s["new"] else "added" if not s["old"] else "changed"
            cols = [
                c for i, c in enumerate(COLUMNS)
                if c != "created_by" and {r[i] for r in s["old"]} != {r[i] for r in s["new"]}
            ]
            out.append((new["file_name"], key, change, tuple(cols)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_correction_diff_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    got = sorted(
        ((r["file_name"], r["c_customer_id"], r["change"], tuple(r["changed_columns"])) for r in jobs.delivery_correction_diff(spark, folder).collect()),
        key=repr,
    )
    assert got == correction_diff(folder)


def new_and_changed(folder, file_id):
    hist = pd.read_parquet(f"{folder}/customer_history.parquet")
    hist = hist.astype(object).where(hist.notna(), None)
    ok = [r[:-1] for r in brute_force(folder, file_id) if r[-1] == "ok"]
    keys = set(hist.c_customer_id.dropna())
    new = [r for r in ok if r[0] is None or r[0] not in keys]
    compare = COLUMNS[1:12]
    opened = {}
    for h in hist[hist.is_current == "Y"].to_dict("records"):
        if h["c_customer_id"] is None:
            continue
        cur = opened.get(h["c_customer_id"])
        if cur is None or (h["created_by"], h["etl_datetime"]) > (cur["created_by"], cur["etl_datetime"]):
            opened[h["c_customer_id"]] = h
    changed = []
    for r in ok:
        o = opened.get(r[0])
        if o is None or not (o["created_by"] <= r[12]):
            continue
        row = dict(zip(COLUMNS, r))
        if any(o[c] is not None and row[c] is not None and o[c] != row[c] for c in compare):
            changed.append(r)
    return sorted(new, key=repr), sorted(changed, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_new_and_changed_rows_match_brute_force(spark, sf):
    folder = data_dir(sf)
    file_id = jobs.default_file_id(spark, folder)
    want_new, want_changed = new_and_changed(folder, file_id)
    got_new = sorted((tuple(r) for r in jobs.scd2_new_rows(spark, folder, file_id).collect()), key=repr)
    got_changed = sorted((tuple(r) for r in jobs.scd2_changed_rows(spark, folder, file_id).collect()), key=repr)
    assert got_new == want_new
    assert got_changed == want_changed


def rebuild(folder, null_safe=False):
    listing = pd.read_parquet(f"{folder}/delivery_files.parquet")
    listing = listing[listing.feed == "customer"].copy()
    listing["version"] = listing.file_name.str.rsplit(".", n=1).str[0]
    latest = listing.sort_values(["arrived_at", "file_id"]).groupby("version").tail(1).sort_values("version")
    values = [c for c in COLUMNS if c != "created_by"]
    rows, opened = [], {}
    for f in latest.to_dict("records"):
        ts = f["arrived_at"].floor("s").tz_convert("UTC").tz_localize(None).to_pydatetime()
        batch = [dict(zip(COLUMNS, r[:-1])) for r in brute_force(folder, int(f["file_id"]), f["file_name"]) if r[-1] == "ok"]
        for b in batch:
            new = {**{c: b[c] for c in values}, "is_current": "Y", "etl_datetime": ts, "created_by": f["version"], "deactivated_date": None}
            k = b["c_customer_id"]
            if k is None:
                rows.append(new)
                continue
            o = opened.get(k)
            if o is None:
                diff = True
            elif null_safe:
                diff = any(o[c] != b[c] for c in values[1:])
            else:
                diff = any(o[c] is not None and b[c] is not None and o[c] != b[c] for c in values[1:])
            if o is not None and not (o["created_by"] <= f["version"] and diff):
                continue
            if o is not None:
                o["is_current"], o["deactivated_date"] = "N", ts
            rows.append(new)
            opened[k] = new
    return sorted((tuple(r[c] for c in values + ["is_current", "etl_datetime", "created_by", "deactivated_date"]) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rebuild_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    got = jobs.customer_history_rebuild(spark, folder).collect()
    assert sorted((tuple(r) for r in got), key=repr) == rebuild(folder)


def test_null_safe_rebuild_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    values = [c for c in COLUMNS if c != "created_by"]
    got = jobs.scd2_null_safe_rebuild(spark, folder).select(*values, "is_current", "etl_datetime", "created_by", "deactivated_date").collect()
    assert sorted((tuple(r) for r in got), key=repr) == rebuild(folder, null_safe=True)


def test_dimension_changes_match_brute_force(spark):
    folder = data_dir("odd")
    start, end = "2024-02-01 00:00:00", "2024-03-01 00:00:00"
    a = {r["c_customer_id"]: r for r in jobs.customers_as_of(spark, folder, start).collect()}
    b = {r["c_customer_id"]: r for r in jobs.customers_as_of(spark, folder, end).collect()}
    cols = sorted(c for c in COLUMNS[1:12])
    want = []
    for k in set(a) | set(b):
        if k not in a:
            want.append((k, "added", ()))
        elif k not in b:
            want.append((k, "removed", ()))
        else:
            diff = tuple(c for c in cols if a[k][c] != b[k][c])
            if diff:
                want.append((k, "changed", diff))
    got = [(r["c_customer_id"], r["change"], tuple(r["changed_columns"])) for r in jobs.dimension_changes_between(spark, folder, start, end).collect()]
    assert sorted(got) == sorted(want)
