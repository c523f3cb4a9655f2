"""Type 2 merge semantics on small deliveries, one key at a time.

Each case lists deliveries in load order as (version, value); versions are
numbers rendered as zero-padded text so that text order is load order.
"""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import scd2

SCHEMA = "key string, value string"


def history_of(spark, deliveries, null_safe=False, one_by_one=False, key="k"):
    empty = scd2.empty_history(spark, spark.createDataFrame([], SCHEMA).schema)
    rows = [(key, val, f"{v:03d}", dt.datetime(2021, 1, v if v < 28 else 27)) for v, val in deliveries]
    batches = spark.createDataFrame(rows, "key string, value string, created_by string, batch_ts timestamp")
    if not one_by_one:
        return scd2.replay(empty, batches, "key", null_safe=null_safe)
    h = empty
    for r in rows:
        b = spark.createDataFrame([r[:3]], "key string, value string, created_by string")
        h = scd2.merge_batch(h, b, "key", r[3], null_safe=null_safe)
        h = spark.createDataFrame(h.collect(), h.schema)
    return h


def summary(h):
    return sorted((int(r["created_by"]), r["value"], r["is_current"]) for r in h.collect())


CASES = [
    ("unchanged", [(1, "A"), (2, "A")], [(1, "A", "Y")], None),
    ("changed", [(1, "A"), (2, "B")], [(1, "A", "N"), (2, "B", "Y")], None),
    ("reverted", [(1, "A"), (2, "B"), (3, "A")], [(1, "A", "N"), (2, "B", "N"), (3, "A", "Y")], None),
    ("null to value", [(1, None), (2, "A")], [(1, None, "Y")], [(1, None, "N"), (2, "A", "Y")]),
    ("null in between", [(1, "A"), (2, None), (3, "B")], [(1, "A", "N"), (3, "B", "Y")], [(1, "A", "N"), (2, None, "N"), (3, "B", "Y")]),
    ("late batch", [(2, "A"), (1, "B")], [(2, "A", "Y")], None),
    ("late after unchanged", [(1, "A"), (3, "A"), (2, "B")], [(1, "A", "N"), (2, "B", "Y")], None),
    ("corrected batch", [(1, "A"), (1, "B")], [(1, "A", "N"), (1, "B", "Y")], None),
]


@pytest.mark.parametrize("name,deliveries,expected,expected_null_safe", CASES, ids=[c[0] for c in CASES])
def test_one_by_one(spark, name, deliveries, expected, expected_null_safe):
    assert summary(history_of(spark, deliveries, one_by_one=True)) == expected
    ns = expected_null_safe or expected
    assert summary(history_of(spark, deliveries, null_safe=True, one_by_one=True)) == ns


def test_absent_key_stays_current(spark):
    empty = scd2.empty_history(spark, spark.createDataFrame([], SCHEMA).schema)
    b1 = spark.createDataFrame([("k", "A", "001"), ("j", "X", "001")], "key string, value string, created_by string")
    b2 = spark.createDataFrame([("j", "Y", "002")], "key string, value string, created_by string")
    h = scd2.merge_batch(scd2.merge_batch(empty, b1, "key", "2021-01-01"), b2, "key", "2021-01-02")
    got = sorted((r["key"], r["value"], r["is_current"]) for r in h.collect())
    assert got == [("j", "X", "N"), ("j", "Y", "Y"), ("k", "A", "Y")]


def test_null_keys_are_appended_every_batch(spark):
    empty = scd2.empty_history(spark, spark.createDataFrame([], SCHEMA).schema)
    b = spark.createDataFrame([(None, "A", "001")], "key string, value string, created_by string")
    h = scd2.merge_batch(scd2.merge_batch(empty, b, "key", "2021-01-01"), b.withColumn("created_by", F.lit("002")), "key", "2021-01-02")
    assert sorted((r["created_by"], r["is_current"]) for r in h.collect()) == [("001", "Y"), ("002", "Y")]


def test_expiry_time_is_set_once(spark):
    h = history_of(spark, [(1, "A"), (2, "B"), (3, "C"), (4, "C")])
    closed = {r["created_by"]: r["deactivated_date"] for r in h.collect() if r["is_current"] == "N"}
    assert closed == {"001": dt.datetime(2021, 1, 2), "002": dt.datetime(2021, 1, 3)}


def test_merge_closes_every_open_row_of_a_changed_key(spark):
    hist = spark.createDataFrame(
        [
            ("k", "A", "Y", dt.datetime(2021, 1, 1), "001", None),
            ("k", "A2", "Y", dt.datetime(2021, 1, 1), "000", None),
            ("z", "Q", "N", dt.datetime(2021, 1, 1), "001", dt.datetime(2021, 1, 2)),
        ],
        "key string, value string, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp",
    )
    batch = spark.createDataFrame([("k", "B", "002"), ("z", "R", "002")], "key string, value string, created_by string")
    h = scd2.merge_batch(hist, batch, "key", dt.datetime(2021, 1, 5))
    got = sorted((r["key"], r["value"], r["is_current"]) for r in h.collect())
    # k: both open rows close; z had no open row, so its row is inserted without closing anything.
    assert got == [("k", "A", "N"), ("k", "A2", "N"), ("k", "B", "Y"), ("z", "Q", "N"), ("z", "R", "Y")]


def test_new_and_changed_rows(spark):
    hist = spark.createDataFrame(
        [("k", "A", "Y", dt.datetime(2021, 1, 1), "002", None), ("c", "A", "N", dt.datetime(2021, 1, 1), "001", dt.datetime(2021, 1, 2))],
        "key string, value string, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp",
    )
    batch = spark.createDataFrame(
        [("k", "B", "003"), ("K", "B", "003"), (None, "B", "003"), ("c", "Z", "003")], "key string, value string, created_by string"
    )
    assert sorted(r["key"] or "-" for r in scd2.new_rows(batch, hist, "key").collect()) == ["-", "K"]
    assert [r["key"] for r in scd2.changed_rows(batch, hist, "key").collect()] == ["k"]
    older = batch.withColumn("created_by", F.lit("001"))
    assert scd2.changed_rows(older, hist, "key").count() == 0


def test_expire_keeps_newest_open_row(spark):
    hist = spark.createDataFrame(
        [
            ("k", "A", "Y", dt.datetime(2021, 1, 1), "001", None),
            ("k", "B", "Y", dt.datetime(2021, 1, 2), "002", None),
            (None, "C", "Y", dt.datetime(2021, 1, 1), "001", None),
        ],
        "key string, value string, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp",
    )
    out = scd2.expire(hist, "key", "2021-02-01 00:00:00")
    got = sorted((r["key"] or "-", r["value"], r["is_current"], r["deactivated_date"]) for r in out.collect())
    assert got == [("-", "C", "Y", None), ("k", "A", "N", dt.datetime(2021, 2, 1)), ("k", "B", "Y", None)]


values = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["A", "B", None])), min_size=1, max_size=6)


@settings(max_examples=6, deadline=None)
@given(deliveries=values, null_safe=st.booleans())
def test_replay_equals_merging_one_by_one(spark, deliveries, null_safe):
    # Distinct versions per key: one delivery per batch, in load order.
    seen, ordered = set(), []
    for v, val in deliveries:
        if v not in seen:
            seen.add(v)
            ordered.append((v, val))
    ordered.sort()
    fold = history_of(spark, ordered, null_safe=null_safe)
    step = history_of(spark, ordered, null_safe=null_safe, one_by_one=True)
    assert summary(fold) == summary(step)
    rows = fold.collect()
    assert sum(r["is_current"] == "Y" for r in rows) == 1
    assert all((r["is_current"] == "Y") == (r["deactivated_date"] is None) for r in rows)


def test_open_rows_meet_the_batch_in_one_join(spark):
    """Joining the open rows again to close them would shuffle them twice in every run."""
    history = history_of(spark, [(1, "A")])
    batch = spark.createDataFrame([("k", "B", "002")], "key string, value string, created_by string")
    merged = scd2.merge_batch(history.localCheckpoint(), batch, "key", "2021-01-02")
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_every_open_row_of_a_key_closes_once_and_its_change_is_stored_once(spark):
    empty = scd2.empty_history(spark, spark.createDataFrame([], SCHEMA).schema)
    day = dt.datetime(2021, 1, 1)
    opened = spark.createDataFrame([("k", v, "Y", day, version, None) for v, version in (("A", "001"), ("B", "002"), ("B", "002"))], empty.schema)
    batch = spark.createDataFrame([("k", "C", "003")], "key string, value string, created_by string")
    assert summary(scd2.merge_batch(opened, batch, "key", "2021-01-02")) == [(1, "A", "N"), (2, "B", "N"), (2, "B", "N"), (3, "C", "Y")]
