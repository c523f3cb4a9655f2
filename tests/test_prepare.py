"""Setting aside rows that cannot load, and doing it without skew."""

from pyspark.sql import functions as F

from strata.plans import customer

SCHEMA = "file_id int, c_customer_id string, a string, b bigint, created_by string, _too_long boolean"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_ok_rows_keep_single_distinct_rows(spark):
    rows = [
        (1, "k", None, 1, "v1", False),
        (1, "k", None, 1, "v1", False),  # a repeat is not a conflict
        (1, "c", "x", 1, "v1", False),
        (1, "c", "y", 1, "v1", False),  # two distinct rows: conflict
        (1, "t", "z" * 3, 1, "v1", True),  # over-long
        (2, "c", "x", 1, "v2", False),  # the same key alone in another batch
        (1, None, "n", 1, "v1", False),
        (1, None, "n", 1, "v1", False),  # null keys are only de-duplicated
        (1, None, "m", None, "v1", False),
    ]
    ok = customer.ok_rows(frame(spark, rows), "c_customer_id")
    got = sorted((r["file_id"], r["c_customer_id"] or "-", r["a"]) for r in ok.collect())
    assert got == [(1, "-", "m"), (1, "-", "n"), (1, "k", None), (2, "c", "x")]


def test_status_matches_ok_rows(spark):
    rows = [(1, "c", "x", 1, "v1", False), (1, "c", "y", 1, "v1", False), (1, "t", "z", 1, "v1", True), (1, "k", None, None, "v1", False)]
    st = customer.with_status(frame(spark, rows), "c_customer_id")
    got = sorted((r["c_customer_id"], r["a"], r["status"]) for r in st.collect())
    assert got == [("c", "x", "conflict"), ("c", "y", "conflict"), ("k", None, "ok"), ("t", "z", "too_long")]


def test_hot_key_is_combined_before_the_shuffle(spark):
    # One key holds most rows of the batch; its rows are combined map-side.
    hot = [(1, "HOT", str(i % 3), 1, "v1", False) for i in range(300)]
    df = frame(spark, hot + [(1, f"k{i}", "x", 1, "v1", False) for i in range(10)])
    ok = customer.ok_rows(df, "c_customer_id")
    plan = ok._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_max" in plan
    assert ok.where(F.col("c_customer_id") == "HOT").count() == 0
    assert ok.count() == 10
