"""Scalar and per-batch cases of the record transforms."""

import math

import pytest
from pyspark.sql import functions as F

from strata.functions import blank_to_null, email_domain, file_version, round_half_even
from strata.operators.quality import duplicate_counts, null_counts
from strata.operators.transforms import apply_transformations, drop_columns, normalize_blanks


def col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def collect(df, expr):
    return [r[0] for r in df.select(expr).orderBy("i").collect()]


def test_email_domain(spark):
    df = col(spark, ["a@x.com", "nope", "a@b@c", "a@", "@X.Com", "", None, "u@Shop.Example "])
    assert collect(df, email_domain("v")) == ["x.com", None, "b", "", "X.Com", None, None, "Shop.Example "]


def test_file_version(spark):
    df = col(spark, ["b 1.v2.txt", "c.txt.gz", "customer_20240304_r000.txt", "noext"])
    assert collect(df, file_version("v")) == ["b 1.v2", "c.txt", "customer_20240304_r000", "noext"]


def test_round_half_even(spark):
    df = col(spark, [0.5, 1.5, 2.5, -2.5, -0.4, 2.51, float("nan"), None], "double")
    assert collect(df, round_half_even("v")) == [0, 2, 2, -2, 0, 3, None, None]


def test_blank_to_null_keeps_other_text(spark):
    df = col(spark, ["", None, " pad ", "NA", " "])
    assert collect(df, blank_to_null("v")) == [None, None, " pad ", "NA", " "]


def test_normalize_blanks_is_idempotent_and_skips_non_strings(spark):
    df = spark.createDataFrame([("", 1, ("", True)), ("x", None, None)], "s string, n int, p struct<a:string,b:boolean>")
    once = normalize_blanks(df)
    twice = normalize_blanks(once)
    assert once.collect() == twice.collect()
    assert once.collect()[0]["s"] is None and once.collect()[0]["p"]["a"] == ""


def test_drop_missing_column_raises(spark):
    df = col(spark, ["a"])
    with pytest.raises(ValueError):
        drop_columns(df, ["v", "C_MIDDLE_NAME"])
    # Names match exactly: a different letter case is not the same column.
    with pytest.raises(ValueError):
        drop_columns(df, ["V"])
    assert drop_columns(df, ["v"]).columns == ["i"]


def test_remove_duplicates_is_per_batch(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 1, None)], "file_id int, a int, b string")
    out = apply_transformations(df, [{"type": "remove_duplicates"}])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, None), (2, 1, None)]


def test_nan_rows_are_duplicates(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan"))], "file_id int, x double")
    assert apply_transformations(df, [{"type": "remove_duplicates"}]).count() == 1


def test_unknown_transform_is_rejected(spark):
    with pytest.raises(ValueError):
        apply_transformations(col(spark, ["a"]), [{"type": "drop_colum", "drop_columns": ["v"]}])


def test_dedup_after_dropping_names_merges_rows(spark):
    df = spark.createDataFrame([(1, "k", "Ann"), (1, "k", "Bob")], "file_id int, key string, name string")
    first_drop = apply_transformations(df, [{"type": "drop_column", "drop_columns": ["name"]}, {"type": "remove_duplicates"}])
    first_dedup = apply_transformations(df, [{"type": "remove_duplicates"}, {"type": "drop_column", "drop_columns": ["name"]}])
    assert first_drop.count() == 1 and first_dedup.count() == 2


def test_null_check_counts_nulls_not_blanks(spark):
    batches = spark.createDataFrame([(1,), (2,), (3,)], "file_id int")
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "a"), (2, "")], "file_id int, key string")
    got = {r["file_id"]: (r["null_keys"], r["passed"]) for r in null_counts(df, "key", batches).collect()}
    assert got == {1: (1, False), 2: (0, True), 3: (0, True)}


def test_duplicate_check_compares_whole_rows(spark):
    batches = spark.createDataFrame([(1,), (2,)], "file_id int")
    df = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 1, "A"), (2, 1, "B")], "file_id int, a int, b string")
    got = {r["file_id"]: (r["duplicate_rows"], r["passed"]) for r in duplicate_counts(df, batches).collect()}
    assert got == {1: (1, False), 2: (0, True)}


def test_no_python_udf_in_transform_plan(spark):
    df = spark.createDataFrame([(1, "a@b", 1.5)], "file_id int, e string, x double")
    out = df.select(email_domain("e"), round_half_even("x"), file_version(F.lit("a.txt")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not math.isnan(out.collect()[0][1])
