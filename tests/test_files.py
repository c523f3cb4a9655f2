"""Staged CSV and JSON Lines: exact round trips and line classification."""

import datetime as dt
import math
import uuid

from pyspark.sql import types as T

from strata.operators.profile import column_profile
from strata.session import work_root
from strata.sources import csv as staged_csv

# Made-up text for the test, chosen to stress CSV quoting.
TRICKY = [
    " lead and trail ",
    'has "quotes", and commas',
    "two\nlines",
    "crlf\r\nline",
    "Ünïcödé 翔 ж",
    "",
    "\\backslash\\",
    "'single'",
]


def scratch(spark, name):
    return f"{work_root(spark)}/tests-{name}-{uuid.uuid4().hex[:8]}"


def test_staged_csv_round_trip_keeps_text(spark):
    rows = [(f"v{i % 2}", t, str(i)) for i, t in enumerate(TRICKY)]
    df = spark.createDataFrame(rows, "batch string, TEXT string, N string")
    root = scratch(spark, "csv")
    staged_csv.write_batches(df, root)
    back = staged_csv.read_batches(spark, root, ["TEXT", "N"])
    got = sorted(((r["batch"], r["TEXT"], r["N"]) for r in back.collect()), key=repr)
    # The empty string is written as an empty field and reads back as null.
    want = sorted(((b, t if t != "" else None, n) for b, t, n in rows), key=repr)
    assert got == want


def test_staged_csv_overwrites_only_the_same_batch(spark):
    root = scratch(spark, "csv2")
    staged_csv.write_batches(spark.createDataFrame([("a", "1"), ("b", "2")], "batch string, X string"), root)
    staged_csv.write_batches(spark.createDataFrame([("a", "9")], "batch string, X string"), root)
    got = sorted(tuple(r) for r in staged_csv.read_batches(spark, root, ["X"]).select("batch", "X").collect())
    assert got == [("a", "9"), ("b", "2")]


def lines_df(spark, lines):
    return spark.createDataFrame([(1, "f.txt", i, t) for i, t in enumerate(lines)], "file_id long, file_name string, line_no long, line string")


def test_profile_of_empty_text_columns_and_signed_zeros(spark):
    rows = spark.createDataFrame([(1, None, 0.0), (1, None, -0.0), (2, "", float("nan"))], "file int, t string, x double")
    got = {(r.file, r.column_name): (r.blanks, r.nans, r.distinct_values) for r in column_profile(rows, "file", ["t", "x"]).collect()}
    assert got == {(1, "t"): (0, 0, 0), (1, "x"): (0, 0, 1), (2, "t"): (1, 0, 1), (2, "x"): (0, 1, 1)}
