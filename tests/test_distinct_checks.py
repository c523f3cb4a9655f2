"""Checks that count equal rows of a batch once."""

import pytest

from strata.operators.quality import batch_check_counts, distinct_check_counts, quality_report

CHECKS = [{"type": "check_column_null", "input_column": "k"}, {"type": "check_duplicate"}, {"type": "check_column_null", "input_column": "x"}]


def test_distinct_check_counts(spark):
    rows = [(1, None, 1.0), (1, None, 1.0), (1, None, None), (1, "a", None), (1, "a", None), (1, "b", 2.0), (1, "b", 2.0), (2, "a", 1.0), (2, "a", 1.0)]
    df = spark.createDataFrame(rows, "file_id long, k string, x double")
    counts = {r["file_id"]: (r["_null_0"], r["_null_2"]) for r in distinct_check_counts(df, CHECKS).collect()}
    whole = {r["file_id"]: (r["_null_0"], r["_null_2"]) for r in batch_check_counts(df.distinct(), CHECKS).collect()}
    assert counts == whole == {1: (2, 2), 2: (0, 0)}
    batches = spark.createDataFrame([(1, "v1"), (2, "v2"), (3, "v3")], "file_id long, created_by string")
    once = quality_report(df, CHECKS, batches, once=True)
    assert sorted(map(str, once.collect())) == sorted(map(str, quality_report(df.distinct(), CHECKS, batches).collect()))
    with pytest.raises(ValueError):
        distinct_check_counts(df, [{"type": "check_column_null", "input_column": "none"}])
