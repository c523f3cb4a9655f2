"""Schema drift: the target only grows, and a batch is compared only where it
has values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.operators.schema import evolve, type_conflicts, warehouse_type
from strata.sources.catalog import reconcile_table
from strata.session import new_work_dir

T0 = dt.datetime(2021, 1, 1)


def target(spark):
    return spark.createDataFrame(
        [("k1", 1, "Y", T0, "001", None)],
        "key string, a bigint, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp",
    )


def merged(spark, rows, schema):
    batch = spark.createDataFrame(rows, schema).withColumn("created_by", F.lit("002"))
    return scd2.merge_batch(target(spark), batch, "key", dt.datetime(2021, 1, 2))


def test_new_column_without_change_stays_null(spark):
    h = merged(spark, [("k1", 1, "x")], "key string, a bigint, b string")
    assert h.columns[-1] == "b"
    assert [(r["a"], r["b"], r["is_current"]) for r in h.collect()] == [(1, None, "Y")]


def test_new_column_with_change(spark):
    h = merged(spark, [("k1", 2, "x")], "key string, a bigint, b string")
    got = sorted((r["a"], r["b"], r["is_current"]) for r in h.collect())
    assert got == [(1, None, "N"), (2, "x", "Y")]


def test_missing_column_is_kept_and_not_compared(spark):
    h = merged(spark, [("k1", "x")], "key string, b string")
    assert set(h.columns) >= {"a", "b"} and h.count() == 1


def test_columns_match_by_name(spark):
    h = merged(spark, [(1, "k1")], "a bigint, key string")
    assert h.count() == 1


def test_type_conflict_is_reported():
    assert type_conflicts({"a": "bigint"}, {"a": "string"}) == ["a"]
    assert warehouse_type(__import__("pyspark.sql.types", fromlist=["DoubleType"]).DoubleType()) == "bigint"


def test_evolve_appends_in_first_seen_order():
    cols = evolve([("key", "string"), ("a", "bigint")], [("c", "string"), ("a", "string"), ("b", "bigint")])
    assert [(c["column_name"], c["data_type"], c["is_new"]) for c in cols] == [
        ("key", "string", False),
        ("a", "bigint", False),
        ("c", "string", True),
        ("b", "bigint", True),
    ]


def test_catalog_table_is_created_then_extended(spark):
    loc = new_work_dir(spark, "catalog-test")
    db = "strata_schema_test"
    base = [{"column_name": "key", "data_type": "string"}, {"column_name": "a", "data_type": "bigint"}]
    reconcile_table(spark, db, "t", base, location=loc)
    spark.sql(f"INSERT INTO {db}.t VALUES ('k1', 1)")
    reconcile_table(spark, db, "t", base + [{"column_name": "b", "data_type": "string"}], location=loc)
    rows = spark.table(f"{db}.t").collect()
    assert [tuple(r) for r in rows] == [("k1", 1, None)]
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO {db}.t VALUES ('k2', 2, '{'x' * 1001}')")
