"""What a run reads of staged batches, and how often it computes its rows."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from strata.plans import customer
from strata.session import new_work_dir
from strata.sources import csv as staged_csv
from strata.sources.snapshots import write_text


def test_only_the_batches_of_a_run_are_parsed(spark):
    root = new_work_dir(spark, "staged")
    rows = spark.createDataFrame([("new", "1", "a"), ("new", "2", None)], "batch string, ID string, NAME string")
    staged_csv.write_batches(rows, root)
    # Made up for the test: an earlier run's batch with other columns, which would fail to parse.
    write_text(spark, f"{root}/batch=old/part.csv", "OTHER\nx\n")
    run = SimpleNamespace(staged_root=root, text_columns=["ID", "NAME"], applied=spark.createDataFrame([("new",), (None,)], "version string"))
    assert sorted(customer.read_staged(spark, run).select("ID", "batch").collect()) == [("1", "new"), ("2", "new")]


def test_rows_are_computed_once_when_some_are_set_aside(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def named(number):
        computed.add(1)
        return f"name {number}"

    rows = spark.createDataFrame([(1, "a", 1, False), (1, "a", 2, False), (1, "b", 1, False), (1, "b", 1, False), (1, "c", 1, True), (2, "a", 1, False), (1, None, 1, False), (1, None, 1, False), (1, None, 2, True)], "file_id int, id string, n int, _too_long boolean")
    rows = rows.withColumn("name", F.udf(named)("n")).select("file_id", "id", "name", "_too_long")
    kept = customer.set_aside(rows, "id", f"{tmp_path}/aside", "file_id")
    assert sorted(kept.collect(), key=str) == [(1, "b", "name 1"), (1, None, "name 1"), (2, "a", "name 1")]
    aside = spark.read.parquet(f"{tmp_path}/aside").collect()
    assert sorted(aside, key=str) == [(1, "a", "name 1", "conflict"), (1, "a", "name 2", "conflict"), (1, "c", "name 1", "too_long"), (1, None, "name 2", "too_long")]
    assert computed.value == 9
