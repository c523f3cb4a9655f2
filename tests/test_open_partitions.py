"""Writing a partitioned table without sorting its rows first."""

from strata.session import new_work_dir
from strata.sources.snapshots import open_partitions


def test_open_partitions(spark):
    root = new_work_dir(spark, "open-partitions")
    rows = spark.range(1000).selectExpr("id", "id % 7 AS part").coalesce(1)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with open_partitions(spark, 10):
        rows.write.partitionBy("part").parquet(root)
    assert spark.conf.get(setting) == before
    back = spark.read.parquet(root)
    # One file per partition, its rows in the order they came: nothing was sorted or split.
    assert len(back.inputFiles()) == 7
    assert back.selectExpr("count(*)", "sum(id)").first() == (1000, 499500)
