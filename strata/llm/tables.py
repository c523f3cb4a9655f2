"""Reading input tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it
    back: later steps start from the files, also after losing executors.

    ``batch_bytes`` bounds the Arrow batches that its Python functions get (a longer row is a
    batch of its own), and so the memory that each task holds on both sides."""
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch"
    path, before = new_work_dir(spark, name), spark.conf.get(setting)
    if batch_bytes:
        spark.conf.set(setting, batch_bytes)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)
