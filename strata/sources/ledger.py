"""The processed-files ledger and the listing of delivered files.

A delivered file is identified by its path, size and modification time, so a
corrected re-delivery under an old name counts as new.  Both tables are small
(one row per file), but every operation here is a join, never a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import file_version


def file_path(listing: DataFrame) -> Column:
    return F.concat(listing["source_dir"], listing["file_name"])


def pending_files(delivery_files: DataFrame, processed_files: DataFrame, feed: str | None = None) -> DataFrame:
    """Listed files that no ledger entry consumed (path, size and time equal)."""
    listing = delivery_files if feed is None else delivery_files.where(F.col("feed") == feed)
    listing = listing.withColumn("_path", file_path(listing))
    ledger = processed_files.select(
        F.col("file_path").alias("_path"),
        F.col("size_bytes").alias("_size"),
        F.col("modified_at").alias("_mtime"),
    )
    cond = (
        (listing["_path"] == ledger["_path"])
        & (listing["size_bytes"] == ledger["_size"])
        & (listing["arrived_at"] == ledger["_mtime"])
    )
    return listing.join(ledger, cond, "left_anti").drop("_path")


def with_version(listing: DataFrame) -> DataFrame:
    return listing.withColumn("version", file_version("file_name"))


def latest_per_version(files: DataFrame) -> DataFrame:
    """Of files sharing a version only the latest arrived one (then highest
    file_id) counts."""
    best = files.groupBy("version").agg(F.max(F.struct("arrived_at", "file_id"))["file_id"].alias("file_id"))
    return files.join(best, ["version", "file_id"], "left_semi")


def ledger_entries(files: DataFrame, run_id: int, job_name: str, run_ts) -> DataFrame:
    """Ledger rows recording ``files`` as consumed by run ``run_id``."""
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return files.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(job_name).alias("job_name"),
        file_path(files).alias("file_path"),
        F.col("size_bytes"),
        F.col("arrived_at").alias("modified_at"),
        ts.alias("processed_at"),
    )
