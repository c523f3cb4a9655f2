"""Atomic table snapshots on any Hadoop-compatible file system.

Parquet tables support neither ``UPDATE`` nor ``MERGE`` and cannot be
overwritten while being read, so every run writes a complete new snapshot
folder and then a small commit marker.  Readers take the newest committed
snapshot; a run that dies before its marker leaves the previous one in force.
One writer per table is assumed.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def open_partitions(spark: SparkSession, most: int):
    """Tasks that write a partitioned table keep up to ``most`` partitions open at once
    instead of sorting their rows by partition first, which would spill large tasks."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def committed_versions(spark: SparkSession, table_root: str) -> list[int]:
    fs, p = _fs(spark, table_root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(st.getPath().suffix("/" + MARKER)):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, table_root: str) -> int | None:
    versions = committed_versions(spark, table_root)
    return versions[-1] if versions else None


def snapshot_dir(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/v={version:08d}"


def read_part(spark: SparkSession, table_root: str, part: str, version: int | None = None) -> DataFrame | None:
    """Part ``part`` of the newest (or given) committed snapshot, or None."""
    v = latest_version(spark, table_root) if version is None else version
    if v is None:
        return None
    return spark.read.parquet(f"{snapshot_dir(table_root, v)}/{part}")


def next_version(spark: SparkSession, table_root: str) -> int:
    """A version number above every committed and every attempted snapshot."""
    fs, p = _fs(spark, table_root)
    if not fs.exists(p):
        return 1
    seen = [int(st.getPath().getName()[2:]) for st in fs.listStatus(p) if st.getPath().getName().startswith("v=")]
    return max(seen, default=0) + 1


def publish(spark: SparkSession, table_root: str, parts: dict[str, DataFrame], meta: dict | None = None) -> int:
    """Write every part of a new snapshot, then its commit marker.

    Parts are written in the given order; only the marker makes them visible.
    Returns the new version.
    """
    version = next_version(spark, table_root)
    base = snapshot_dir(table_root, version)
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    write_text(spark, f"{base}/{MARKER}", json.dumps(meta or {}, default=str))
    return version


def publish_history(
    spark: SparkSession,
    table_root: str,
    rows: DataFrame,
    live: Column,
    keep: Column,
    columns: list[str],
    extra: dict[str, DataFrame] | None = None,
    meta: dict | None = None,
) -> int:
    """Publish a history as an incremental snapshot.

    Rows for which ``live`` holds may still change (open versions) and are
    replaced by each snapshot; the others are immutable (closed versions,
    null-key rows) and are written once, by the snapshot in which they became
    immutable, then shared by every later one.  ``keep`` selects the rows this
    snapshot writes: every live row and the newly immutable ones.  A run thus
    writes its changes and the open rows, never the whole closed history
    again, and does so in one write partitioned by kind.
    """
    version = next_version(spark, table_root)
    base = snapshot_dir(table_root, version)
    for name, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    out = rows.where(live | keep).select(
        [F.col(f"`{c}`") for c in columns] + [F.when(live, F.lit("live")).otherwise(F.lit("static")).alias("_kind")]
    )
    with open_partitions(spark, 2):
        out.write.mode("errorifexists").partitionBy("_kind").parquet(f"{base}/rows")
    write_text(spark, f"{base}/{MARKER}", json.dumps({**(meta or {}), "columns": columns}, default=str))
    return version


def read_history(
    spark: SparkSession, table_root: str, version: int | None = None, kinds: tuple[str, ...] = ("static", "live")
) -> DataFrame | None:
    """The history of the newest (or given) committed snapshot.

    A snapshot written whole (part ``history``) is read as is; an incremental
    one is the immutable rows of every committed snapshot up to it plus its
    own open rows.  Columns added later read null in older parts.  ``kinds`` can
    leave out the open rows.
    """
    versions = committed_versions(spark, table_root)
    if version is not None:
        versions = [v for v in versions if v <= version]
    if not versions:
        return None
    v = versions[-1]
    base = snapshot_dir(table_root, v)
    if exists(spark, f"{base}/history"):
        return spark.read.parquet(f"{base}/history")
    columns = json.loads(read_text(spark, f"{base}/{MARKER}"))["columns"]
    paths = []
    for x in versions:
        d = snapshot_dir(table_root, x)
        if exists(spark, f"{d}/history"):
            # An earlier whole snapshot holds everything before it.
            paths = [f"{d}/history"]
        elif exists(spark, f"{d}/rows/_kind=static"):
            paths.append(f"{d}/rows/_kind=static")
    if "live" in kinds and exists(spark, f"{base}/rows/_kind=live"):
        paths.append(f"{base}/rows/_kind=live")
    if not paths:
        return spark.createDataFrame([], spark.read.parquet(f"{base}/rows").drop("_kind").schema)
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return df.select([F.col(f"`{c}`") if c in df.columns else F.lit(None).alias(c) for c in columns])


def read_kinds(spark: SparkSession, table_root: str, only_newest: bool = False) -> DataFrame:
    """The history of the newest committed snapshot with ``_kind``: 'live' for rows that may
    still change, else 'static'.  ``only_newest`` leaves out what earlier snapshots wrote."""
    base = snapshot_dir(table_root, latest_version(spark, table_root))
    if exists(spark, f"{base}/history"):
        return spark.read.parquet(f"{base}/history").withColumn("_kind", F.lit("live"))
    newest = spark.read.parquet(f"{base}/rows")
    if only_newest:
        return newest
    closed = read_history(spark, table_root, kinds=("static",)).withColumn("_kind", F.lit("static"))
    return closed.unionByName(newest.where("_kind = 'live'"), allowMissingColumns=True)


def read_live(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The rows of the newest committed snapshot that may still change (its
    open versions), or the whole history of a snapshot written whole."""
    v = latest_version(spark, table_root)
    if v is None:
        return None
    base = snapshot_dir(table_root, v)
    if exists(spark, f"{base}/history"):
        return spark.read.parquet(f"{base}/history")
    columns = json.loads(read_text(spark, f"{base}/{MARKER}"))["columns"]
    if not exists(spark, f"{base}/rows/_kind=live"):
        full = read_history(spark, table_root)
        return full.limit(0)
    df = spark.read.parquet(f"{base}/rows/_kind=live")
    return df.select([F.col(f"`{c}`") if c in df.columns else F.lit(None).alias(c) for c in columns])
