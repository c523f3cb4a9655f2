"""Reports over the delivered-file listing and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import file_version, region_of_version


def late_files(listing: DataFrame) -> DataFrame:
    """Files that arrived after a file of the same feed and region with a
    greater version.  The listing has one row per delivered file, so the
    (feed, region) self join runs over file metadata only."""
    f = listing.select(
        "file_id",
        "feed",
        file_version("file_name").alias("version"),
        "arrived_at",
    ).withColumn("region", region_of_version("version"))
    a, b = f.alias("a"), f.alias("b")
    j = a.join(
        b,
        (F.col("a.feed") == F.col("b.feed"))
        & (F.col("a.region") == F.col("b.region"))
        & (F.col("b.version") > F.col("a.version"))
        & (F.col("b.arrived_at") < F.col("a.arrived_at")),
    )
    return j.groupBy(F.col("a.file_id").alias("file_id"), F.col("a.version").alias("version"), F.col("a.arrived_at").alias("_at")).agg(
        F.max("b.version").alias("lead_version"), F.min("b.arrived_at").alias("_first")
    ).select(
        "file_id",
        "version",
        "lead_version",
        F.floor(F.unix_micros("_at") / 1_000_000 - F.unix_micros("_first") / 1_000_000).cast("long").alias("seconds_late"),
    )


def count_reconciliation(listing: DataFrame, counts: DataFrame) -> DataFrame:
    """Stated record counts against the rows that arrived (``counts``:
    file_id, actual)."""
    j = listing.join(counts, "file_id", "left")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    return j.select(
        "file_id",
        "feed",
        F.col("stated_records").alias("stated"),
        actual.alias("actual"),
        F.when(F.col("stated_records").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("stated_records") == actual).alias("matches"),
    )


def ledger_issues(processed: DataFrame, listing: DataFrame) -> DataFrame:
    """Ledger entries for vanished paths, changed files and repeated records."""
    paths = listing.select(F.concat("source_dir", "file_name").alias("file_path"), "size_bytes", F.col("arrived_at").alias("modified_at"))
    listed = paths.select("file_path").distinct().withColumn("_listed", F.lit(True))
    matched = processed.join(paths, ["file_path", "size_bytes", "modified_at"], "left_semi").select("file_path").distinct().withColumn("_match", F.lit(True))
    per_path = processed.groupBy("file_path").agg(F.count(F.lit(1)).alias("entries"))
    j = per_path.join(listed, "file_path", "left").join(matched, "file_path", "left")
    missing = j.where(F.col("_listed").isNull()).select("file_path", F.lit("missing").alias("issue"), "entries")
    changed = j.where(F.col("_listed") & F.col("_match").isNull()).select("file_path", F.lit("changed").alias("issue"), "entries")
    repeated = (
        processed.groupBy("file_path", "size_bytes", "modified_at")
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
        .groupBy("file_path")
        .agg(F.max("entries").alias("entries"))
        .select("file_path", F.lit("repeated").alias("issue"), "entries")
    )
    return missing.unionByName(changed).unionByName(repeated).withColumn("entries", F.col("entries").cast("long"))


def correction_sides(files: DataFrame) -> DataFrame:
    """The two files of every correction: a file delivered again under its name, and the
    latest earlier one.

    Returns ``file_name``, ``correction`` (arrival and id of the newer file; orders the
    corrections of a name), ``file_id`` and ``is_new``."""
    new, old = files.alias("new"), files.alias("old")
    pairs = new.join(old, (F.col("new.file_name") == F.col("old.file_name")) & (F.col("old.arrived_at") < F.col("new.arrived_at")))
    pairs = pairs.groupBy("new.file_name", F.struct("new.arrived_at", "new.file_id").alias("correction")).agg(
        F.max(F.struct("old.arrived_at", "old.file_id"))["file_id"].alias("replaced")
    )
    sides = F.array(
        F.struct(F.col("correction.file_id").alias("file_id"), F.lit(True).alias("is_new")),
        F.struct(F.col("replaced").alias("file_id"), F.lit(False).alias("is_new")),
    )
    return pairs.select("file_name", "correction", F.inline(sides))


def correction_changes(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys whose rows differ between the two files of a correction, and in which columns.

    ``rows`` has ``file_name``, ``correction``, ``is_new`` and ``columns``.  Row order and
    repeats do not matter; nulls compare as values.  A key that several corrections of a
    file change appears once, with its last change."""
    whole = F.struct(F.lit(-1).alias("pos"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value"))
    cells = [F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)]
    cells = rows.select("file_name", "correction", F.col(key), "is_new", F.inline(F.array(whole, *cells)))
    of_key = ["file_name", "correction", key]
    seen = cells.groupBy(*of_key, "pos", "value").agg(F.max("is_new").alias("in_new"), F.min("is_new").alias("only_new"))
    one_sided = F.col("in_new") == F.col("only_new")
    keys = seen.groupBy(*of_key).agg(
        F.max("in_new").alias("in_new"),
        F.min("only_new").alias("only_new"),
        F.max(one_sided & (F.col("pos") < 0)).alias("differs"),
        F.array_sort(F.collect_set(F.when(one_sided & (F.col("pos") >= 0), F.col("pos")))).alias("changed"),
    )
    change = F.when(~F.col("in_new"), "withdrawn").when(F.col("only_new"), "added").otherwise("changed")
    names = F.transform("changed", lambda i: F.get(F.array(*map(F.lit, columns)), i))
    last = keys.where("differs").groupBy("file_name", key).agg(
        F.max_by(F.struct(change.alias("change"), names.alias("changed_columns")), "correction").alias("last")
    )
    return last.select("file_name", key, "last.change", "last.changed_columns")
