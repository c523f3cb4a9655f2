"""Completing a Type 2 history from deliveries that its merge passed over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.scd2 import LOWER, Audit


def backfill(history: DataFrame, delivered: DataFrame, key: str, column: str, audit: Audit = LOWER) -> DataFrame:
    """Fill ``column`` in stored versions where it is null, from delivered values.

    ``delivered`` has the key, ``column`` and the version; at most one row per key and
    version.  A stored version covers deliveries from its own version up to the key's next
    one, and takes the latest value it covers.  Rows without a key, rows that cover no
    value and all other columns stay as they are.

    Only distinct versions and deliveries meet in a key's window, so its length is bounded
    by the number of deliveries, however many rows the key has."""
    version = audit.created_by
    starts = history.where(F.col(key).isNotNull()).select(key, version).distinct()
    starts = starts.select(key, F.col(version).alias("_v"), F.col(version).alias("_start"), F.lit(None).cast(history.schema[column].dataType).alias("_value"))
    values = delivered.where(F.col(key).isNotNull() & F.col(column).isNotNull())
    values = values.select(key, F.col(version).alias("_v"), F.lit(None).cast("string").alias("_start"), F.col(column).alias("_value"))
    # A version stored at the moment of a delivery covers it, so it comes first.
    order = Window.partitionBy(key).orderBy(F.col("_v"), F.col("_start").asc_nulls_last())
    covered = starts.unionByName(values).withColumn("_start", F.last("_start", ignorenulls=True).over(order)).where("_value IS NOT NULL AND _start IS NOT NULL")
    latest = covered.groupBy(key, F.col("_start").alias(version)).agg(F.max_by("_value", "_v").alias("_value"))
    filled = history.join(latest, [key, version], "left").withColumn(column, F.coalesce(column, "_value"))
    return filled.select(history.columns)


def _agree(a: Column, b: Column, columns: list[str]) -> Column:
    """No column holds two unequal values; a null agrees with everything."""
    same = F.lit(True)
    for c in columns:
        same = same & F.coalesce(a[c] == b[c], F.lit(True))
    return same


def late_versions(history: DataFrame, delivered: DataFrame, key: str, run_ts: str, audit: Audit = LOWER) -> DataFrame:
    """Closed versions for late deliveries that the history lacks, in its columns.

    ``delivered`` has the history's value columns and the version; at most one row per key
    and version.  A row is late when its key has an open version newer than it.  In version
    order each late row becomes a version, closed at ``run_ts``, unless it agrees with a
    row of the key's newest version up to its own, earlier late rows included.

    Late rows meet their key's stored versions in one join, whose partial aggregate keeps
    one row for each late row; a key's late rows, at most one a delivery, are then folded."""
    version = audit.created_by
    columns = [c for c in history.columns if c != key and c not in set(audit.names)]
    opened = history.where((F.col(audit.is_current) == "Y") & F.col(key).isNotNull()).groupBy(key).agg(F.max(version).alias("_open"))
    late = delivered.join(opened, key).where(F.col("_open") > F.col(version)).select(key, F.col(version).alias("v"), F.struct(*columns).alias("row"))
    stored = history.select(key, F.col(version).alias("_at"), F.struct(*columns).alias("_stored"))
    at = F.struct(F.col("_at").alias("at"), _agree(F.col("_stored"), F.col("row"), columns).alias("same"))
    # The greatest version comes first in the comparison, then whether one of its rows agrees.
    placed = late.join(stored, key).groupBy(key, "v").agg(F.first("row").alias("row"), F.max(F.when(F.col("_at") <= F.col("v"), at)).alias("before"))
    ordered = placed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("v", "row", "before"))).alias("late"))

    def add(kept: Column, row: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        older = F.coalesce(last["v"] < row["before"]["at"], F.lit(False)) | last.isNull()
        newer = F.coalesce(last["v"] > row["before"]["at"], row["before"].isNull())
        known = (~newer | last.isNull()) & F.coalesce(row["before"]["same"], F.lit(False))
        known = known | (~older & _agree(last["row"], row["row"], columns))
        return F.when(known, kept).otherwise(F.concat(kept, F.array(row)))

    kept = F.aggregate("late", F.slice("late", 1, 0), add)
    rows = ordered.select(key, F.explode(kept).alias("late")).select(key, "late.row.*", F.col("late.v").alias(version))
    closed = F.date_trunc("second", F.lit(run_ts).cast("timestamp"))
    return rows.withColumns({audit.is_current: F.lit("N"), audit.etl_datetime: closed, audit.deactivated_date: closed}).select(history.columns)
