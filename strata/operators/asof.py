"""Attach to each fact the version of its entity that was valid at that time.

Versions may overlap, as later loads can re-stamp old ones.  So the history is first
cut into spans in which one version wins, and facts and spans are then merged in time
order: a fact takes the last span that began before it.  Both steps are joins and
windows by key.  A key with very many facts is dealt over several slices, each with a
copy of that key's few spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.scd2 import LOWER, Audit


def version_spans(history: DataFrame, key: str, columns: Sequence[str], audit: Audit = LOWER) -> DataFrame:
    """``_key``, ``_at`` and ``_version``: from each moment at which a version of a key
    starts or ends, the valid one with the greatest ``created_by``, then the latest
    ingest time, or null.  ``_version`` holds it as a struct ``row`` of ``columns``."""
    rank = F.struct(F.col(audit.created_by).alias("v"), F.col(audit.etl_datetime).alias("t"), F.struct(*columns).alias("row"))
    start, end = F.col(audit.etl_datetime), F.col(audit.deactivated_date)
    rows = history.where(F.col(key).isNotNull() & start.isNotNull() & (end.isNull() | (end > start)))
    rows = rows.select(F.col(key).alias("_key"), start.alias("_from"), end.alias("_to"), rank.alias("_rank"))
    moments = rows.select("_key", F.explode(F.array("_from", "_to")).alias("_at")).where("_at IS NOT NULL").distinct()
    valid = rows.withColumnRenamed("_key", "_of")
    inside = (F.col("_key") == F.col("_of")) & (F.col("_from") <= F.col("_at")) & (F.col("_to").isNull() | (F.col("_to") > F.col("_at")))
    return moments.join(valid, inside, "left").groupBy("_key", "_at").agg(F.max("_rank").alias("_version"))


def attach_versions(
    facts: DataFrame, history: DataFrame, key: str, time: str, columns: Sequence[str], audit: Audit = LOWER, slice_rows: int = 1_000_000
) -> DataFrame:
    """Every row of ``facts`` with the ``columns`` of the version valid at ``time``.

    A version is valid from its ingest time until before its deactivation; the current
    flag is ignored.  Facts without key, time or valid version get nulls.  Rows are never
    dropped or repeated.  ``columns`` must not be among those of ``facts``."""
    matched = F.col(key).isNotNull() & F.col(time).isNotNull()
    known = facts.where(matched).select(F.struct(*facts.columns).alias("_fact"), F.col(key).alias("_key"), F.col(time).alias("_at"), F.monotonically_increasing_id().alias("_nth"))
    busy = known.groupBy("_key").agg(F.ceil(F.count("*") / slice_rows).alias("_slices")).where("_slices > 1")
    one = F.coalesce("_slices", F.lit(1))
    known = known.join(busy, "_key", "left").withColumn("_slice", F.pmod("_nth", one))
    spans = version_spans(history, key, columns, audit).join(busy, "_key", "left")
    spans = spans.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), one - 1)))

    # A span counts for facts of its own first moment, so it is sorted before them.
    both = known.select("_key", "_slice", "_at", F.lit(1).alias("_kind"), "_fact").unionByName(
        spans.select("_key", "_slice", "_at", F.lit(0).alias("_kind"), F.struct("_version").alias("_span")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_span", F.last("_span", ignorenulls=True).over(so_far)).where("_kind = 1")
    found = found.select("_fact.*", *[F.col(f"_span._version.row.`{c}`").alias(c) for c in columns])
    types = {f.name: f.dataType for f in history.schema.fields}
    rest = facts.where(~matched).select("*", *[F.lit(None).cast(types[c]).alias(c) for c in columns])
    return found.unionByName(rest)
