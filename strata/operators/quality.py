"""Data-quality checks per batch.

Checks never stop a load; they produce a report.  Null and duplicate checks
share one pass: rows are first grouped by batch and all columns (a partial,
map-side aggregate, so a hot key or a repeated row costs no skew), then the
group counts are summed per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_TYPES = ("check_column_null", "check_duplicate")


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def row_groups(df: DataFrame, batch: str = "file_id") -> DataFrame:
    """Distinct rows per batch with their multiplicity ``_n`` (nulls and NaN equal)."""
    return df.groupBy([_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))


def batch_check_counts(
    df: DataFrame,
    checks: Sequence[dict],
    batch: str = "file_id",
    extra: Sequence[Column] = (),
    distinct_input: bool = False,
) -> DataFrame:
    """Per batch: ``rows``, ``distinct_rows``, one null count per null check and
    any ``extra`` aggregates over the distinct rows (one pass for all).

    ``distinct_input=True`` says the rows are already distinct per batch, so
    they are counted directly instead of being grouped by every column first.
    """
    for chk in checks:
        if chk.get("type") not in CHECK_TYPES:
            raise ValueError(f"unknown check {chk.get('type')!r}")
    if distinct_input:
        groups = df.withColumn("_n", F.lit(1).cast("long"))
    else:
        groups = row_groups(df, batch)
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for i, chk in enumerate(checks):
        if chk["type"] == "check_column_null":
            col = chk["input_column"]
            if col not in df.columns:
                raise ValueError(f"check column {col!r} is missing")
            aggs.append(F.sum(F.when(_q(col).isNull(), F.col("_n")).otherwise(0)).alias(f"_null_{i}"))
    return groups.groupBy(batch).agg(*aggs, *extra)


def distinct_check_counts(df: DataFrame, checks: Sequence[dict], batch: str = "file_id") -> DataFrame:
    """What :func:`batch_check_counts` gives the checks for the distinct rows of ``df``.

    Distinct rows hold no duplicate, so only rows that fail a null check have to be told
    apart; all others of a batch are one group and hardly add to the shuffle."""
    for chk in checks:
        if chk.get("type") not in CHECK_TYPES:
            raise ValueError(f"unknown check {chk.get('type')!r}")
    nulls = {i: chk["input_column"] for i, chk in enumerate(checks) if chk["type"] == "check_column_null"}
    for col in nulls.values():
        if col not in df.columns:
            raise ValueError(f"check column {col!r} is missing")
    failing = F.lit(False)
    for col in nulls.values():
        failing = failing | _q(col).isNull()
    groups = df.groupBy(batch, F.when(failing, F.struct([_q(c) for c in df.columns])).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    violations = [F.count_if(F.col("_row").isNotNull() & F.col("_row")[col].isNull()).alias(f"_null_{i}") for i, col in nulls.items()]
    return groups.groupBy(batch).agg(F.count(F.lit(1)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), *violations)


def quality_report(
    df: DataFrame,
    checks: Sequence[dict],
    batches: DataFrame,
    batch: str = "file_id",
    version: str = "created_by",
    once: bool = False,
) -> DataFrame:
    """One row per (batch, check) in spec order.

    ``batches`` lists every batch (with its ``version`` column) so that batches
    without rows still report zero violations.  Columns: batch id, version,
    check_name, column_name, violations, passed.  ``once`` counts equal rows of a
    batch as one row.
    """
    counts = distinct_check_counts(df, checks, batch) if once else batch_check_counts(df, checks, batch)
    return report_from_counts(df.sparkSession, counts, checks, batches, batch, version)


def report_from_counts(
    spark, counts: DataFrame, checks: Sequence[dict], batches: DataFrame, batch: str = "file_id", version: str = "created_by"
) -> DataFrame:
    """The quality report from :func:`batch_check_counts` output."""
    entries = []
    for i, chk in enumerate(checks):
        if chk["type"] == "check_column_null":
            v = F.coalesce(F.col(f"_null_{i}"), F.lit(0))
            name = F.lit(chk["input_column"])
        else:
            v = F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0))
            name = F.lit(None).cast("string")
        entries.append(
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(chk["type"]).alias("check_name"),
                name.alias("column_name"),
                v.cast("long").alias("violations"),
            )
        )
    if not entries:
        schema = T.StructType(
            [
                T.StructField(batch, T.LongType()),
                T.StructField(version, T.StringType()),
                T.StructField("check_name", T.StringType()),
                T.StructField("column_name", T.StringType()),
                T.StructField("violations", T.LongType()),
                T.StructField("passed", T.BooleanType()),
            ]
        )
        return spark.createDataFrame([], schema)
    joined = batches.select(batch, version).join(counts, batch, "left")
    out = joined.select(batch, version, F.explode(F.array(*entries)).alias("e"))
    return out.select(
        batch,
        version,
        F.col("e.check_name").alias("check_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.violations").alias("violations"),
        (F.col("e.violations") == 0).alias("passed"),
    )


def null_counts(df: DataFrame, column: str, batches: DataFrame, batch: str = "file_id") -> DataFrame:
    """Per batch (all listed batches): rows whose ``column`` is null."""
    counts = df.groupBy(batch).agg(F.count_if(_q(column).isNull()).alias("null_keys"))
    return (
        batches.select(batch)
        .join(counts, batch, "left")
        .select(batch, F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"))
        .withColumn("passed", F.col("null_keys") == 0)
    )


def duplicate_counts(df: DataFrame, batches: DataFrame, batch: str = "file_id") -> DataFrame:
    """Per batch (all listed batches): rows minus distinct rows."""
    groups = row_groups(df, batch)
    counts = groups.groupBy(batch).agg(F.sum(F.col("_n") - 1).alias("duplicate_rows"))
    return (
        batches.select(batch)
        .join(counts, batch, "left")
        .select(batch, F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"))
        .withColumn("passed", F.col("duplicate_rows") == 0)
    )
