"""Record transforms of a job spec: email domain, column drops, per-batch
de-duplication, rounding, blank handling and the audit stamp.

A *batch* is one delivered file.  Several batches travel in one DataFrame and
are told apart by a batch column (``file_id``), so de-duplication and checks
always group by it and never merge rows across files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import blank_to_null, email_domain, round_half_even

TRANSFORM_TYPES = ("extract_domain_from_email", "drop_column", "remove_duplicates")


def extract_email_domain(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Add (or overwrite) ``output_column`` with the domain of ``input_column``."""
    return df.withColumn(output_column, email_domain(input_column))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns; names match exactly and a missing one is an error.

    Spark's ``drop`` silently ignores unknown and differently-cased names, which
    would let personal data survive a typo, so names are checked first.
    """
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}; present: {df.columns}")
    return df.select([F.col(f"`{c}`") for c in df.columns if c not in set(columns)])


def remove_duplicates(df: DataFrame, batch_columns: Sequence[str] = ()) -> DataFrame:
    """Whole-row distinct.  Rows of different batches never merge because the
    batch columns take part in the comparison.  Nulls equal nulls and NaN
    equals NaN, as Spark's grouping normalises both."""
    missing = [c for c in batch_columns if c not in df.columns]
    if missing:
        raise ValueError(f"batch columns {missing} are missing")
    return df.dropDuplicates()


def apply_transformations(
    df: DataFrame, transformations: Sequence[dict], batch_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Apply a spec's transformation list in order, as one lazy plan.

    Each item is a mapping with ``type`` and its arguments, as in the job spec.
    Unknown types are rejected before anything runs.
    """
    for t in transformations:
        if t.get("type") not in TRANSFORM_TYPES:
            raise ValueError(f"unknown transformation {t.get('type')!r}")
    for t in transformations:
        kind = t["type"]
        if kind == "extract_domain_from_email":
            df = extract_email_domain(df, t["input_column"], t["output_column"])
        elif kind == "drop_column":
            df = drop_columns(df, list(t["drop_columns"] or []))
        else:
            df = remove_duplicates(df, batch_columns)
    return df


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_blanks(df: DataFrame) -> DataFrame:
    """Empty text becomes null in every top-level string column."""
    strings = set(string_columns(df))
    return df.select(
        [
            (blank_to_null(F.col(f"`{c}`")).alias(c) if c in strings else F.col(f"`{c}`"))
            for c in df.columns
        ]
    )


def round_floats(df: DataFrame) -> DataFrame:
    """Round every double column half to even into a ``bigint``; NaN -> null."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(round_half_even(c).alias(f.name))
        else:
            out.append(c)
    return df.select(out)


def add_audit_columns(
    df: DataFrame,
    version: Column | str,
    batch_ts: Column | str,
    names: Sequence[str] = ("is_current", "etl_datetime", "created_by", "deactivated_date"),
) -> DataFrame:
    """Append the four audit columns (replacing same-named ones), in this order:
    current flag ``'Y'``, ingest time truncated to whole seconds, the batch
    version and an empty deactivation time."""
    is_current, etl_datetime, created_by, deactivated_date = names
    version = F.col(version) if isinstance(version, str) else version
    ts = F.col(batch_ts) if isinstance(batch_ts, str) else batch_ts
    audit = [
        F.lit("Y").alias(is_current),
        F.date_trunc("second", ts.cast("timestamp")).alias(etl_datetime),
        version.cast("string").alias(created_by),
        F.lit(None).cast("timestamp").alias(deactivated_date),
    ]
    lowered = {n.lower() for n in names}
    keep = [F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered]
    return df.select(keep + audit)
