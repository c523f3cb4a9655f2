"""Warehouse types and additive schema evolution.

Target tables only grow: columns are appended, never dropped, renamed or
retyped.  A batch column counts once some row holds a value in it, so a column
that is null throughout a batch neither creates nor types anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import blank_to_null, round_half_even


def warehouse_type(dt: T.DataType) -> str:
    """Warehouse type of a source column: text and JSON -> string, integers
    and (rounded) floats -> bigint, booleans -> boolean, times -> timestamp."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return "bigint"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return "string"


def to_warehouse(c: Column, dt: T.DataType) -> Column:
    """Convert a typed source value to its warehouse representation."""
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return round_half_even(c.cast("double"))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
        return blank_to_null(F.to_json(c))
    if isinstance(dt, T.StringType):
        return blank_to_null(c)
    return c


def as_text(c: Column, dt: T.DataType) -> Column:
    """All-text rendering for staged files; null (and NaN) become ``''``."""
    return F.coalesce(to_warehouse(c, dt).cast("string"), F.lit(""))


def evolve(target: Sequence[tuple[str, str]], first_seen: Sequence[tuple[str, str]]) -> list[dict]:
    """Reconciled column list: target columns keep position and type, new ones
    are appended in order of first appearance.  Names never repeat."""
    out = [
        {"ordinal": i + 1, "column_name": n, "data_type": t, "is_new": False} for i, (n, t) in enumerate(target)
    ]
    have = {n for n, _ in target}
    for n, t in first_seen:
        if n not in have:
            have.add(n)
            out.append({"ordinal": len(out) + 1, "column_name": n, "data_type": t, "is_new": True})
    return out


def type_conflicts(target: dict[str, str], incoming: dict[str, str]) -> list[str]:
    """Columns whose incoming warehouse type differs from the target's."""
    return [c for c, t in incoming.items() if c in target and target[c] != t]


def cast_text(c: Column, data_type: str) -> Column:
    """Cast staged text to a warehouse type; a value that does not cast is null."""
    if data_type == "timestamp":
        return F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    if data_type == "string":
        return c
    return c.try_cast(data_type)
