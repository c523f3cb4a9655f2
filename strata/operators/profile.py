"""Profiles and anomaly reports over delivered records, per batch.

All of them are grouped aggregates; distinct counts pre-aggregate the
(batch, column, value) triples so that a hot value costs no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import email_domain


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def column_profile(df: DataFrame, batch: str, columns: Sequence[str]) -> DataFrame:
    """One row per (batch, column): rows, nulls, blanks, NaN, distinct non-null
    values (NaN is one value, structs compare whole) and longest text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c in columns:
        dt = types[c]
        is_str = isinstance(dt, T.StringType)
        is_float = isinstance(dt, (T.DoubleType, T.FloatType))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                _q(c).isNull().alias("is_null"),
                (_q(c).eqNullSafe("") if is_str else F.lit(False)).alias("is_blank"),
                (F.isnan(_q(c)) if is_float else F.lit(False)).alias("is_nan"),
                (F.length(_q(c)) if is_str else F.lit(None).cast("int")).alias("len"),
                # Values are compared through a canonical text form so that all
                # columns fit one array; JSON keeps structs whole, and adding zero
                # gives 0.0 and -0.0 one form.
                (
                    F.to_json(_q(c))
                    if isinstance(dt, (T.StructType, T.ArrayType, T.MapType))
                    else (_q(c) + F.lit(0.0) if is_float else _q(c)).cast("string")
                ).alias("value"),
            )
        )
    cells = df.select(_q(batch).alias(batch), F.explode(F.array(*entries)).alias("e")).select(batch, "e.*")
    per_value = cells.groupBy(batch, "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("is_null").cast("long")).alias("nulls"),
        F.sum(F.col("is_blank").cast("long")).alias("blanks"),
        F.sum(F.col("is_nan").cast("long")).alias("nans"),
        F.max("len").alias("len"),
    )
    return per_value.groupBy(batch, "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.sum("blanks").alias("blanks"),
        F.sum("nans").alias("nans"),
        F.count("value").alias("distinct_values"),
        F.max("len").cast("int").alias("max_length"),
    )


EMAIL_KINDS = ("null", "empty", "no_at", "multiple_at", "ends_with_at", "space", "upper_case", "ok")


def email_kind(address: Column) -> Column:
    """The first formatting problem of an address, or 'ok'."""
    ats = F.size(F.split(address, "@", -1)) - 1
    return (
        F.when(address.isNull(), "null")
        .when(address == "", "empty")
        .when(ats == 0, "no_at")
        .when(ats >= 2, "multiple_at")
        .when(address.endswith("@"), "ends_with_at")
        .when(address != F.regexp_replace(address, r"^\s+|\s+$", ""), "space")
        .when(address != F.lower(address), "upper_case")
        .otherwise("ok")
    )


def email_format_issues(df: DataFrame, batch: str, column: str) -> DataFrame:
    return df.groupBy(_q(batch).alias(batch), email_kind(_q(column)).alias("kind")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def overlength_values(df: DataFrame, keep: Sequence[str], limit: int = 1000) -> DataFrame:
    """One row per (row, string column) whose text exceeds ``limit`` characters."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df.select(*[_q(k) for k in keep], F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("int").alias("length")).limit(0)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(_q(c)).alias("length")) for c in strings])
    long_rows = df.where(F.greatest(*[F.coalesce(F.length(_q(c)), F.lit(0)) for c in strings]) > limit) if len(strings) > 1 else df.where(F.length(_q(strings[0])) > limit)
    return (
        long_rows.select(*[_q(k) for k in keep], F.explode(cells).alias("e"))
        .where(F.col("e.length") > limit)
        .select(*[_q(k) for k in keep], "e.column_name", F.col("e.length").cast("int").alias("length"))
    )


def key_conflicts(prepared: DataFrame, batch: str, key: str) -> DataFrame:
    """(batch, non-null key) pairs with two or more distinct prepared rows."""
    return (
        prepared.where(_q(key).isNotNull())
        .groupBy(batch, key)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def surrogate_key_changes(df: DataFrame, batch: str, key: str, sk: str) -> DataFrame:
    """Business keys delivered with two or more distinct surrogate keys."""
    pairs = df.where(_q(key).isNotNull() & _q(sk).isNotNull()).groupBy(_q(key).alias("k"), _q(sk).alias("sk")).agg(
        F.collect_set(_q(batch)).alias("files")
    )
    # files per (key, sk) are bounded by the number of batches.
    return (
        pairs.groupBy("k")
        .agg(F.array_sort(F.collect_list("sk")).alias("sks"), F.array_distinct(F.flatten(F.collect_list("files"))).alias("f"))
        .where(F.size("sks") >= 2)
        .select(F.col("k").alias(key.lower()), "sks", F.size("f").cast("long").alias("files"))
    )


def key_variants(df: DataFrame, key: str) -> DataFrame:
    """Keys distinct as delivered but equal after trimming and upper-casing."""
    per_raw = df.where(_q(key).isNotNull()).groupBy(_q(key).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    norm = F.upper(F.regexp_replace("raw", r"^\s+|\s+$", ""))
    return (
        per_raw.groupBy(norm.alias("norm_key"))
        .agg(F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("n").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def with_domain(df: DataFrame, address: str, out: str) -> DataFrame:
    return df.withColumn(out, email_domain(_q(address)))
