"""Declared expectations on the values of delivered batches, tested in one scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """Rows with a value in every one of ``columns`` must fulfil ``holds``.

    Without ``holds``, no two rows of a batch may agree in ``columns``."""

    name: str
    columns: tuple[str, ...]
    holds: Column | None = None


def real_date(year: Column, month: Column, day: Column) -> Column:
    """Whether the parts form a date of the Gregorian calendar, years 1 to 9999."""
    last = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(year.between(1, 9999) & month.between(1, 12), day.between(1, last)).otherwise(False)


def expectation_report(records: DataFrame, batches: DataFrame, batch: str, expectations: Sequence[Expectation]) -> DataFrame:
    """One row per batch and expectation: rows ``checked`` and ``unexpected``, ``passed``.

    ``batches`` lists every batch to report, also those without rows.  Rows are counted
    as delivered, repeats included; a null is neither expected nor unexpected.

    The records are counted by batch and by the columns that must be unique, which shows
    the repeats; these counts are added up by batch.  So one scan serves all expectations,
    and a value that fills a batch is one row per task after the first count."""
    unique = [e for e in expectations if e.holds is None]
    if len(unique) > 1:
        raise ValueError("one report can test one uniqueness expectation")
    keys = list(unique[0].columns) if unique else []
    given = {e.name: F.forall(F.array(*[F.col(c).isNotNull() for c in e.columns]), lambda there: there) for e in expectations}
    tested = [e for e in expectations if e.holds is not None]
    sums = [F.count_if(given[e.name]).alias(f"checked_{e.name}") for e in tested]
    sums += [F.count_if(given[e.name] & ~F.coalesce(e.holds, F.lit(False))).alias(f"unexpected_{e.name}") for e in tested]
    counts = records.groupBy(batch, *keys).agg(F.count("*").alias("_rows"), *sums)
    totals = [F.sum(f"{kind}_{e.name}").alias(f"{kind}_{e.name}") for e in tested for kind in ("checked", "unexpected")]
    for e in unique:
        totals.append(F.sum(F.when(given[e.name], F.col("_rows"))).alias(f"checked_{e.name}"))
        totals.append(F.sum(F.when(given[e.name] & (F.col("_rows") > 1), F.col("_rows"))).alias(f"unexpected_{e.name}"))
    each = F.array(*[F.struct(F.lit(e.name).alias("expectation"), *[F.coalesce(f"{kind}_{e.name}", F.lit(0)).cast("long").alias(kind) for kind in ("checked", "unexpected")]) for e in expectations])
    report = batches.select(batch).distinct().join(counts.groupBy(batch).agg(*totals), batch, "left").select(batch, F.inline(each))
    return report.withColumn("passed", F.col("unexpected") == 0)


def personal_data_leaks(records: DataFrame, batch: str, kept: dict[str, Column], personal: Sequence[str]) -> DataFrame:
    """Kept columns that contain a row's own personal value, with the number of such rows.

    ``kept`` maps the names to report to text columns.  Letter case and spaces around a
    personal value do not matter; null and empty ones never leak.  One row per batch,
    kept and personal column with a leak.  The result holds counts and names only."""
    searched = {c: F.lower(F.trim(c)) for c in personal}
    pairs = [(name, c) for name in kept for c in personal]
    leaks = [F.count_if((searched[c] != "") & F.contains(F.lower(kept[name]), searched[c])) for name, c in pairs]
    counts = records.groupBy(batch).agg(*[count.alias(f"_{at}") for at, count in enumerate(leaks)])
    each = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(c).alias("personal_column"), F.col(f"_{at}").alias("leaking_rows")) for at, (name, c) in enumerate(pairs)])
    return counts.select(batch, F.inline(each)).where("leaking_rows > 0")
