"""Declarative job specs.

A spec is a mapping with the keys ``job_name``, ``job_type``, ``source`` (path
prefix of the feed), ``type`` (format), ``key_column``, ``target``,
``target_db``, ``target_connection_id``, ``transformation`` (ordered list) and
``data_quality`` (list).  Specs are configuration, so one spec row may be
brought to the driver; the validation report over many specs stays a
DataFrame query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from strata.operators.quality import CHECK_TYPES
from strata.operators.transforms import TRANSFORM_TYPES

JOB_TYPES = ("raw_to_staging",)
FORMATS = ("jsonlines",)
DATABASES = ("postgres",)


def _plain(v):
    if isinstance(v, Row):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def load_spec(job_specs: DataFrame, job_name: str) -> dict:
    """The first spec row named ``job_name`` (ordered by target) as a mapping."""
    rows = job_specs.where(F.col("job_name") == job_name).orderBy("target").limit(1).collect()
    if not rows:
        raise KeyError(f"no job spec named {job_name!r}")
    return _plain(rows[0])


def spec_problems(spec: dict, feed_columns: Iterable[str] | None = None) -> list[tuple[str, str]]:
    """Problems that make a run unsafe or impossible, as (problem, detail)."""
    out = []
    if spec.get("job_type") not in JOB_TYPES:
        out.append(("unknown_job_type", str(spec.get("job_type"))))
    if spec.get("type") not in FORMATS:
        out.append(("unknown_format", str(spec.get("type"))))
    if spec.get("target_db") not in DATABASES:
        out.append(("unknown_database", str(spec.get("target_db"))))
    key = spec.get("key_column")
    if key is None or not str(key).strip():
        out.append(("missing_key", str(key)))
    cols = set(feed_columns) if feed_columns is not None else None
    for t in spec.get("transformation") or []:
        if t.get("type") not in TRANSFORM_TYPES:
            out.append(("unknown_transform", str(t.get("type"))))
        if cols is not None:
            names = [t.get("input_column")] + list(t.get("drop_columns") or [])
            out.extend(("missing_column", n) for n in names if n is not None and n not in cols)
    for q in spec.get("data_quality") or []:
        if q.get("type") not in CHECK_TYPES:
            out.append(("unknown_check", str(q.get("type"))))
        if cols is not None and q.get("input_column") is not None and q["input_column"] not in cols:
            out.append(("missing_column", q["input_column"]))
    return out


def validate_spec(spec: dict, feed_columns: Iterable[str] | None = None) -> dict:
    """Raise before any data is read when the spec has a problem."""
    problems = spec_problems(spec, feed_columns)
    if problems:
        raise ValueError(f"job spec {spec.get('job_name')!r} is invalid: {problems}")
    return spec


def numbered(job_specs: DataFrame) -> DataFrame:
    """Specs with ``spec_no``, their 1-based position by job name, then target.

    Job specs are a handful of configuration rows, so one ordered window is fine.
    """
    w = F.row_number().over(Window.orderBy("job_name", "target", "source", "type", "key_column"))
    return job_specs.withColumn("spec_no", w.cast("int"))


def validation_report(job_specs: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """One row per (spec row, problem) over every spec.

    ``feed_columns`` lists ``(source, column)``: the columns each feed offers.
    ``spec_no`` is the 1-based position by job name, then target.  A spec is
    matched to a feed by its ``source`` prefix.  Names compare exactly.
    """
    specs = numbered(job_specs)
    prob = []

    def simple(cond, name, detail):
        return specs.where(cond).select("spec_no", "job_name", F.lit(name).alias("problem"), detail.cast("string").alias("detail"))

    prob.append(simple(~F.col("job_type").isin(*JOB_TYPES) | F.col("job_type").isNull(), "unknown_job_type", F.col("job_type")))
    prob.append(simple(~F.col("type").isin(*FORMATS) | F.col("type").isNull(), "unknown_format", F.col("type")))
    prob.append(simple(~F.col("target_db").isin(*DATABASES) | F.col("target_db").isNull(), "unknown_database", F.col("target_db")))
    prob.append(
        simple(F.col("key_column").isNull() | (F.trim("key_column") == ""), "missing_key", F.coalesce("key_column", F.lit("")))
    )
    tr = specs.select("spec_no", "job_name", "source", F.explode("transformation").alias("t"))
    prob.append(
        tr.where(~F.col("t.type").isin(*TRANSFORM_TYPES) | F.col("t.type").isNull()).select(
            "spec_no", "job_name", F.lit("unknown_transform").alias("problem"), F.col("t.type").alias("detail")
        )
    )
    dq = specs.select("spec_no", "job_name", "source", F.explode("data_quality").alias("q"))
    prob.append(
        dq.where(~F.col("q.type").isin(*CHECK_TYPES) | F.col("q.type").isNull()).select(
            "spec_no", "job_name", F.lit("unknown_check").alias("problem"), F.col("q.type").alias("detail")
        )
    )
    named = (
        tr.select("spec_no", "job_name", "source", F.explode(F.concat(F.array("t.input_column"), F.coalesce("t.drop_columns", F.array().cast("array<string>")))).alias("column"))
        .unionByName(dq.select("spec_no", "job_name", "source", F.col("q.input_column").alias("column")))
        .where(F.col("column").isNotNull())
        .distinct()
    )
    have = feed_columns.select(F.col("source").alias("_src"), F.col("column").alias("_col"))
    missing = named.join(have, (named["source"] == have["_src"]) & (named["column"] == have["_col"]), "left_anti")
    prob.append(missing.select("spec_no", "job_name", F.lit("missing_column").alias("problem"), F.col("column").alias("detail")))
    dup_w = Window.partitionBy("job_name").orderBy("spec_no")
    prob.append(
        specs.withColumn("_k", F.row_number().over(dup_w))
        .where(F.col("_k") > 1)
        .select("spec_no", "job_name", F.lit("duplicate_spec").alias("problem"), F.col("job_name").alias("detail"))
    )
    out = prob[0]
    for p in prob[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["spec_no", "problem", "detail"])
