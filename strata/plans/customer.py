"""The customer raw-to-staging job and its steps.

One run of a spec:

1. validate the spec before any data is read;
2. select pending files (ledger anti join) under the spec's source prefix; of
   pending files sharing a version only the latest arrived is applied;
3. apply the spec's transformations per batch and report its quality checks;
4. stage every batch as all-text CSV with the audit columns;
5. reconcile the target schema (append new columns);
6. load the staged text, cast to warehouse types, set aside rows that cannot
   load (over-long text, failed casts, conflicting rows of one key) and replay
   the batches in version order into the history;
7. publish history and ledger together as one new snapshot.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import file_version
from strata.operators import scd2
from strata.operators.quality import batch_check_counts, report_from_counts
from strata.operators.schema import as_text, cast_text, evolve, to_warehouse, type_conflicts, warehouse_type
from strata.operators.transforms import apply_transformations
from strata.plans.spec import validate_spec
from strata.session import new_work_dir, work_root
from strata.sources import catalog
from strata.sources import csv as staged_csv
from strata.sources import ledger as ledger_src
from strata.sources import snapshots

log = logging.getLogger(__name__)

BATCH_ID = "file_id"
FILE_NAME = "file_name"
MAX_TEXT = 1000


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def transformed(records: DataFrame, spec: dict, dedupe: bool = True) -> DataFrame:
    """Records after the spec's transformations, per batch (``file_id``).

    ``dedupe=False`` leaves out the spec's de-duplication steps, for callers
    whose next step is invariant to repeated rows (the merge input below).
    The transforms are row-wise otherwise, so the distinct rows are the same.
    """
    steps = spec.get("transformation") or []
    if not dedupe:
        steps = [t for t in steps if t.get("type") != "remove_duplicates"]
    return apply_transformations(records, steps, batch_columns=(BATCH_ID, FILE_NAME))


def too_long(df: DataFrame, columns: Sequence[str], limit: int = MAX_TEXT) -> Column:
    """True when some string column holds more than ``limit`` characters."""
    strings = [f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)]
    if not strings:
        return F.lit(False)
    return F.coalesce(F.greatest(*[F.length(_q(c)) for c in strings]) > limit, F.lit(False)) if len(strings) > 1 else F.coalesce(F.length(_q(strings[0])) > limit, F.lit(False))


def first_too_long(df: DataFrame, columns: Sequence[str], limit: int = MAX_TEXT) -> Column:
    """Name of the first string column over ``limit`` characters, else null."""
    strings = [f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)]
    expr = F.lit(None).cast("string")
    for c in reversed(strings):
        expr = F.when(F.coalesce(F.length(_q(c)) > limit, F.lit(False)), F.lit(c)).otherwise(expr)
    return expr


def prepare(records: DataFrame, spec: dict, batch_cols: Sequence[str] = (BATCH_ID,), distinct: bool = True) -> DataFrame:
    """Warehouse-typed, de-duplicated batch rows ready for the merge.

    Per row: the spec's transformations, lower-case names, balances rounded
    half to even, integers as bigint, JSON objects as compact text, every
    ``''`` as null and ``created_by`` the file's version; then whole-row
    distinct per batch.  Adds ``_too_long``; see :func:`with_status`.
    """
    t = transformed(records, spec, dedupe=distinct)
    values = [f for f in t.schema.fields if f.name not in (BATCH_ID, FILE_NAME)]
    sel = [_q(c) for c in batch_cols] + [to_warehouse(_q(f.name), f.dataType).alias(f.name.lower()) for f in values]
    sel.append(file_version(FILE_NAME).alias("created_by"))
    prepared = t.select(sel)
    prepared = prepared.dropDuplicates() if distinct else prepared
    value_names = [f.name.lower() for f in values]
    return prepared.withColumn("_too_long", too_long(prepared, value_names))


def with_status(prepared: DataFrame, key: str, batch: str = BATCH_ID) -> DataFrame:
    """Add ``status``: 'too_long', else 'conflict' for every row of a non-null key
    with two or more distinct rows in its batch, else 'ok'."""
    counts = prepared.where(_q(key).isNotNull()).groupBy(batch, key).agg(F.count(F.lit(1)).alias("_rows"))
    j = prepared.join(counts, [batch, key], "left")
    status = (
        F.when(F.col("_too_long"), F.lit("too_long"))
        .when(F.coalesce(F.col("_rows"), F.lit(0)) >= 2, F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return j.withColumn("status", status).drop("_rows")


def ok_rows(prepared: DataFrame, key: str, batch: str = BATCH_ID) -> DataFrame:
    """Rows with status 'ok', in one partial aggregate and without joining back.

    A (batch, key) group has exactly one distinct row when its smallest and
    greatest rows are equal, so ``min`` and ``max`` of the row decide it; no
    prior ``distinct`` is needed and a hot key is combined map-side.  Null-key
    rows bypass the grouping and are only de-duplicated.
    """
    cols = [c for c in prepared.columns if c != "_too_long"]
    row = F.struct([_q(c) for c in cols])
    keyed = (
        prepared.where(_q(key).isNotNull())
        .groupBy(batch, key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.max("_too_long").alias("_tl"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")) & ~F.col("_tl"))
        .select("_lo.*")
    )
    nulls = prepared.where(_q(key).isNull() & ~F.col("_too_long")).select(cols).dropDuplicates()
    return keyed.unionByName(nulls)


def set_aside(prepared: DataFrame, key: str, quarantine: str, batch: str = BATCH_ID) -> DataFrame:
    """The rows of :func:`ok_rows`; the others go to the new folder ``quarantine``, each
    with its ``reason`` ('too_long' or 'conflict').

    The rows are written once.  Counting them by batch and key, which needs no sorting, finds
    the keys in doubt: those with several rows or with text that is too long.  Only the rows
    of these are compared and looked up again, and the others are not grouped at all."""
    spark = prepared.sparkSession
    path = new_work_dir(spark, "prepared-rows")
    prepared.write.parquet(path)
    prepared = spark.read.schema(prepared.schema).parquet(path)
    keyed, columns = prepared.where(_q(key).isNotNull()), [c for c in prepared.columns if c != "_too_long"]
    doubtful = keyed.groupBy(batch, key).agg(F.count(F.lit(1)).alias("_rows"), F.max("_too_long").alias("_long"))
    path = new_work_dir(spark, "doubtful-keys")
    doubtful.where((F.col("_rows") > 1) | F.col("_long")).select(batch, key).write.parquet(path)
    doubtful = spark.read.schema(doubtful.select(batch, key).schema).parquet(path)
    clear = keyed.join(doubtful, [batch, key], "left_anti").select(columns)
    prepared = keyed.join(doubtful, [batch, key], "left_semi").select(prepared.columns).unionByName(prepared.where(_q(key).isNull()))
    row = F.struct([_q(c) for c in columns])
    # Rows without a key do not conflict: each distinct one is a group of its own.
    alone = F.when(_q(key).isNull(), row).alias("_alone")
    judged = prepared.groupBy(batch, key, alone).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.max("_too_long").alias("_long"))
    judged = judged.select("_lo.*", "_long", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"))
    path = new_work_dir(spark, "judged-keys")
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    failed = F.col("_long") | F.col("_conflict")
    keys = judged.where(failed & _q(key).isNotNull()).select(batch, key)
    rejected = prepared.join(keys, [batch, key], "left_semi").select(prepared.columns).dropDuplicates()
    rejected = rejected.unionByName(judged.where(failed & _q(key).isNull()).drop("_conflict").withColumnRenamed("_long", "_too_long"))
    reason = F.when(F.col("_too_long"), "too_long").otherwise("conflict").alias("reason")
    rejected.select([_q(c) for c in columns] + [reason]).write.parquet(quarantine)
    return clear.unionByName(judged.where(~failed).select(columns))


def batch_files(delivery_files: DataFrame, processed_files: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """(pending files under ``source``, the ones applied: latest per version)."""
    listing = delivery_files.where(F.concat("source_dir", "file_name").startswith(source))
    pending = ledger_src.with_version(ledger_src.pending_files(listing, processed_files))
    return pending, ledger_src.latest_per_version(pending)


def _listed(files: DataFrame, column: str) -> list:
    """The values of ``column``, one for each file of a run."""
    return [r[0] for r in files.where(F.col(column).isNotNull()).select(column).distinct().collect()]


def stage_rows(t: DataFrame, versions: DataFrame, run_ts) -> DataFrame:
    """All-text staged rows: values rendered as text, null as '', then the
    audit columns; ``batch`` names the staged output (the version)."""
    ts = F.lit(run_ts).cast("timestamp") if not isinstance(run_ts, Column) else run_ts
    j = t.join(versions.select(BATCH_ID, "version"), BATCH_ID)
    values = [f for f in t.schema.fields if f.name not in (BATCH_ID, FILE_NAME)]
    return j.select(
        [F.col("version").alias("batch")]
        + [as_text(_q(f.name), f.dataType).alias(f.name) for f in values]
        + [
            F.lit("Y").alias("IS_CURRENT"),
            F.date_format(F.date_trunc("second", ts), "yyyy-MM-dd HH:mm:ss").alias("ETL_DATETIME"),
            F.col("version").alias("CREATED_BY"),
            F.lit("").alias("DEACTIVATED_DATE"),
        ]
    )


def source_types(t: DataFrame) -> dict[str, str]:
    """Warehouse type of every transformed value column, lower-case names."""
    return {
        f.name.lower(): warehouse_type(f.dataType) for f in t.schema.fields if f.name not in (BATCH_ID, FILE_NAME)
    }


def reconciled_columns(history: DataFrame, t: DataFrame, versions: DataFrame, profile: DataFrame | None = None) -> list[dict]:
    """Target columns after adding what the batches bring.

    A batch column counts once some row of the batches holds a value in it; new
    columns follow in order of first appearance by version, then source order.
    """
    target = [(f.name, f.dataType.simpleString()) for f in history.schema.fields]
    types = source_types(t)
    values = [f.name for f in t.schema.fields if f.name not in (BATCH_ID, FILE_NAME)]
    new = [c for c in values if c.lower() not in {n for n, _ in target}]
    first_seen = []
    if new and profile is not None:
        # Presence per batch was computed with the quality counts.
        j = profile.join(versions.select(BATCH_ID, "version"), BATCH_ID)
        idx = {c: values.index(c) for c in new}
        agg = j.agg(*[F.min(F.when(F.col(f"_has_{idx[c]}"), F.col("version"))).alias(c) for c in new]).first()
        seen = [(agg[c], i, c) for i, c in enumerate(new) if agg[c] is not None]
        first_seen = [(c.lower(), types[c.lower()]) for _, _, c in sorted(seen)]
    elif new:
        j = t.join(versions.select(BATCH_ID, "version"), BATCH_ID)
        agg = j.agg(*[F.min(F.when(_q(c).isNotNull(), F.col("version"))).alias(c) for c in new]).first()
        seen = [(agg[c], i, c) for i, c in enumerate(new) if agg[c] is not None]
        first_seen = [(c.lower(), types[c.lower()]) for _, _, c in sorted(seen)]
    conflicts = type_conflicts(dict(target), {k: v for k, v in types.items() if k in dict(target)})
    if conflicts:
        raise ValueError(f"incoming types conflict with the target for {conflicts}")
    return evolve(target, first_seen)


def load_staged(staged_text: DataFrame, columns: list[dict], key: str, distinct: bool = True) -> DataFrame:
    """Cast staged text to the target types ('' is null) and mark rows that
    cannot load.  Returns prepared rows (``file_id`` kept when present)."""
    types = {c["column_name"]: c["data_type"] for c in columns}
    audit = set(scd2.LOWER.names)
    text_cols = {c.lower(): c for c in staged_text.columns}
    sel, failed = [], []
    for name, dt in types.items():
        if name in audit or name not in text_cols:
            continue
        text = _q(text_cols[name])
        src = F.when(text != F.lit(""), text)
        val = cast_text(src, dt)
        sel.append(val.alias(name))
        if dt != "string":
            failed.append(src.isNotNull() & val.isNull())
    keep = [c for c in ("file_id",) if c in staged_text.columns]
    batch_col = "batch" if "batch" in staged_text.columns else text_cols.get("created_by")
    strings = [n for n, dt in types.items() if n not in audit and n in text_cols and dt == "string"]
    bad = F.lit(False)
    for f in failed:
        bad = bad | f
    for c in strings:
        bad = bad | F.coalesce(F.length(_q(text_cols[c])) > MAX_TEXT, F.lit(False))
    # The flag is computed from the text in the same projection; a later
    # withColumn would resolve the upper-case text names to the cast columns.
    df = staged_text.select(
        [_q(c) for c in keep]
        + sel
        + [
            F.col(text_cols["created_by"]).alias("created_by"),
            F.col(batch_col).alias("_batch"),
            bad.alias("_too_long"),
        ]
    )
    return df.dropDuplicates() if distinct else df


def _publishable(history: DataFrame, columns: list[dict]) -> DataFrame:
    order = [c["column_name"] for c in columns]
    types = {c["column_name"]: c["data_type"] for c in columns}
    return history.select([(_q(c) if c in history.columns else F.lit(None).cast(types[c]).alias(c)) for c in order])


TEXT_AUDIT = ["IS_CURRENT", "ETL_DATETIME", "CREATED_BY", "DEACTIVATED_DATE"]


@dataclass
class Run:
    """State of one run of a spec between its steps."""

    spec: dict
    key: str
    run_ts: str
    base: DataFrame
    base_ledger: DataFrame
    pending: DataFrame
    applied: DataFrame
    transformed: DataFrame
    staged_root: str
    text_columns: list[str]
    seeded: bool = False
    distinct: bool = False
    columns: list[dict] | None = None
    profile: DataFrame | None = None


def open_run(
    spark: SparkSession,
    spec: dict,
    *,
    delivery_files: DataFrame,
    processed_files: DataFrame,
    records: DataFrame,
    history: DataFrame,
    run_ts: str,
    store: str,
    staging: str,
) -> Run | None:
    """Validate the spec and select this run's files; None when nothing is pending.

    ``history`` and ``processed_files`` seed the store when it has no committed
    snapshot yet; afterwards the store's newest snapshot is the state, and
    ``Run.base`` holds only its open rows.
    """
    validate_spec(spec, feed_columns=records.columns)
    # Closed versions never take part in a merge: a key without an open row
    # gets its batch row inserted whether or not it has closed rows.  So a
    # seeded store only reads its open rows.
    base = snapshots.read_live(spark, store)
    base_ledger = snapshots.read_part(spark, store, "ledger")
    seeded = base is not None
    if not seeded:
        base, base_ledger = history, processed_files
    pending, applied = batch_files(delivery_files, processed_files=base_ledger, source=spec["source"])
    pending = pending.cache()
    if pending.isEmpty():
        pending.unpersist()
        return None
    applied = applied.cache()
    # Named files, unlike a join with them, let the scan skip what other runs took.
    batch_records = records.where(F.col(BATCH_ID).isin(_listed(applied, BATCH_ID)))
    steps = spec.get("transformation") or []
    distinct = bool(steps) and steps[-1].get("type") == "remove_duplicates"
    if distinct:
        # The transforms are row-wise apart from de-duplication, so ending with
        # it means: map every row, then one distinct.  That distinct is computed
        # once and written, and staging and the checks both read it.
        work_root(spark)
        t = transformed(batch_records, spec, dedupe=False).dropDuplicates().checkpoint(eager=True)
    else:
        t = transformed(batch_records, spec)
    text_columns = [f.name for f in t.schema.fields if f.name not in (BATCH_ID, FILE_NAME)] + TEXT_AUDIT
    return Run(
        spec=spec,
        key=spec["key_column"].lower(),
        run_ts=run_ts,
        base=base,
        base_ledger=base_ledger,
        pending=pending,
        applied=applied,
        transformed=t,
        staged_root=f"{staging}/{spec['target']}",
        text_columns=text_columns,
        seeded=seeded,
        distinct=distinct,
    )


def profile_batches(run: Run) -> DataFrame:
    """One pass over the transformed batches: the quality counts and, per
    column, whether the batch holds a value there (for schema evolution).
    One row per batch, kept in memory for both uses."""
    if run.profile is None:
        values = [f.name for f in run.transformed.schema.fields if f.name not in (BATCH_ID, FILE_NAME)]
        present = [F.max(_q(c).isNotNull()).alias(f"_has_{i}") for i, c in enumerate(values)]
        run.profile = batch_check_counts(
            run.transformed, run.spec.get("data_quality") or [], BATCH_ID, extra=present, distinct_input=run.distinct
        ).cache()
    return run.profile


class QualityError(RuntimeError):
    """A data-quality check failed and the run was asked to stop on failures."""


def report_quality(run: Run, staging: str, on_failure: str = "log") -> DataFrame:
    """Run the spec's checks per batch, log failures and keep the report.

    ``on_failure="raise"`` stops the run before anything is staged when a
    check fails; by default failures are only reported.
    """
    if on_failure not in ("log", "raise"):
        raise ValueError(f"on_failure must be 'log' or 'raise', not {on_failure!r}")
    spark = run.transformed.sparkSession
    report = report_from_counts(
        spark,
        profile_batches(run),
        run.spec.get("data_quality") or [],
        run.applied.select(BATCH_ID, F.col("version").alias("created_by")),
    )
    path = f"{staging}/_quality/{run.spec['job_name']}/{uuid.uuid4().hex}"
    report.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    failed = written.where(~F.col("passed")).collect()
    for r in failed:
        log.warning("quality check %s failed for %s: %s violations", r["check_name"], r["created_by"], r["violations"])
    if failed and on_failure == "raise":
        raise QualityError(f"{len(failed)} quality checks failed; report at {path}")
    return written


def stage(run: Run) -> DataFrame:
    """Write every applied batch as staged text; returns the staged rows.

    A manifest next to the staged batches records the deliveries this step
    took (path, size, arrival) and the batch each one was staged as.  Files
    count as consumed only once the history that includes them is published
    (see :func:`publish`), so a failed load never loses a delivery.
    """
    rows = stage_rows(run.transformed, run.applied, run.run_ts)
    staged_csv.write_batches(rows, run.staged_root)
    manifest = ledger_src.ledger_entries(run.pending, 0, run.spec["job_name"], run.run_ts).drop("run_id")
    manifest = manifest.join(
        run.pending.select(ledger_src.file_path(run.pending).alias("file_path"), "version"), "file_path"
    ).join(run.applied.select("version", F.lit(True).alias("staged")), "version", "left")
    manifest.withColumn("staged", F.coalesce("staged", F.lit(False))).write.mode("errorifexists").parquet(
        f"{run.staged_root}_manifest/{uuid.uuid4().hex}"
    )
    return rows


def reconcile(run: Run) -> list[dict]:
    run.columns = reconciled_columns(run.base, run.transformed, run.applied, profile=profile_batches(run))
    return run.columns


def read_staged(spark: SparkSession, run: Run) -> DataFrame:
    """This run's staged batches, read back as text by header name."""
    staged = staged_csv.read_batches(spark, run.staged_root, run.text_columns)
    # Only the folders of these batches are listed and parsed, not those of earlier runs.
    return staged.where(F.col("batch").isin(_listed(run.applied, "version")))


def not_loaded(spark: SparkSession, run: Run) -> DataFrame:
    """This run's staged batches without those already marked as loaded."""
    staged, marks = read_staged(spark, run), f"{run.staged_root}_loaded"
    if not snapshots.exists(spark, marks):
        return staged
    # A batch staged again by a later run has another time, and so is loaded again.
    return staged.join(spark.read.parquet(marks), ["batch", "ETL_DATETIME"], "left_anti")


def mark_loaded(run: Run) -> None:
    """Mark the batches that this run staged as loaded, once its history is published."""
    stamp = F.date_format(F.date_trunc("second", F.lit(run.run_ts).cast("timestamp")), "yyyy-MM-dd HH:mm:ss")
    marks = run.applied.select(F.col("version").alias("batch"), stamp.alias("ETL_DATETIME"))
    marks.write.mode("append").parquet(f"{run.staged_root}_loaded")


def landing_rows(spark: SparkSession, run: Run) -> DataFrame:
    """The last of this run's staged batches as typed rows, as it reaches the landing table.

    Rows over the warehouse's limits are left out; :func:`load` quarantines them."""
    last = run.applied.agg(F.max("version")).first()[0]
    typed = load_staged(read_staged(spark, run).where(F.col("batch") == last), run.columns or reconcile(run), run.key, distinct=False)
    return typed.where(~F.col("_too_long")).drop("_too_long", "_batch")


def fill_tables(spark: SparkSession, run: Run, store: str, location: str) -> None:
    """Bring the session catalog up to the published history.

    ``staging.tmp_<target>``, the landing table, then holds the last batch alone, and
    ``staging.<target>`` the whole history.  Both gain the columns that batches brought."""
    target = run.spec["target"]
    catalog.replace_rows(spark, "staging", f"tmp_{target}", landing_rows(spark, run), run.columns, location)
    catalog.fill_from_store(spark, "staging", target, store, run.columns, location)


def load(spark: SparkSession, run: Run, parts: bool = False, tag: str | None = None):
    """Cast the staged batches, set aside what cannot load and replay them.

    The rows set aside are written beside the staged batches, below ``quarantine``."""
    columns = run.columns or reconcile(run)
    prepared = load_staged(not_loaded(spark, run), columns, run.key, distinct=False)
    ok = set_aside(prepared, run.key, f"{run.staged_root.rpartition('/')[0]}/quarantine/{uuid.uuid4().hex}", "_batch")
    ok = ok.withColumn("_batch_ts", F.lit(run.run_ts).cast("timestamp"))
    work_root(spark)
    return scd2.replay(
        _publishable(run.base, columns),
        ok.drop("_batch"),
        run.key,
        batch_ts="_batch_ts",
        parts=parts,
        tag=tag,
        materialize=True,
        stored=True,
    )


def is_live(df: DataFrame, key: str) -> Column:
    """Rows a later merge may still change: open versions of non-null keys."""
    return F.coalesce((F.col("is_current") == "Y") & _q(key).isNotNull(), F.lit(False))


def publish(
    spark: SparkSession, run: Run, tagged: DataFrame, store: str, run_id: int | None = None, tables: str | None = None
) -> DataFrame:
    """Write the run's history changes and ledger as one snapshot; returns the
    published history.  With ``tables``, a folder for their files, the catalog's
    target and landing tables follow it (see :func:`fill_tables`).

    ``tagged`` is the replay result with its ``_origin`` column.  Rows that
    became immutable in this run (versions it closed or inserted closed,
    null-key rows) are appended once; open rows are rewritten.  On the first
    run into an empty store the seed history's immutable rows go out too.
    """
    if run_id is None:
        run_id = (run.base_ledger.agg(F.max("run_id")).first()[0] or 0) + 1
    entries = ledger_src.ledger_entries(run.pending, run_id, run.spec["job_name"], run.run_ts)
    new_ledger = run.base_ledger.select(entries.columns).unionByName(entries)
    order = [c["column_name"] for c in run.columns]
    keep = F.col("_origin") != "untouched" if run.seeded else F.lit(True)
    snapshots.publish_history(
        spark,
        store,
        tagged,
        is_live(tagged, run.key),
        keep,
        order,
        extra={"ledger": new_ledger},
        meta={"run_id": run_id, "job_name": run.spec["job_name"], "run_ts": run.run_ts},
    )
    mark_loaded(run)
    if tables is not None:
        fill_tables(spark, run, store, tables)
    run.pending.unpersist()
    run.applied.unpersist()
    if run.profile is not None:
        run.profile.unpersist()
    return snapshots.read_history(spark, store)


def run_raw_to_staging(
    spark: SparkSession,
    spec: dict,
    *,
    delivery_files: DataFrame,
    processed_files: DataFrame,
    records: DataFrame,
    history: DataFrame,
    run_ts: str,
    store: str,
    staging: str,
    run_id: int | None = None,
    stop_after: str | None = None,
    on_quality_failure: str = "log",
    tables: str | None = None,
) -> DataFrame:
    """Run one spec once and return the published history.

    The run is all or nothing: history and ledger appear together in one
    snapshot, and a run stopped before that leaves the store as it was.
    ``stop_after`` ("stage", "load") ends the run early at that step, as an
    interrupted run would.  ``on_quality_failure="raise"`` stops the run when
    a data-quality check fails (by default failures are only reported).
    ``tables`` names the folder of the catalog tables to fill after publishing.
    """
    run = open_run(
        spark,
        spec,
        delivery_files=delivery_files,
        processed_files=processed_files,
        records=records,
        history=history,
        run_ts=run_ts,
        store=store,
        staging=staging,
    )
    if run is None:
        current = snapshots.read_history(spark, store)
        return history if current is None else current
    report_quality(run, staging, on_quality_failure)
    stage(run)
    if stop_after == "stage":
        return run.base
    reconcile(run)
    tagged = load(spark, run, tag="_origin")
    if stop_after == "load":
        # Written like a publish that dies before its commit marker.
        tagged.write.mode("errorifexists").parquet(f"{staging}/_unpublished/{uuid.uuid4().hex}")
        return run.base
    return publish(spark, run, tagged, store, run_id, tables)
