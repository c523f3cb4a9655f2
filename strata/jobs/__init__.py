"""Ready-to-run jobs and reports over a warehouse folder.

Every public function here takes a Spark session and the folder holding the
warehouse's Parquet tables and returns a DataFrame.  Parameters a scheduler
would pass (run time, as-of time, file id) have defaults: fixed times below,
and file ids chosen from the data.
"""

from __future__ import annotations

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import email_domain, file_version, round_half_even
from strata.operators import asof, delivery, erasure, expectations, history, profile, recovery, scd2
from strata.operators.crypto import encrypt_columns, key_from_file, new_key_file
from strata.operators.quality import duplicate_counts, null_counts, quality_report
from strata.operators.transforms import drop_columns, normalize_blanks
from strata.plans import customer
from strata.plans.spec import load_spec
from strata.session import ensure_utc, new_work_dir, work_root
from strata.sources import catalog, snapshots
from strata.sources import ledger as ledger_src
from strata.sources.tables import HISTORY_COLUMNS, HISTORY_VALUE_COLUMNS, Warehouse

log = logging.getLogger(__name__)

DEFAULT_RUN_TS = "2024-04-01 00:00:00"
DEFAULT_AS_OF = "2024-02-15 12:00:00"
STALE_DAYS = 30
CUSTOMER_JOB = "customer_staging"
DEDUP_FIRST_JOB = "customer_staging_dedup_first"
KEY = "c_customer_id"
SOURCE_KEY = "C_CUSTOMER_ID"
DIMENSION = HISTORY_VALUE_COLUMNS + ["etl_datetime", "created_by"]
PREPARED = HISTORY_VALUE_COLUMNS + ["created_by", "c_prefs"]
MERGED = HISTORY_COLUMNS + ["c_prefs"]


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the expected result of job ``name``, over the
    warehouse tables registered as views under their own names."""
    return (Path(__file__).with_name(f"{name}.sql")).read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    ensure_utc(spark)
    return Warehouse(spark, folder)


def _customer_files(wh: Warehouse) -> DataFrame:
    return ledger_src.with_version(wh.delivery_files.where(F.col("feed") == "customer"))


def _spec(wh: Warehouse, name: str = CUSTOMER_JOB) -> dict:
    return load_spec(wh.job_specs, name)


# ----------------------------------------------------------------- history


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every customer, one row per key."""
    return history.current_rows(_wh(spark, folder).customer_history, KEY).select(DIMENSION)


def customers_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension as valid at ``as_of``."""
    return history.as_of(_wh(spark, folder).customer_history, KEY, as_of).select(DIMENSION)


def history_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous validity intervals per stored version."""
    return history.validity_intervals(_wh(spark, folder).customer_history, KEY)


def daily_dimension_snapshots(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write one immutable dimension snapshot per day, partitioned by date, and
    read them back.  Days already written under ``root`` are not rewritten."""
    hist = _wh(spark, folder).customer_history
    root = root or new_work_dir(spark, "daily_snapshots")
    last = None
    if snapshots.exists(spark, root):
        last = spark.read.parquet(root).agg(F.max("snapshot_date")).first()[0]
    days = history.daily_snapshots(hist, KEY, after=last).select(["snapshot_date"] + DIMENSION)
    with snapshots.open_partitions(spark, 400):
        days.write.mode("append").partitionBy("snapshot_date").parquet(root)
    return spark.read.parquet(root).select(["snapshot_date"] + DIMENSION)


def top_changing_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty keys with most stored versions."""
    return history.top_versions(_wh(spark, folder).customer_history, KEY, 20)


def attribute_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, how often a version differs from the key's previous one."""
    cols = [c for c in HISTORY_VALUE_COLUMNS if c != KEY]
    return history.attribute_changes(_wh(spark, folder).customer_history, KEY, cols)


def email_domain_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per email domain with their share."""
    cur = history.current_rows(_wh(spark, folder).customer_history, KEY)
    total = cur.count()
    return (
        cur.groupBy("c_email_domain")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("share", F.col("customers") / F.lit(float(total) if total else None))
    )


def stale_current_customers(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_TS, days: int = STALE_DAYS
) -> DataFrame:
    """Current customers whose key has not been delivered for ``days`` days."""
    wh = _wh(spark, folder)
    cur = history.current_rows(wh.customer_history, KEY).select(KEY)
    files = _customer_files(wh).select("file_id", "version", "arrived_at")
    seen = (
        wh.customer_records.select("file_id", F.col(SOURCE_KEY).alias(KEY))
        .where(F.col(KEY).isNotNull())
        .distinct()
        .join(files, "file_id")
        .groupBy(KEY)
        .agg(F.max(F.struct("arrived_at", "version")).alias("m"))
    )
    cutoff = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    return (
        cur.join(seen, KEY, "left")
        .select(KEY, F.col("m.version").alias("last_version"), F.col("m.arrived_at").alias("last_arrived_at"))
        .where(F.col("last_arrived_at").isNull() | (F.col("last_arrived_at") < cutoff))
    )


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Damage an earlier load can leave in the history table."""
    return history.integrity_issues(_wh(spark, folder).customer_history, KEY)


def history_repair(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rewrite the history into a consistent Type 2 table, published as a new snapshot."""
    repaired = history.repair(_wh(spark, folder).customer_history, KEY)
    store = store or new_work_dir(spark, "history_repair")
    snapshots.publish(spark, store, {"history": repaired}, meta={"step": "repair"})
    return snapshots.read_part(spark, store, "history")


def scd2_expire(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Close every open version that is not the newest of its key."""
    return scd2.expire(_wh(spark, folder).customer_history, KEY, run_ts).select(HISTORY_COLUMNS)


def history_batch_rollback(spark: SparkSession, folder: str, version: str | None = None, store: str | None = None) -> DataFrame:
    """Take one version, by default the newest, back out of the history and publish the result.

    Each customer's previous version is valid again."""
    hist = _wh(spark, folder).customer_history
    version = version if version is not None else hist.agg(F.max("created_by")).first()[0]
    store = store or new_work_dir(spark, "history_rollback")
    snapshots.publish(spark, store, {"history": history.rollback(hist, KEY, version or "")}, meta={"step": "rollback", "version": version})
    return snapshots.read_part(spark, store, "history").select(HISTORY_COLUMNS)


def email_domain_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that each email domain gained, lost and exchanged, month by month."""
    return history.value_movements(_wh(spark, folder).customer_history, KEY, "c_email_domain")


VERSION_COLUMNS = ["c_preferred_cust_flag", "c_birth_country", "c_acctbal", "c_email_domain", "created_by"]


def with_customer_version(activity: DataFrame, customer_history: DataFrame, time: str = "ts") -> DataFrame:
    """Each row of ``activity`` with the attributes its customer had at that time.

    ``activity`` has ``c_customer_id`` and a timestamp column ``time``."""
    return asof.attach_versions(activity, customer_history, KEY, time, VERSION_COLUMNS)


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers on which the warehouse and the last consumed deliveries disagree."""
    wh = _wh(spark, folder)
    files = _customer_files(wh)
    pending = ledger_src.pending_files(wh.delivery_files, wh.processed_files)
    consumed = ledger_src.latest_per_version(files.join(pending.select("file_id"), "file_id", "left_anti"))
    records = wh.customer_records.join(consumed.select("file_id"), "file_id", "left_semi")
    ok = customer.ok_rows(customer.prepare(records, _spec(wh), distinct=False), KEY).where(F.col(KEY).isNotNull())
    columns = [c for c in HISTORY_VALUE_COLUMNS if c != KEY]
    last = ok.groupBy(KEY).agg(F.max(F.struct("created_by", *columns)).alias("r")).select(KEY, "r.*")
    return history.disagreements(last, history.current_rows(wh.customer_history, KEY), KEY, columns)


# ----------------------------------------------------------------- records


def extract_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered address with its domain (second '@'-separated token)."""
    r = _wh(spark, folder).customer_records
    return r.select("file_id", SOURCE_KEY, "C_EMAIL_ADDRESS", email_domain("C_EMAIL_ADDRESS").alias("C_EMAIL_DOMAIN"))


def drop_pii_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the personal-data columns named by the customer spec."""
    wh = _wh(spark, folder)
    spec = _spec(wh)
    cols = [c for t in spec["transformation"] if t["type"] == "drop_column" for c in (t["drop_columns"] or [])]
    return drop_columns(wh.customer_records, cols)


def round_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every balance next to its warehouse value: rounded half to even, NaN and null as null."""
    r = _wh(spark, folder).customer_records
    return r.select("file_id", SOURCE_KEY, "C_ACCTBAL", round_half_even("C_ACCTBAL").alias("c_acctbal_rounded"))


def normalize_blanks_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered record with empty text as null in its top-level string columns."""
    return normalize_blanks(_wh(spark, folder).customer_records)


def remove_duplicates_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records within each delivered file; equal records of two files both stay."""
    return _wh(spark, folder).customer_records.dropDuplicates()


def apply_customer_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """The customer spec's transformations applied per batch, in spec order."""
    wh = _wh(spark, folder)
    return customer.transformed(wh.customer_records, _spec(wh))


def apply_transforms_dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicate-first spec applied per batch: distinct rows, then domain and drops."""
    wh = _wh(spark, folder)
    return customer.transformed(wh.customer_records, _spec(wh, DEDUP_FIRST_JOB))


def check_key_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer file: records without a key after the transformations, and whether it passes."""
    wh = _wh(spark, folder)
    t = customer.transformed(wh.customer_records, _spec(wh))
    return null_counts(t, SOURCE_KEY, _customer_files(wh))


def check_duplicates_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer file: whole-row repeats before de-duplication, and whether it passes."""
    wh = _wh(spark, folder)
    r = wh.customer_records
    return duplicate_counts(r.drop("file_name"), _customer_files(wh))


def quality_report_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The customer spec's checks on every customer batch, reported only."""
    wh = _wh(spark, folder)
    spec = _spec(wh)
    t = customer.transformed(wh.customer_records, spec)
    files = _customer_files(wh).select("file_id", F.col("version").alias("created_by"))
    return quality_report(t, spec["data_quality"], files)


def expectation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer file tested against declared expectations on keys, flags, dates and balances."""
    wh = _wh(spark, folder)
    day, month, year = (f"C_BIRTH_{part}" for part in ("DAY", "MONTH", "YEAR"))
    expected = [
        expectations.Expectation("key_format", (SOURCE_KEY,), F.col(SOURCE_KEY).rlike(r"\ACU[0-9]{12}\z")),
        expectations.Expectation("key_unique", (SOURCE_KEY,)),
        expectations.Expectation("flag_known", ("C_PREFERRED_CUST_FLAG",), F.col("C_PREFERRED_CUST_FLAG").isin("Y", "N")),
        expectations.Expectation("birth_date_real", (year, month, day), expectations.real_date(F.col(year), F.col(month), F.col(day))),
        expectations.Expectation("balance_number", ("C_ACCTBAL",), ~F.isnan("C_ACCTBAL")),
    ]
    return expectations.expectation_report(wh.customer_records, _customer_files(wh), "file_id", expected)


def personal_data_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Kept columns of each customer file that still contain the row's name or address."""
    r = _wh(spark, folder).customer_records
    kept = {c: F.col(c) for c in (SOURCE_KEY, "C_SALUTATION", "C_PREFERRED_CUST_FLAG", "C_BIRTH_COUNTRY", "C_LOGIN")}
    kept |= {"C_EMAIL_DOMAIN": email_domain("C_EMAIL_ADDRESS")} | {f"C_PREFS.{c}": F.col(f"C_PREFS.{c}") for c in ("channel", "locale")}
    return expectations.personal_data_leaks(r, "file_id", kept, ["C_FIRST_NAME", "C_LAST_NAME", "C_EMAIL_ADDRESS"])


def column_profile_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and column: rows, nulls, blanks, NaN, distinct values and longest text."""
    r = _wh(spark, folder).customer_records
    cols = [c for c in r.columns if c not in ("file_id", "file_name")]
    return profile.column_profile(r, "file_id", cols)


def key_conflicts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with two or more distinct prepared rows in one batch; the merge sets them aside."""
    wh = _wh(spark, folder)
    prepared = customer.prepare(wh.customer_records, _spec(wh))
    return profile.key_conflicts(prepared, "file_id", KEY).select("file_id", KEY, F.col("distinct_rows").cast("long"))


def overlength_values(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered values over the 1,000-character warehouse limit, one row per row and column."""
    r = _wh(spark, folder).customer_records
    return profile.overlength_values(r, ["file_id", SOURCE_KEY])


def email_format_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: addresses counted by their first formatting problem, or 'ok'."""
    return profile.email_format_issues(_wh(spark, folder).customer_records, "file_id", "C_EMAIL_ADDRESS")


def surrogate_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys delivered with two or more distinct surrogate keys."""
    return profile.surrogate_key_changes(_wh(spark, folder).customer_records, "file_id", SOURCE_KEY, "C_CUSTOMER_SK")


def key_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys distinct as delivered but equal after trimming and upper-casing."""
    return profile.key_variants(_wh(spark, folder).customer_records, SOURCE_KEY)


def encrypt_pii_fields(spark: SparkSession, folder: str, key_file: str | None = None) -> DataFrame:
    """Encrypt names and email instead of dropping them.

    ``key_file``, or the ``strata.pii.key.file`` setting, names a text file with the
    256-bit key in hex.  Without either, a new key is written to the work folder and
    the log names its file.  Tasks read the key when they run; plans only show its path.
    """
    wh = _wh(spark, folder)
    key_file = key_file or spark.conf.get("strata.pii.key.file", None)
    if not key_file:
        key_file = new_key_file(spark, new_work_dir(spark, "pii-key"))
        log.warning("personal data is encrypted with the new key in %s", key_file)
    r = wh.customer_records.withColumn("C_EMAIL_DOMAIN", email_domain("C_EMAIL_ADDRESS"))
    out = encrypt_columns(r, ["C_FIRST_NAME", "C_LAST_NAME", "C_EMAIL_ADDRESS"], key_from_file(spark, key_file))
    keep = [c for c in r.columns if c not in ("C_FIRST_NAME", "C_LAST_NAME", "C_EMAIL_ADDRESS", "C_EMAIL_DOMAIN")]
    return out.select(keep + ["C_FIRST_NAME", "C_LAST_NAME", "C_EMAIL_ADDRESS", "C_EMAIL_DOMAIN"])


# ----------------------------------------------------------------- delivery


def source_version(spark: SparkSession, folder: str) -> DataFrame:
    """The batch version of every delivered file: its name without the last extension."""
    return _wh(spark, folder).delivery_files.select("file_id", file_version("file_name").alias("version"))


def pending_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files of both feeds that no earlier run consumed."""
    wh = _wh(spark, folder)
    pending = ledger_src.with_version(ledger_src.pending_files(wh.delivery_files, wh.processed_files))
    return pending.select("file_id", "feed", "file_name", "version", "arrived_at")


def ledger_after_run(spark: SparkSession, folder: str, run_id: int | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Ledger rows a finished customer run adds."""
    wh = _wh(spark, folder)
    if run_id is None:
        run_id = (wh.processed_files.agg(F.max("run_id")).first()[0] or 0) + 1
    pending = ledger_src.pending_files(wh.delivery_files, wh.processed_files, feed="customer")
    return ledger_src.ledger_entries(pending, run_id, CUSTOMER_JOB, run_ts)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries for vanished paths, changed files and repeated records."""
    wh = _wh(spark, folder)
    return delivery.ledger_issues(wh.processed_files, wh.delivery_files)


def delivery_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stated record counts of every delivered file against what arrived."""
    wh = _wh(spark, folder)
    listing = wh.delivery_files
    rec = wh.customer_records.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual"))
    lines = wh.customer_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual"))
    counts = (
        listing.select("file_id", "feed")
        .join(rec.withColumnRenamed("actual", "_r"), "file_id", "left")
        .join(lines.withColumnRenamed("actual", "_l"), "file_id", "left")
        .select("file_id", F.when(F.col("feed") == "customer", F.col("_r")).when(F.col("feed") == "customer_web", F.col("_l")).alias("actual"))
    )
    return delivery.count_reconciliation(listing, counts)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived after a later version of the same feed and region."""
    return delivery.late_files(_wh(spark, folder).delivery_files)


# ----------------------------------------------------------------- SCD2 steps


def default_file_id(spark: SparkSession, folder: str) -> int:
    """The pending customer file a single-batch job works on by default: the
    earliest pending version (latest arrival of it) that holds rows."""
    wh = _wh(spark, folder)
    pending = ledger_src.with_version(ledger_src.pending_files(wh.delivery_files, wh.processed_files, feed="customer"))
    applied = ledger_src.latest_per_version(pending).where(F.col("size_bytes") > 0)
    row = applied.orderBy("version", F.desc("arrived_at")).select("file_id").first()
    if row is None:
        row = _customer_files(wh).orderBy(F.desc("version")).select("file_id").first()
    return int(row[0])


def _batch(wh: Warehouse, file_id: int) -> DataFrame:
    return wh.customer_records.where(F.col("file_id") == F.lit(file_id))


def _prepared(wh: Warehouse, file_id: int | None = None, distinct: bool = True) -> DataFrame:
    records = wh.customer_records if file_id is None else _batch(wh, file_id)
    return customer.prepare(records, _spec(wh), distinct=distinct)


def _ok(wh: Warehouse, file_id: int) -> DataFrame:
    return customer.ok_rows(_prepared(wh, file_id, distinct=False), KEY).select(PREPARED)


def prepare_batch_for_merge(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """One batch as warehouse-typed rows with a load status."""
    wh = _wh(spark, folder)
    file_id = default_file_id(spark, folder) if file_id is None else file_id
    return customer.with_status(_prepared(wh, file_id), KEY).select(PREPARED + ["status"])


def add_audit_columns(
    spark: SparkSession, folder: str, file_id: int | None = None, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """Stamp one prepared batch with the four audit columns."""
    from strata.operators.transforms import add_audit_columns as stamp

    wh = _wh(spark, folder)
    file_id = default_file_id(spark, folder) if file_id is None else file_id
    ok = _ok(wh, file_id)
    values = HISTORY_VALUE_COLUMNS + ["c_prefs"]
    return stamp(ok.select(values + ["created_by"]), F.col("created_by"), F.lit(run_ts)).select(values + scd2.LOWER.names)


def scd2_new_rows(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Loadable rows of one batch whose key is nowhere in the history (null keys included)."""
    wh = _wh(spark, folder)
    file_id = default_file_id(spark, folder) if file_id is None else file_id
    return scd2.new_rows(_ok(wh, file_id), wh.customer_history, KEY)


def scd2_changed_rows(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Loadable rows of one batch that change their key's open version and are not older."""
    wh = _wh(spark, folder)
    file_id = default_file_id(spark, folder) if file_id is None else file_id
    return scd2.changed_rows(_ok(wh, file_id), wh.customer_history, KEY)


def scd2_merge_one_batch(
    spark: SparkSession, folder: str, file_id: int | None = None, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """Apply one prepared batch to the history (c_prefs added as a new column)."""
    wh = _wh(spark, folder)
    file_id = default_file_id(spark, folder) if file_id is None else file_id
    hist = wh.customer_history.withColumn("c_prefs", F.lit(None).cast("string"))
    work_root(spark)
    return scd2.merge_batch(hist, _ok(wh, file_id), KEY, run_ts, materialize=True).select(MERGED)


def _rebuild(spark: SparkSession, folder: str, null_safe: bool) -> DataFrame:
    """Replay every customer export in version order into an empty history."""
    wh = _wh(spark, folder)
    files = ledger_src.latest_per_version(_customer_files(wh))
    spec = _spec(wh)
    # A batch is one delivery: its version comes from the listing, even where a
    # record carries another file's name.
    records = (
        wh.customer_records.drop("file_name")
        .join(files.select("file_id", "file_name"), "file_id")
        .select(wh.customer_records.columns)
    )
    prepared = customer.prepare(records, spec, distinct=False)
    ok = customer.set_aside(prepared, KEY, new_work_dir(spark, "rebuild_quarantine")).join(
        files.select("file_id", F.date_trunc("second", "arrived_at").alias("_batch_ts")), "file_id"
    )
    values = HISTORY_VALUE_COLUMNS + ["c_prefs"]
    empty = scd2.empty_history(spark, prepared.select(values).schema)
    work_root(spark)
    merged = scd2.replay(
        empty, ok.drop("file_id"), KEY, batch_ts="_batch_ts", null_safe=null_safe, materialize=True, stored=True
    )
    store = new_work_dir(spark, "history_rebuild")
    snapshots.publish(spark, store, {"history": merged}, meta={"step": "rebuild", "null_safe": null_safe})
    return snapshots.read_part(spark, store, "history")


def customer_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history from every delivered export, written as a new table."""
    return _rebuild(spark, folder, null_safe=False).select(HISTORY_VALUE_COLUMNS + ["c_prefs"] + scd2.LOWER.names)


def scd2_null_safe_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild with null-aware comparison: a change from or to null is a version.

    The records table has every column in every batch, so all columns are compared."""
    return _rebuild(spark, folder, null_safe=True).select(MERGED)


# ----------------------------------------------------------------- the customer job


def _open_customer_run(spark: SparkSession, folder: str, run_ts: str, work: str):
    wh = _wh(spark, folder)
    spec = _spec(wh)
    run = customer.open_run(
        spark,
        spec,
        delivery_files=wh.delivery_files,
        processed_files=wh.processed_files,
        records=wh.customer_records,
        history=wh.customer_history,
        run_ts=run_ts,
        store=f"{work}/store",
        staging=f"{work}/staging",
    )
    return wh, run


def customer_raw_to_staging(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS, work: str | None = None) -> DataFrame:
    """Run the customer job once against a fresh copy of the target."""
    wh = _wh(spark, folder)
    work = work or new_work_dir(spark, "customer_raw_to_staging")
    result = customer.run_raw_to_staging(
        spark,
        _spec(wh),
        delivery_files=wh.delivery_files,
        processed_files=wh.processed_files,
        records=wh.customer_records,
        history=wh.customer_history,
        run_ts=run_ts,
        store=f"{work}/store",
        staging=f"{work}/staging",
    )
    return _merged(result)


def _merged(history: DataFrame) -> DataFrame:
    """The job's columns; a history that no run has extended yet lacks some."""
    missing = {c: F.lit(None).cast("string") for c in MERGED if c not in history.columns}
    return history.withColumns(missing).select(MERGED)


def _nothing_staged(wh: Warehouse, run_ts: str) -> DataFrame:
    """The staged columns without rows, for a run that finds nothing pending."""
    none = customer.transformed(wh.customer_records.where("false"), _spec(wh))
    return customer.stage_rows(none, _customer_files(wh), run_ts)


def customer_ingest_stage(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """First step: stage every pending export as all-text CSV with audit columns."""
    work = new_work_dir(spark, "customer_ingest_stage")
    wh, run = _open_customer_run(spark, folder, run_ts, work)
    if run is None:
        none = _nothing_staged(wh, run_ts)
        return none.select("batch", *[F.col(c).cast("string").alias(c) for c in none.columns if c != "batch"])
    customer.report_quality(run, f"{work}/staging")
    customer.stage(run)
    text = customer.read_staged(spark, run)
    return text.select(["batch"] + [F.coalesce(F.col(c), F.lit("")).alias(c) for c in run.text_columns])


def customer_schema_reconcile(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Second step: the target's columns after adding what pending batches bring.

    The target is created (with its namespace) in the session catalog if
    absent and extended with ``ALTER TABLE ... ADD COLUMNS``.
    """
    work = new_work_dir(spark, "customer_schema_reconcile")
    wh, run = _open_customer_run(spark, folder, run_ts, work)
    columns = customer.reconcile(run) if run is not None else [
        {"ordinal": i + 1, "column_name": f.name, "data_type": f.dataType.simpleString(), "is_new": False}
        for i, f in enumerate(wh.customer_history.schema.fields)
    ]
    catalog.reconcile_table(spark, "staging", "customer", columns, location=f"{work}/catalog", in_parts=True)
    return spark.createDataFrame(columns, "ordinal int, column_name string, data_type string, is_new boolean")


def customer_history_load(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Third step: load the staged text batches into the history in version order.

    Afterwards the catalog table ``staging.customer`` holds the published history."""
    work = new_work_dir(spark, "customer_history_load")
    wh, run = _open_customer_run(spark, folder, run_ts, work)
    if run is None:
        return _merged(wh.customer_history)
    customer.stage(run)
    customer.reconcile(run)
    tagged = customer.load(spark, run, tag="_origin")
    return customer.publish(spark, run, tagged, f"{work}/store", tables=f"{work}/catalog").select(MERGED)


def staged_csv_read(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Staged CSV batches read back into typed rows."""
    from strata.operators.schema import cast_text

    work = new_work_dir(spark, "staged_csv_read")
    wh, run = _open_customer_run(spark, folder, run_ts, work)
    if run is None:
        text = _nothing_staged(wh, run_ts)
        text_columns = [c for c in text.columns if c != "batch"]
    else:
        customer.stage(run)
        text, text_columns = customer.read_staged(spark, run), run.text_columns
    longs = {"C_CUSTOMER_SK", "C_BIRTH_DAY", "C_BIRTH_MONTH", "C_BIRTH_YEAR", "C_ACCTBAL", "C_LAST_REVIEW_DATE_SK"}
    times = {"ETL_DATETIME", "DEACTIVATED_DATE"}
    sel = [F.col("batch")]
    for c in text_columns:
        kind = "bigint" if c in longs else "timestamp" if c in times else "string"
        sel.append(cast_text(F.col(c), kind).alias(c))
    return text.select(sel)


def landing_table_load(
    spark: SparkSession, folder: str, file_id: int | None = None, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """Replace the landing table ``staging.tmp_customer`` with one staged batch.

    Rows over the warehouse's limits are quarantined; the table's types would refuse
    them.  Returns every staged row with a loaded flag."""
    wh = _wh(spark, folder)
    file_id = default_file_id(spark, folder) if file_id is None else file_id
    spec = _spec(wh)
    work = new_work_dir(spark, "landing")
    files = _customer_files(wh).where(F.col("file_id") == F.lit(file_id))
    t = customer.transformed(_batch(wh, file_id), spec)
    rows = customer.stage_rows(t, files, run_ts)
    root = f"{work}/staging/{spec['target']}"
    from strata.sources import csv as staged_csv

    staged_csv.write_batches(rows, root)
    text_columns = [c for c in rows.columns if c != "batch"]
    text = staged_csv.read_batches(spark, root, text_columns)
    # Every staged column lands, typed as the target has it or as its source is.
    target = {f.name: f.dataType.simpleString() for f in wh.customer_history.schema.fields}
    columns = [{"column_name": n, "data_type": d} for n, d in target.items()]
    columns += [{"column_name": n, "data_type": d} for n, d in customer.source_types(t).items() if n not in target]
    typed = customer.load_staged(text, columns, KEY, distinct=False)
    out = typed.select(
        [F.col(c["column_name"]) for c in columns if c["column_name"] in typed.columns]
        + [F.col("created_by")]
        + [(~F.col("_too_long")).alias("loaded")]
    )
    ts = F.lit(run_ts).cast("timestamp")
    out = out.withColumns(
        {"is_current": F.lit("Y"), "etl_datetime": F.date_trunc("second", ts), "deactivated_date": F.lit(None).cast("timestamp")}
    ).select(MERGED + ["loaded"])
    out.write.parquet(f"{work}/judged")
    out = spark.read.schema(out.schema).parquet(f"{work}/judged")
    out.where("NOT loaded").drop("loaded").write.parquet(f"{work}/quarantine")
    landed = [{"column_name": f.name, "data_type": f.dataType.simpleString()} for f in out.schema.fields if f.name != "loaded"]
    catalog.replace_rows(spark, "staging", f"tmp_{spec['target']}", out.where("loaded").drop("loaded"), landed, f"{work}/catalog")
    return out


def scd2_replay_delta(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Only the rows the run inserts or closes, as a change set."""
    work = new_work_dir(spark, "scd2_replay_delta")
    wh, run = _open_customer_run(spark, folder, run_ts, work)
    if run is None:
        return _merged(wh.customer_history.where("false")).select(F.lit("insert").alias("action"), *MERGED)
    customer.stage(run)
    customer.reconcile(run)
    parts = customer.load(spark, run, parts=True)
    inserted = parts["inserted"].unionByName(parts["null_keys"]).select(F.lit("insert").alias("action"), *MERGED)
    closed = parts["closed"].select(F.lit("close").alias("action"), *MERGED)
    return inserted.unionByName(closed)


def change_log_between_runs(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Per customer, what one run changed: new key or new version, and which columns."""
    work = new_work_dir(spark, "change_log")
    wh, run = _open_customer_run(spark, folder, run_ts, work)
    if run is None:
        return spark.createDataFrame([], "c_customer_id string, change string, new_version string, changed_columns array<string>")
    customer.stage(run)
    customer.reconcile(run)
    parts = customer.load(spark, run, parts=True)
    after = parts["untouched"].unionByName(parts["reopened"]).unionByName(parts["inserted"]).unionByName(parts["null_keys"])
    before = wh.customer_history.withColumn("c_prefs", F.lit(None).cast("string"))
    compare = [c for c in HISTORY_VALUE_COLUMNS + ["c_prefs"] if c != KEY]
    ins = parts["inserted"].groupBy(KEY).agg(F.max("created_by").alias("new_version"))
    known = before.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("_known", F.lit(True))
    b_open = history.current_rows(before, KEY).select(KEY, F.struct(*compare).alias("b"))
    a_open = history.current_rows(after, KEY).select(KEY, F.struct(*compare).alias("a"))
    j = ins.join(known, KEY, "left").join(b_open, KEY, "left").join(a_open, KEY, "left")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(compare)]),
        lambda x: x.isNotNull(),
    )
    is_new = F.col("_known").isNull()
    return j.select(
        KEY,
        F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        "new_version",
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def late_changes_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Pending rows whose change is ignored because the open version is newer."""
    wh = _wh(spark, folder)
    pending = ledger_src.with_version(ledger_src.pending_files(wh.delivery_files, wh.processed_files, feed="customer"))
    records = wh.customer_records.join(pending.select("file_id"), "file_id", "left_semi")
    ok = customer.ok_rows(customer.prepare(records, _spec(wh), distinct=False), KEY)
    compare = [c for c in HISTORY_VALUE_COLUMNS if c != KEY]
    state = scd2.open_row_state(wh.customer_history, KEY, compare)
    j = ok.join(state, KEY)
    cond = (F.col("o.v") > F.col("created_by")) & scd2.differs(F.col("o.vals"), F.struct(*compare), compare)
    return j.where(cond).select("file_id", F.col("created_by").alias("version"), KEY, F.col("o.v").alias("open_version"))


def merge_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a customer run sets aside instead of loading, with the reason."""
    wh = _wh(spark, folder)
    _, applied = customer.batch_files(wh.delivery_files, wh.processed_files, _spec(wh)["source"])
    records = wh.customer_records.join(applied.select("file_id"), "file_id", "left_semi")
    prepared = customer.with_status(customer.prepare(records, _spec(wh)), KEY)
    first_long = customer.first_too_long(prepared, PREPARED)
    return prepared.where(F.col("status") != "ok").select(
        "file_id",
        F.col("created_by").alias("version"),
        KEY,
        F.col("status").alias("reason"),
        F.when(F.col("status") == "too_long", first_long).alias("column_name"),
    )


def quarantine_resubmission(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Merge corrected re-sent rows into the history, version by version.

    Publishes the new history and keeps what is still rejected in quarantine, with the
    reason: 'too_long', 'conflict' or 'late' (an open version is newer).  Returns the change
    set: rows inserted, closed and rejected."""
    wh = _wh(spark, folder)
    work = new_work_dir(spark, "resubmission")
    resent = wh.customer_resends.drop("resend_id").withColumn("file_id", file_version("file_name"))
    judged = customer.with_status(customer.prepare(resent, _spec(wh)), KEY)
    work_root(spark)
    judged = judged.select(*PREPARED, "status").checkpoint(eager=True)
    loadable = judged.where("status = 'ok'").select(*PREPARED, F.lit(run_ts).cast("timestamp").alias("_batch_ts"))
    hist = wh.customer_history.withColumn("c_prefs", F.lit(None).cast("string"))
    parts = scd2.replay(hist, loadable, KEY, batch_ts="_batch_ts", parts=True, materialize=True)
    rejected = judged.where("status <> 'ok'").withColumnRenamed("status", "reason")
    rejected = rejected.unionByName(parts["late"].select(*PREPARED, F.lit("late").alias("reason")))
    rejected.write.parquet(f"{work}/quarantine")
    merged = parts["untouched"].unionByName(parts["reopened"]).unionByName(parts["inserted"]).unionByName(parts["null_keys"])
    snapshots.publish(spark, f"{work}/store", {"history": merged.select(MERGED)}, meta={"step": "resubmission", "run_ts": run_ts})
    changes = [
        parts[part].select(F.lit(action).alias("action"), F.lit(None).cast("string").alias("reason"), *MERGED)
        for part, action in (("inserted", "insert"), ("null_keys", "insert"), ("closed", "close"))
    ]
    kept = spark.read.schema(rejected.schema).parquet(f"{work}/quarantine").withColumn("action", F.lit("reject"))
    return changes[0].unionByName(changes[1]).unionByName(changes[2]).unionByName(kept, allowMissingColumns=True)


def delivery_correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What each corrected re-delivery changes against the file it replaces.

    Of a file corrected several times, each key shows the last correction that changed it."""
    wh = _wh(spark, folder)
    sides = delivery.correction_sides(_customer_files(wh))
    records = wh.customer_records.join(sides.select("file_id").distinct(), "file_id", "left_semi")
    rows = customer.prepare(records, _spec(wh)).join(sides, "file_id")
    return delivery.correction_changes(rows, KEY, [c for c in PREPARED if c != "created_by"])


# ----------------------------------------------------------------- web-shop export


WEB_FIELDS_SCAN = ["file_id", "line_no"] + [
    "C_CUSTOMER_ID",
    "C_FIRST_NAME",
    "C_LAST_NAME",
    "C_EMAIL_ADDRESS",
    "C_BIRTH_YEAR",
    "C_ACCTBAL",
    "C_PREFERRED_CUST_FLAG",
    "C_SIGNUP_TS",
    "C_PREFS",
    "C_TAGS",
    "C_PHONE",
    "C_NOTE",
]


WEB_HISTORY = [
    "c_customer_id",
    "c_birth_year",
    "c_acctbal",
    "c_preferred_cust_flag",
    "c_signup_ts",
    "c_prefs",
    "c_tags",
    "c_note",
    "c_email_domain",
    "is_current",
    "etl_datetime",
    "created_by",
    "deactivated_date",
]


WEB_JOB = "customer_web_staging"


# ----------------------------------------------------------------- specs


def _empty_target(spark: SparkSession, wh: Warehouse, spec: dict) -> DataFrame:
    """A new, empty target for a spec whose table does not exist yet."""
    t = customer.transformed(wh.customer_records.limit(0), spec)
    values = [f for f in t.schema.fields if f.name not in ("file_id", "file_name")]
    from pyspark.sql import types as T

    from strata.operators.schema import warehouse_type

    spark_types = {"string": T.StringType(), "bigint": T.LongType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType()}
    fields = [T.StructField(f.name.lower(), spark_types[warehouse_type(f.dataType)]) for f in values]
    return scd2.empty_history(spark, T.StructType(fields))


def customer_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer job once for each day on which files arrived.

    Each run takes that day's files at the start of the next day and extends the catalog
    table ``staging.customer`` that the run before left; returns that table."""
    wh = _wh(spark, folder)
    spec = _spec(wh)
    work = new_work_dir(spark, "customer_daily_runs")
    pending = ledger_src.pending_files(wh.delivery_files, wh.processed_files, feed="customer")
    # One row per day; a run needs the result of the one before.
    days = pending.select(F.date_add(F.to_date("arrived_at"), 1).alias("next_day")).distinct().orderBy("next_day").collect()
    for (next_day,) in days:
        customer.run_raw_to_staging(
            spark,
            spec,
            delivery_files=wh.delivery_files.where(F.col("arrived_at") < F.lit(next_day).cast("timestamp")),
            processed_files=wh.processed_files,
            records=wh.customer_records,
            history=wh.customer_history,
            run_ts=f"{next_day} 00:00:00",
            store=f"{work}/store",
            staging=f"{work}/staging",
            tables=f"{work}/catalog",
        )
    return _merged(spark.table(f"staging.{spec['target']}") if days else wh.customer_history)


def _loadable(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Loadable rows of ``files``, one delivery for each version, which names it."""
    files = ledger_src.latest_per_version(files).select("file_id", "file_name")
    records = wh.customer_records.drop("file_name").join(files, "file_id").select(wh.customer_records.columns)
    return customer.ok_rows(customer.prepare(records, _spec(wh), distinct=False), KEY).where(F.col(KEY).isNotNull())


def history_column_backfill(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Fill the new column ``c_prefs`` in stored versions from all deliveries, after one run.

    The run adds the column but stores a value only where another column changed too.
    Publishes the filled history as a new snapshot."""
    wh = _wh(spark, folder)
    stored = customer_raw_to_staging(spark, folder, run_ts)
    filled = recovery.backfill(stored, _loadable(wh, _customer_files(wh)), KEY, "c_prefs")
    store = new_work_dir(spark, "column_backfill")
    snapshots.publish(spark, store, {"history": filled}, meta={"step": "backfill", "column": "c_prefs", "run_ts": run_ts})
    return snapshots.read_part(spark, store, "history")


def recover_late_changes(spark: SparkSession, folder: str, stored: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The history ``stored`` with closed versions for pending files that arrived too late.

    Publishes the completed history as a new snapshot."""
    wh = _wh(spark, folder)
    pending, _ = customer.batch_files(wh.delivery_files, wh.processed_files, _spec(wh)["source"])
    added = recovery.late_versions(stored, _loadable(wh, pending), KEY, run_ts)
    store = new_work_dir(spark, "late_changes")
    snapshots.publish(spark, store, {"history": stored.unionByName(added)}, meta={"step": "late changes", "run_ts": run_ts})
    return snapshots.read_part(spark, store, "history")


def late_change_recovery(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Run the customer job day by day, then store what its late files had changed.

    The merge passes over a delivery older than a customer's open version; here it becomes
    a closed version, so that the history lacks no delivered state."""
    return recover_late_changes(spark, folder, customer_daily_runs(spark, folder), run_ts)


def erase_customers(spark: SparkSession, folder: str, requests: DataFrame, staging: str | None = None, store: str | None = None) -> DataFrame:
    """Erase the customers in ``requests`` (one column of keys) and return the log of it.

    Exports, re-sent records and the history are written anew below ``store``, each as a
    snapshot that appears whole or not at all, then the log.  With ``staging``, the folder
    of earlier runs, their staged batches and quarantined rows are written anew too, as
    ``staged`` and ``quarantine``.  The old files stay for the caller to retire.

    Rewritten exports keep their file ids and names, and the listing of deliveries keeps
    the size and time of what was delivered, so no run takes them for new files."""
    wh = _wh(spark, folder)
    store = store or new_work_dir(spark, "erasure")
    tables = {
        "customer_records": (SOURCE_KEY, file_version("file_name")),
        "customer_resends": (SOURCE_KEY, file_version("file_name")),
        "customer_history": (KEY, F.col("created_by")),
    }
    log_rows = None
    for name, (key, version) in tables.items():
        rows = getattr(wh, name)
        snapshots.publish(spark, f"{store}/{name}", {"rows": erasure.without(rows, key, requests)}, meta={"step": "erasure"})
        counts = erasure.erased_counts(rows, key, version, requests).select(F.lit(name).alias("table_name"), "version", KEY, "rows_erased")
        log_rows = counts if log_rows is None else log_rows.unionByName(counts)
    if staging is not None:
        _erase_staged(spark, requests, staging, _spec(wh)["target"], store)
    snapshots.publish(spark, f"{store}/log", {"rows": log_rows}, meta={"step": "erasure"})
    return snapshots.read_part(spark, f"{store}/log", "rows")


def _erase_staged(spark: SparkSession, requests: DataFrame, staging: str, target: str, store: str) -> None:
    from strata.sources import csv as staged_csv

    if snapshots.exists(spark, f"{staging}/{target}"):
        staged = spark.read.options(**staged_csv.READ_OPTIONS).csv(f"{staging}/{target}")
        staged_csv.write_batches(erasure.without(staged, SOURCE_KEY, requests), f"{store}/staged/{target}")
    if snapshots.exists(spark, f"{staging}/quarantine"):
        aside = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(f"{staging}/quarantine")
        erasure.without(aside, KEY, requests).write.parquet(f"{store}/quarantine")


def customer_job_restart(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Stop the customer job part-way, start it again, then once more.

    The first attempt stops after staging and the second after its merge but
    before publishing, as a crash would; the store keeps showing the old
    history meanwhile.  The third attempt finishes, and a fourth with nothing
    pending returns the same rows.
    """
    wh = _wh(spark, folder)
    spec = _spec(wh)
    work = new_work_dir(spark, "customer_job_restart")
    args = dict(
        delivery_files=wh.delivery_files,
        processed_files=wh.processed_files,
        records=wh.customer_records,
        history=wh.customer_history,
        run_ts=run_ts,
        store=f"{work}/store",
        staging=f"{work}/staging",
    )
    customer.run_raw_to_staging(spark, spec, stop_after="stage", **args)
    customer.run_raw_to_staging(spark, spec, stop_after="load", **args)
    customer.run_raw_to_staging(spark, spec, **args)
    return _merged(customer.run_raw_to_staging(spark, spec, **args))


# ----------------------------------------------------------------- files


# ----------------------------------------------------------------- run monitoring


def batch_load_summary(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Per batch of one customer run: what arrived, what was set aside and what
    the merge made of it.

    Columns: file_id, version, delivered (records in the file), distinct_rows
    (after the spec's transforms), null_keys, too_long and conflict (rows set
    aside), loadable (rows that reach the merge) and inserted (versions the run
    stored for the batch, null keys included).  Files superseded by a later
    delivery of their version report delivered rows and zeros elsewhere.
    """
    work = new_work_dir(spark, "batch_load_summary")
    wh, run = _open_customer_run(spark, folder, run_ts, work)
    if run is None:
        return spark.createDataFrame(
            [],
            "file_id bigint, version string, delivered bigint, distinct_rows bigint, null_keys bigint, "
            "too_long bigint, conflict bigint, loadable bigint, inserted bigint",
        )
    delivered = wh.customer_records.join(run.pending.select("file_id"), "file_id", "left_semi").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("delivered")
    )
    prepared = customer.with_status(customer.prepare(wh.customer_records.join(run.applied.select("file_id"), "file_id", "left_semi"), run.spec), KEY)
    statuses = prepared.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        F.count_if(F.col("status") == "too_long").alias("too_long"),
        F.count_if(F.col("status") == "conflict").alias("conflict"),
        F.count_if(F.col("status") == "ok").alias("loadable"),
    )
    customer.stage(run)
    customer.reconcile(run)
    tagged = customer.load(spark, run, tag="_origin")
    inserted = (
        tagged.where(F.col("_origin").isin("inserted", "null_key"))
        .groupBy(F.col("created_by").alias("version"))
        .agg(F.count(F.lit(1)).alias("inserted"))
    )
    applied = run.applied.select("file_id", "version").withColumn("_applied", F.lit(True))
    out = (
        run.pending.select("file_id", "version")
        .join(delivered, "file_id", "left")
        .join(statuses, "file_id", "left")
        .join(applied.drop("version"), "file_id", "left")
        .join(inserted, "version", "left")
    )
    zero = F.lit(0).cast("long")

    def applied_only(c: str):
        return F.when(F.col("_applied"), F.coalesce(F.col(c), zero)).otherwise(zero)

    return out.select(
        "file_id",
        "version",
        F.coalesce("delivered", zero).alias("delivered"),
        *[applied_only(c).cast("long").alias(c) for c in ("distinct_rows", "null_keys", "too_long", "conflict", "loadable", "inserted")],
    )


def dimension_changes_between(
    spark: SparkSession, folder: str, start: str = "2024-02-01 00:00:00", end: str = "2024-03-01 00:00:00"
) -> DataFrame:
    """Keys whose customer dimension differs between two moments.

    Compares the dimension valid at ``start`` with the one valid at ``end``:
    'added' (key only valid at end), 'removed' (only at start) or 'changed'
    (valid at both, some attribute differs; nulls compared as values), with the
    sorted changed columns.  Both sides hold one row per key, so the full outer
    join on the key has no hot key.
    """
    hist = _wh(spark, folder).customer_history
    cols = [c for c in HISTORY_VALUE_COLUMNS if c != KEY]
    a = history.as_of(hist, KEY, start).select(KEY, F.struct(*cols).alias("a"))
    b = history.as_of(hist, KEY, end).select(KEY, F.struct(*cols).alias("b"))
    j = a.join(b, KEY, "full")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(cols)]),
        lambda x: x.isNotNull(),
    )
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
    out = j.select(KEY, change.alias("change"), changed.alias("_changed"))
    return out.where((F.col("change") != "changed") | (F.size("_changed") > 0)).select(
        KEY,
        "change",
        F.when(F.col("change") == "changed", F.col("_changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
