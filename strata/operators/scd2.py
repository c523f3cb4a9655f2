"""Slowly-changing-dimension Type 2 history maintenance.

The history table holds one row per stored version of an entity plus four
audit columns: the current flag (``'Y'``/``'N'``), the ingest time, the batch
version that created the row and the deactivation time (null while open).

Semantics of applying one batch (version ``v``, batch time ``t``):

* a row whose non-null key is nowhere in the history is inserted (new key);
* a row whose key has history rows but none open is inserted (re-opened key);
* a row whose key's open row ``O`` (greatest version, then latest ingest time)
  satisfies ``O.version <= v`` and differs from it in some compared column is
  inserted, and every open row of that key is closed at ``t``;
* nothing else changes: absent keys stay current and late changes are dropped;
* null-key rows are appended with every batch and never expire.

"Differs" is null-unaware by default (a change from or to null alone creates no
version); ``null_safe=True`` compares with ``IS DISTINCT FROM`` over the
columns a batch actually carries.

Many batches are applied in one pass by :func:`replay`: one shuffle groups each
key's pending rows (at most one per batch, because conflicting keys are set
aside before the merge), and a higher-order ``aggregate`` folds them in batch
order against the key's open row.  This is exact, also where comparing each
row with its predecessor (``lag``) is not: for ``A, null, B`` the fold compares
``B`` with the last kept row ``A``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Audit:
    """Names of the four audit columns of a history table."""

    is_current: str = "is_current"
    etl_datetime: str = "etl_datetime"
    created_by: str = "created_by"
    deactivated_date: str = "deactivated_date"

    @property
    def names(self) -> list[str]:
        return [self.is_current, self.etl_datetime, self.created_by, self.deactivated_date]

    @classmethod
    def upper(cls) -> Audit:
        return cls("IS_CURRENT", "ETL_DATETIME", "CREATED_BY", "DEACTIVATED_DATE")


LOWER = Audit()
UPPER = Audit.upper()


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def differs(
    old: Column,
    new: Column,
    columns: Sequence[str],
    null_safe: bool = False,
    present: Column | None = None,
) -> Column:
    """True when struct ``new`` differs from struct ``old`` in some column.

    Null-unaware: both values non-null and unequal.  Null-safe: distinct, with
    nulls compared as values, only over columns flagged in ``present``.
    """
    terms = []
    for c in columns:
        a, b = old[c], new[c]
        if null_safe:
            term = ~a.eqNullSafe(b)
            if present is not None:
                term = present[c] & term
        else:
            term = F.coalesce(a != b, F.lit(False))
        terms.append(term)
    if not terms:
        return F.lit(False)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def _open(audit: Audit) -> Column:
    return F.coalesce(_q(audit.is_current) == F.lit("Y"), F.lit(False))


def open_row_state(history: DataFrame, key: str, columns: Sequence[str], audit: Audit = LOWER) -> DataFrame:
    """One row per key of ``history`` that has an open row: the key and that row ``o``.

    ``o`` is a struct ``(v, t, vals)`` of the open row with the greatest version
    then latest ingest time.  Closed rows take no part in a merge and are filtered
    out by the scan.  Computed with a partial (map-side) aggregate, so hot keys
    cost no skew.
    """
    o = F.struct(
        _q(audit.created_by).alias("v"),
        _q(audit.etl_datetime).alias("t"),
        F.struct([_q(c) for c in columns]).alias("vals"),
    )
    return (
        history.where(_q(key).isNotNull() & (_q(audit.is_current) == F.lit("Y")))
        .groupBy(_q(key).alias(key))
        .agg(F.max(o).alias("o"))
    )


def new_rows(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key is nowhere in the history, open or closed.

    A left anti join never matches a null key, so null-key rows always qualify.
    """
    keys = history.select(_q(key).alias(key)).where(_q(key).isNotNull())
    return batch.join(keys, on=key, how="left_anti").select(batch.columns)


def changed_rows(
    batch: DataFrame,
    history: DataFrame,
    key: str,
    audit: Audit = LOWER,
    null_safe: bool = False,
) -> DataFrame:
    """Batch rows that change their key's open row and are not older than it.

    Compared columns are those in both the batch and the history, other than
    the audit columns.  The batch version is read from its ``created_by``
    column (named by ``audit``).
    """
    audit_set = set(audit.names)
    cols = [c for c in batch.columns if c in history.columns and c not in audit_set and c != key]
    state = open_row_state(history, key, cols, audit)
    b = batch.alias("b")
    joined = b.join(state.alias("s"), on=key, how="inner")
    cond = (F.col("o.v") <= F.col(f"b.`{audit.created_by}`")) & differs(
        F.col("o.vals"), F.struct([F.col(f"b.`{c}`") for c in cols]), cols, null_safe
    )
    return joined.where(cond).select([F.col(f"b.`{c}`").alias(c) for c in batch.columns])


def expire(history: DataFrame, key: str, run_ts, audit: Audit = LOWER) -> DataFrame:
    """Close every open row that is not the newest of its key.

    Among a key's open rows the one with the greatest version, then latest
    ingest time, stays open; the others get ``'N'`` and ``run_ts``.  Closed rows
    keep their deactivation time; null-key rows never expire.  The window is
    partitioned by key and only covers open rows.
    """
    ts = F.lit(run_ts).cast("timestamp") if not isinstance(run_ts, Column) else run_ts
    is_open = _open(audit) & _q(key).isNotNull()
    w = Window.partitionBy(_q(key)).orderBy(_q(audit.created_by).desc(), _q(audit.etl_datetime).desc())
    opened = history.where(is_open).withColumn("_rn", F.row_number().over(w))
    closed = opened.withColumns(
        {
            audit.is_current: F.when(F.col("_rn") > 1, F.lit("N")).otherwise(_q(audit.is_current)),
            audit.deactivated_date: F.when(F.col("_rn") > 1, ts).otherwise(_q(audit.deactivated_date)),
        }
    ).drop("_rn")
    return history.where(~is_open).unionByName(closed).select(history.columns)


def _align(df: DataFrame, columns: Sequence[str], types: dict) -> DataFrame:
    """Select ``columns`` in order, adding missing ones as typed nulls."""
    out = []
    for c in columns:
        if c in df.columns:
            out.append(_q(c).cast(types[c]).alias(c) if c in types else _q(c))
        else:
            out.append(F.lit(None).cast(types.get(c, T.StringType())).alias(c))
    return df.select(out)


def replay(
    history: DataFrame,
    batches: DataFrame,
    key: str,
    *,
    audit: Audit = LOWER,
    batch_ts: str = "batch_ts",
    order: Sequence[str] | None = None,
    null_safe: bool = False,
    present: str | None = None,
    parts: bool = False,
    tag: str | None = None,
    materialize: bool = False,
    stored: bool = False,
) -> DataFrame | dict[str, DataFrame]:
    """Apply every batch in ``batches`` to ``history``, one after another.

    ``batches`` holds the value columns (key included), the version in the
    ``created_by`` column, the batch time in ``batch_ts`` and optionally
    ordering columns (``order``; default: the version) and ``present``, a struct
    of booleans telling which columns each batch carries (null-safe mode).  A
    non-null key must have at most one row per batch.

    Columns of the batches that the history lacks are appended (schema
    evolution); old rows read null there.  The result has the history's columns
    in order followed by the new ones, and equals merging the batches one by
    one with :func:`merge_batch`.  With ``parts=True`` the pieces come back
    separately: ``untouched`` and ``reopened`` history rows (``closed``: those
    this replay closed, with their new values), ``inserted`` versions and
    ``null_keys`` rows, and ``late``: batch rows dropped because they differ from an
    open row of a greater version at their turn.  With ``tag`` set, the single result carries a column
    of that name telling each row's origin: 'untouched', 'kept_open',
    'closed', 'inserted' or 'null_key'.

    Open rows and batch rows meet in one join by key, whose rows are the result, so open
    rows are shuffled once.  The batch rows feed two branches and the parts several:
    ``materialize=True`` checkpoints them (reliably, under the session's checkpoint
    folder) so that each is computed once.  ``stored`` says that the batches come from
    files already.
    """
    if materialize and not stored:
        batches = batches.checkpoint(eager=True)
    order = list(order or [audit.created_by])
    audit_set = set(audit.names)
    helper = set(order) | {batch_ts} | ({present} if present else set())
    batch_values = [c for c in batches.columns if c not in audit_set and c not in helper]
    if key not in batch_values:
        raise ValueError(f"batches lack key column {key!r}")
    hist_values = [c for c in history.columns if c not in audit_set]
    all_values = hist_values + [c for c in batch_values if c not in hist_values]
    out_columns = list(history.columns) + [c for c in batch_values if c not in hist_values]

    types = {f.name: f.dataType for f in history.schema.fields}
    for f in batches.schema.fields:
        types.setdefault(f.name, f.dataType)
    compare = [c for c in all_values if c != key]

    hist = _align(history, out_columns, types)
    vals = F.struct([_q(c).cast(types[c]).alias(c) if c in batches.columns else F.lit(None).cast(types[c]).alias(c) for c in compare])

    row_fields = [
        F.struct([_q(c) for c in order]).alias("ord"),
        _q(audit.created_by).cast("string").alias("v"),
        _q(batch_ts).cast("timestamp").alias("ts"),
        vals.alias("vals"),
    ]
    if null_safe:
        if present:
            pres = F.struct([F.coalesce(F.col(f"`{present}`.`{c}`"), F.lit(False)).alias(c) if c in batch_values else F.lit(False).alias(c) for c in compare])
        else:
            pres = F.struct([F.lit(c in batch_values).alias(c) for c in compare])
        row_fields.append(pres.alias("p"))
    keyed = batches.where(_q(key).isNotNull())
    grouped = keyed.groupBy(_q(key).cast(types[key]).alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct(row_fields))).alias("_rows")
    )
    # Every open row learns its key's newest one, and one of them passes on the key's new versions.
    newest = Window.partitionBy(_q(key)).orderBy([_q(c).desc() for c in (audit.created_by, audit.etl_datetime, *compare)])
    state = F.struct(_q(audit.created_by).alias("v"), F.struct([_q(c) for c in compare]).alias("vals"))
    opened = hist.where(_q(key).isNotNull() & (_q(audit.is_current) == F.lit("Y"))).withColumns(
        {"_o": F.first(state).over(newest.rowsBetween(Window.unboundedPreceding, 0)), "_first": F.row_number().over(newest) == 1}
    )

    none = F.slice("_rows", 1, 0)
    init = F.struct(
        F.col("_o").isNotNull().alias("has_open"),
        F.col("_o.v").alias("ov"),
        F.col("_o.vals").alias("ovals"),
        none.alias("ins"),
        *([none.alias("late")] if parts else []),
    )

    def step(acc: Column, x: Column) -> Column:
        diff = differs(acc["ovals"], x["vals"], compare, null_safe, x["p"] if null_safe else None)
        late = [F.when(acc["has_open"] & (acc["ov"] > x["v"]) & diff, F.concat(acc["late"], F.array(x))).otherwise(acc["late"]).alias("late")] if parts else []
        kept = F.struct(acc["has_open"].alias("has_open"), acc["ov"].alias("ov"), acc["ovals"].alias("ovals"), acc["ins"].alias("ins"), *late)
        inserted = F.struct(
            F.lit(True).alias("has_open"),
            x["v"].alias("ov"),
            x["vals"].alias("ovals"),
            F.concat(acc["ins"], F.array(x)).alias("ins"),
            *([acc["late"].alias("late")] if parts else []),
        )
        return F.when(~acc["has_open"] | ((acc["ov"] <= x["v"]) & diff), inserted).otherwise(kept)

    folded = opened.join(grouped, _q(key) == F.col("_key"), "full_outer").withColumn("_end", F.aggregate("_rows", init, step))
    folded = folded.withColumns({"_ins": F.col("_end.ins"), "_close_ts": F.get(F.col("_end.ins"), 0)["ts"]})
    origin = tag or "_origin"

    def delivered(x: Column, current: Column, time: Column | None, closed: Column, name: str) -> Column:
        """A batch row in the columns of the history."""
        audits = {audit.is_current: current, audit.etl_datetime: time, audit.created_by: x["v"], audit.deactivated_date: closed}
        values = {c: F.coalesce(key, "_key") if c == key else x["vals"][c] for c in out_columns if c not in audit_set}
        return F.struct([(values | audits)[c].cast(types[c]).alias(c) for c in out_columns] + [F.lit(name).alias(origin)])

    # Each inserted row is closed by the next inserted row of its key, and the first one
    # closes every open row of the key.
    after = lambda i: F.get(F.col("_ins"), i + 1)["ts"]
    versions = F.transform(
        "_ins", lambda x, i: delivered(x, F.when(after(i).isNull(), "Y").otherwise("N"), x["ts"], after(i), "inserted")
    )
    if parts:
        unset = F.lit(None)
        versions = F.concat(versions, F.transform("_end.late", lambda x: delivered(x, unset, unset, unset, "late")))
    closes = F.col("_close_ts").isNotNull()
    changed = {
        audit.is_current: F.when(closes, F.lit("N")).otherwise(_q(audit.is_current)),
        audit.deactivated_date: F.coalesce("_close_ts", _q(audit.deactivated_date)),
    }
    old = F.array(
        F.struct(
            [changed.get(c, _q(c)).cast(types[c]).alias(c) for c in out_columns]
            + [F.when(closes, F.lit("closed")).otherwise(F.lit("kept_open")).alias(origin)]
        )
    )
    rows = F.when(F.col("_first").isNull(), versions).when(F.col("_first") & F.col("_ins").isNotNull(), F.concat(old, versions)).otherwise(old)
    met = folded.select(F.explode(rows).alias("_row")).select("_row.*")

    untouched = hist.where(~(_open(audit) & _q(key).isNotNull()))
    null_key_rows = batches.where(_q(key).isNull()).select(
        [
            (_q(c).cast(types[c]).alias(c) if c in batches.columns else F.lit(None).cast(types[c]).alias(c))
            for c in out_columns
            if c not in audit_set
        ]
        + [
            F.lit("Y").alias(audit.is_current),
            _q(batch_ts).cast("timestamp").alias(audit.etl_datetime),
            _q(audit.created_by).cast("string").alias(audit.created_by),
            F.lit(None).cast("timestamp").alias(audit.deactivated_date),
        ]
    ).select(out_columns)

    if parts:
        if materialize:
            met = met.checkpoint(eager=True)
        late_columns = [c for c in out_columns if c not in audit_set] + [audit.created_by]
        return {
            "late": met.where(F.col(origin) == "late").select([_q(c) for c in late_columns]),
            "untouched": untouched,
            "reopened": met.where(F.col(origin).isin("closed", "kept_open")).select(out_columns),
            "closed": met.where(F.col(origin) == "closed").select(out_columns),
            "inserted": met.where(F.col(origin) == "inserted").select(out_columns),
            "null_keys": null_key_rows,
        }
    merged = (
        untouched.withColumn(origin, F.lit("untouched"))
        .unionByName(met)
        .unionByName(null_key_rows.withColumn(origin, F.lit("null_key")))
    )
    return merged if tag else merged.select(out_columns)


def merge_batch(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    batch_ts,
    *,
    audit: Audit = LOWER,
    null_safe: bool = False,
    materialize: bool = False,
) -> DataFrame:
    """Apply one batch (version in its ``created_by`` column) at time ``batch_ts``."""
    ts = batch_ts if isinstance(batch_ts, Column) else F.lit(batch_ts).cast("timestamp")
    b = batch.withColumn("_batch_ts", ts)
    return replay(history, b, key, audit=audit, batch_ts="_batch_ts", null_safe=null_safe, materialize=materialize)


def empty_history(spark, schema: T.StructType, audit: Audit = LOWER) -> DataFrame:
    """An empty history with the given value columns followed by the audit columns."""
    fields = list(schema.fields) + [
        T.StructField(audit.is_current, T.StringType()),
        T.StructField(audit.etl_datetime, T.TimestampType()),
        T.StructField(audit.created_by, T.StringType()),
        T.StructField(audit.deactivated_date, T.TimestampType()),
    ]
    return spark.createDataFrame([], T.StructType(fields))
