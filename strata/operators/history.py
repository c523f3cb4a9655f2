"""Reading and auditing a Type 2 history table.

A key's rows are ordered by version (``created_by``), then ingest time.  One-
row-per-key results use a partial aggregate of ``max(struct(order, row))``
rather than a window, so a key with very many versions is combined map-side.
Per-key windows are used only where every row needs its neighbour; a key's
history is as long as the number of versions stored for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.scd2 import LOWER, Audit


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _ordered_pick(df: DataFrame, key: str, columns: Sequence[str], audit: Audit, group: Sequence[str] = ()) -> DataFrame:
    """Per (group, key): the row with the greatest version, then latest ingest time."""
    row = F.struct(
        _q(audit.created_by).alias("_v"),
        _q(audit.etl_datetime).alias("_t"),
        F.struct([_q(c) for c in columns]).alias("_r"),
    )
    return df.groupBy([_q(g) for g in group] + [_q(key)]).agg(F.max(row).alias("_m")).select(
        [_q(g) for g in group] + [F.col(f"_m._r.`{c}`").alias(c) for c in columns]
    )


def dimension_columns(history: DataFrame, audit: Audit = LOWER) -> list[str]:
    """Value columns followed by ingest time and version."""
    values = [c for c in history.columns if c not in set(audit.names)]
    return values + [audit.etl_datetime, audit.created_by]


def current_rows(history: DataFrame, key: str, audit: Audit = LOWER) -> DataFrame:
    """The open version of every non-null key (newest when several are open)."""
    opened = history.where((_q(audit.is_current) == "Y") & _q(key).isNotNull())
    return _ordered_pick(opened, key, dimension_columns(history, audit), audit)


def valid_at(history: DataFrame, as_of: Column, audit: Audit = LOWER) -> Column:
    """Row valid at ``as_of``: started at or before it and not yet deactivated."""
    return (_q(audit.etl_datetime) <= as_of) & (
        _q(audit.deactivated_date).isNull() | (as_of < _q(audit.deactivated_date))
    )


def as_of(history: DataFrame, key: str, ts, audit: Audit = LOWER) -> DataFrame:
    """The dimension as valid at ``ts``, from validity intervals (flag ignored)."""
    t = ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp")
    valid = history.where(_q(key).isNotNull() & valid_at(history, t, audit))
    return _ordered_pick(valid, key, dimension_columns(history, audit), audit)


def daily_snapshots(history: DataFrame, key: str, audit: Audit = LOWER, after=None) -> DataFrame:
    """One dimension snapshot per UTC day from the first to the last ingest day.

    Day ``D`` shows the rows valid at the end of ``D``.  A row valid over
    ``[start, end)`` appears on days ``date(start)`` to ``date(end) - 1``
    (to the last day when open).  Rows meet by key before they are expanded into
    days, so the shuffle holds stored rows, not snapshots.  Of a key's rows valid
    on the same days only the newest can show, which bounds what a key brings
    together by the number of days, however many rows it has.
    ``after`` restricts the output to days after that date.
    """
    t0 = F.to_date(_q(audit.etl_datetime))
    bounds = history.agg(F.min(t0).alias("lo"), F.max(t0).alias("hi")).first()
    if bounds["lo"] is None:
        return history.select(F.lit(None).cast("date").alias("snapshot_date"), *dimension_columns(history, audit)).limit(0)
    lo, hi = bounds["lo"], bounds["hi"]
    first = F.greatest(t0, F.lit(lo))
    last = F.least(
        F.coalesce(F.date_sub(F.to_date(_q(audit.deactivated_date)), 1), F.lit(hi)),
        F.lit(hi),
    )
    # A row deactivated exactly at midnight is not valid at the end of the day before.
    shown = history.where(_q(key).isNotNull()).withColumn("_first", first).withColumn("_last", last)
    if after is not None:
        shown = shown.withColumn("_first", F.greatest("_first", F.date_add(F.lit(after).cast("date"), 1)))
    shown = shown.where(F.col("_first") <= F.col("_last"))
    columns = dimension_columns(history, audit)
    row = F.struct(_q(audit.created_by).alias("_v"), _q(audit.etl_datetime).alias("_t"), F.struct([_q(c) for c in columns]).alias("_r"))
    spans = shown.groupBy(_q(key), "_first", "_last").agg(F.max(row).alias("_m"))
    spans = spans.groupBy(_q(key)).agg(F.sort_array(F.collect_list(F.struct("_m", "_first", "_last")), asc=False).alias("_spans"))
    day = F.explode(F.sequence(F.array_min("_spans._first"), F.array_max("_spans._last"), F.expr("INTERVAL 1 DAY")))
    valid = F.filter("_spans", lambda s: F.col("snapshot_date").between(s["_first"], s["_last"]))
    picked = spans.select("_spans", day.alias("snapshot_date")).select("snapshot_date", F.explode(F.slice(valid, 1, 1)).alias("_s"))
    return picked.select("snapshot_date", *[F.col(f"_s._m._r.`{c}`").alias(c) for c in columns])


def _key_order(key: str, audit: Audit, columns: Sequence[str] = ()) -> Window:
    """A key's rows by version, then ingest time.  Rows tied on both are put in
    a fixed order: the one still open last, then by the other ``columns``."""
    ties = [_q(audit.deactivated_date).asc_nulls_last()] + [_q(c).asc_nulls_first() for c in columns if c != key]
    return Window.partitionBy(_q(key)).orderBy(_q(audit.created_by), _q(audit.etl_datetime), *ties, _q(audit.is_current).asc_nulls_first())


def _values(df: DataFrame, audit: Audit) -> list[str]:
    return [c for c in df.columns if c not in set(audit.names)]


def validity_intervals(history: DataFrame, key: str, audit: Audit = LOWER) -> DataFrame:
    """Contiguous ``[valid_from, valid_to)`` per stored version; the last is open."""
    w = _key_order(key, audit, _values(history, audit))
    nxt = F.lead(_q(audit.etl_datetime)).over(w)
    return (
        history.where(_q(key).isNotNull())
        .select(
            _q(key).alias(key),
            _q(audit.created_by).alias(audit.created_by),
            _q(audit.etl_datetime).alias("valid_from"),
            nxt.alias("valid_to"),
            F.lead(F.lit(1)).over(w).isNull().alias("is_latest"),
        )
    )


def attribute_changes(history: DataFrame, key: str, columns: Sequence[str], audit: Audit = LOWER) -> DataFrame:
    """Per column, how many stored versions differ from the key's previous one
    (null and value differ; two nulls do not).  Zero counts included."""
    w = _key_order(key, audit, _values(history, audit))
    flags = [
        F.when(F.lag(F.lit(1)).over(w).isNotNull() & ~_q(c).eqNullSafe(F.lag(_q(c)).over(w)), 1).otherwise(0).alias(c)
        for c in columns
    ]
    per_row = history.where(_q(key).isNotNull()).select(flags)
    sums = per_row.agg(*[F.sum(_q(c)).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(_q(c), F.lit(0)).cast("long").alias("changes")) for c in columns])
    return sums.select(F.inline(pairs))


def versions_per_key(history: DataFrame, key: str) -> DataFrame:
    return history.where(_q(key).isNotNull()).groupBy(_q(key).alias(key)).agg(F.count(F.lit(1)).alias("versions"))


def top_versions(history: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` keys with most stored versions, ranked; ties broken by key."""
    top = versions_per_key(history, key).orderBy(F.desc("versions"), F.asc(key)).limit(n)
    # At most n rows remain, so the ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.desc("versions"), F.asc(key))).cast("int")
    return top.select(rank.alias("rank"), _q(key).alias(key), F.col("versions").cast("long"))


def integrity_issues(history: DataFrame, key: str, audit: Audit = LOWER) -> DataFrame:
    """One row per (issue, key) with the number of rows involved.

    Issues: no_open_row, several_open_rows, open_but_deactivated,
    closed_without_date, bad_flag, overlap (a row deactivated after the next
    version started), and null_key (one row for all null-key rows).
    """
    w = _key_order(key, audit, _values(history, audit))
    # A row overlaps when it is deactivated after the next version started;
    # both rows of such a pair count as involved.
    per_key = (
        history.where(_q(key).isNotNull())
        .select(
            _q(key).alias(key),
            _q(audit.is_current).alias("_flag"),
            _q(audit.deactivated_date).alias("_deact"),
            F.lead(_q(audit.etl_datetime)).over(w).alias("_next"),
            F.row_number().over(w).alias("_pos"),
        )
        .withColumn("_ov", F.coalesce(F.col("_deact") > F.col("_next"), F.lit(False)))
        .withColumn(
            "_ov_prev",
            F.coalesce(F.lag("_ov").over(Window.partitionBy(key).orderBy("_pos")), F.lit(False)),
        )
    )
    agg = per_key.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_flag") == "Y").alias("open"),
        F.count_if((F.col("_flag") == "Y") & F.col("_deact").isNotNull()).alias("open_deact"),
        F.count_if((F.col("_flag") == "N") & F.col("_deact").isNull()).alias("closed_nodate"),
        F.count_if(~F.coalesce(F.col("_flag").isin("Y", "N"), F.lit(False))).alias("bad"),
        F.count_if(F.col("_ov") | F.col("_ov_prev")).alias("overlap"),
    )
    issues = F.array(
        F.struct(F.lit("no_open_row").alias("issue"), F.when(F.col("open") == 0, F.col("n")).alias("rows")),
        F.struct(F.lit("several_open_rows").alias("issue"), F.when(F.col("open") > 1, F.col("open")).alias("rows")),
        F.struct(F.lit("open_but_deactivated").alias("issue"), F.when(F.col("open_deact") > 0, F.col("open_deact")).alias("rows")),
        F.struct(F.lit("closed_without_date").alias("issue"), F.when(F.col("closed_nodate") > 0, F.col("closed_nodate")).alias("rows")),
        F.struct(F.lit("bad_flag").alias("issue"), F.when(F.col("bad") > 0, F.col("bad")).alias("rows")),
        F.struct(F.lit("overlap").alias("issue"), F.when(F.col("overlap") > 0, F.col("overlap")).alias("rows")),
    )
    keyed_issues = (
        agg.select(key, F.explode(issues).alias("e"))
        .where(F.col("e.rows").isNotNull())
        .select(F.col("e.issue").alias("issue"), _q(key).alias(key), F.col("e.rows").cast("long").alias("rows"))
    )
    nulls = (
        history.where(_q(key).isNull())
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 0)
        .select(F.lit("null_key").alias("issue"), F.lit(None).cast("string").alias(key), F.col("rows").cast("long"))
    )
    return keyed_issues.unionByName(nulls)


def repair(history: DataFrame, key: str, audit: Audit = LOWER) -> DataFrame:
    """A consistent Type 2 table: repeated rows once, per key the last version
    open and every other closed at the next version's start."""
    distinct = history.dropDuplicates()
    w = _key_order(key, audit, _values(history, audit))
    nxt = F.lead(_q(audit.etl_datetime)).over(w)
    last = F.lead(F.lit(1)).over(w).isNull()
    keyed = distinct.where(_q(key).isNotNull()).withColumns(
        {
            "_next": nxt,
            "_last": last,
        }
    )
    fixed = keyed.withColumns(
        {
            audit.is_current: F.when(F.col("_last"), F.lit("Y")).otherwise(F.lit("N")),
            audit.deactivated_date: F.when(F.col("_last"), F.lit(None).cast("timestamp")).otherwise(F.col("_next")),
        }
    ).select(history.columns)
    return fixed.unionByName(distinct.where(_q(key).isNull()))


def rollback(history: DataFrame, key: str, version: str, audit: Audit = LOWER) -> DataFrame:
    """The history without the rows of one version; each key's version before it takes over.

    Of a key's removed rows the last ingested hands its current flag and deactivation time
    to the key's row with the greatest version below ``version``, then the latest ingest
    time.  Of equal rows one takes over.  Keys without an earlier version, null keys and
    all other rows stay as they are.  What to hand over is found by one partial
    aggregate; only rows tied for it are numbered."""
    made, loaded = _q(audit.created_by), _q(audit.etl_datetime)
    end = _q(audit.deactivated_date)
    removed = F.struct(loaded.alias("t"), (_q(audit.is_current) == "Y").alias("open"), end.isNull().alias("endless"), end.alias("end"), _q(audit.is_current).alias("flag"))
    heirs = (
        history.where(_q(key).isNotNull())
        .groupBy(_q(key).alias("_key"))
        .agg(F.max(F.when(made == version, removed)).alias("_gone"), F.max(F.when(made < version, F.struct(made.alias("v"), loaded.alias("t")))).alias("_heir"))
        .where("_gone IS NOT NULL AND _heir IS NOT NULL")
    )
    left = history.where(~made.eqNullSafe(F.lit(version)))
    tied = left.join(heirs, (_q(key) == F.col("_key")) & (made == F.col("_heir.v")) & loaded.eqNullSafe(F.col("_heir.t")), "left")
    chosen = F.row_number().over(Window.partitionBy("_key").orderBy(end.desc_nulls_first(), *[_q(c).asc_nulls_first() for c in _values(history, audit)])) == 1
    handed = tied.where("_key IS NOT NULL").withColumn("_takes", chosen)
    values = {
        audit.is_current: F.when(F.col("_takes"), F.col("_gone.flag")).otherwise(_q(audit.is_current)),
        audit.deactivated_date: F.when(F.col("_takes"), F.col("_gone.end")).otherwise(end),
    }
    return tied.where("_key IS NULL").select(history.columns).unionByName(handed.withColumns(values).select(history.columns))


def disagreements(delivered: DataFrame, warehouse: DataFrame, key: str, columns: Sequence[str], audit: Audit = LOWER) -> DataFrame:
    """Keys on which the last delivered rows and the warehouse's current ones disagree.

    Both sides have one row per non-null key.  ``issue`` is 'missing' (not in the
    warehouse), 'unsourced' (never delivered) or 'different', with the sorted names of the
    unequal columns; nulls are equal to each other and to empty text in the warehouse."""
    side = lambda df, name: df.select(_q(key), F.struct(*columns, _q(audit.created_by).alias("_v")).alias(name))
    types = {f.name: f.dataType.simpleString() for f in warehouse.schema.fields}
    stored = lambda c: F.nullif(F.col(f"w.`{c}`"), F.lit("")) if types[c] == "string" else F.col(f"w.`{c}`")
    both = side(delivered, "d").join(side(warehouse, "w"), key, "full")
    unequal = F.array_compact(F.array(*[F.when(~F.col(f"d.`{c}`").eqNullSafe(stored(c)), F.lit(c)) for c in sorted(columns)]))
    issue = F.when(F.col("w").isNull(), "missing").when(F.col("d").isNull(), "unsourced").when(F.size(unequal) > 0, "different")
    found = both.withColumn("issue", issue).where("issue IS NOT NULL")
    named = F.when(F.col("issue") == "different", unequal).otherwise(F.array().cast("array<string>"))
    return found.select(key, "issue", named.alias("differing_columns"), F.col("d._v").alias("delivered_version"), F.col("w._v").alias("warehouse_version"))


def value_movements(history: DataFrame, key: str, column: str, audit: Audit = LOWER) -> DataFrame:
    """Month by month, how many keys each value of ``column`` gained, lost and exchanged.

    Months run from that of the first ingest time to that of the last, in the session's
    time zone.  A key's value at a moment is that of its row valid then (see :func:`as_of`;
    of tied rows the greatest value, null smallest).  Returns one row per month and value
    with ``opening``, ``joined``, ``moved_in``, ``moved_out``, ``lost`` and ``closing``;
    null is a value of its own, and values without any key in a month have no row.

    A row is expanded only over the month starts at which it is valid, and counts there as
    the end of one month and the start of the next, so one partial aggregate finds both."""
    begun, ended = _q(audit.etl_datetime), _q(audit.deactivated_date)
    bounds = history.agg(F.trunc(F.min(begun), "MM").alias("lo"), F.trunc(F.max(begun), "MM").alias("hi")).first()
    lo, hi = (F.lit(bounds[name]).cast("date") for name in ("lo", "hi"))
    month = F.trunc(begun, "MM")
    first = F.when(begun == month.cast("timestamp"), month).otherwise(F.add_months(month, 1))
    after_last = F.add_months(hi, 1)
    last = F.least(F.coalesce(F.trunc(ended - F.expr("INTERVAL 1 MICROSECOND"), "MM"), after_last), after_last)
    row = F.struct(_q(audit.created_by).alias("v"), begun.alias("t"), _q(column).alias("value"))
    valid = history.where(_q(key).isNotNull()).select(_q(key).alias("key"), row.alias("row"), first.alias("first"), last.alias("last"))
    valid = valid.where("first <= last").select("key", "row", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("moment"))
    sides = F.array(F.struct(F.col("moment").alias("month"), F.lit(True).alias("opens")), F.struct(F.add_months("moment", -1).alias("month"), F.lit(False).alias("opens")))
    valid = valid.select("key", "row", F.inline(sides)).where(F.col("month").between(lo, hi))
    states = valid.groupBy("key", "month").agg(F.max(F.when(F.col("opens"), F.col("row"))).alias("a"), F.max(F.when(~F.col("opens"), F.col("row"))).alias("b"))
    before, after = F.col("a").isNotNull(), F.col("b").isNotNull()
    moved = before & after & ~F.col("a.value").eqNullSafe(F.col("b.value"))
    none = F.lit(False)
    names = ("opening", "joined", "moved_in", "moved_out", "lost", "closing")
    side = lambda end, flags: F.struct(F.col(f"{end}.value").alias(column), *[flag.alias(name) for name, flag in zip(names, flags)])
    ends = F.array(side("a", (before, none, none, moved, before & ~after, none)), side("b", (none, after & ~before, moved, none, none, after)))
    counted = states.select("month", F.inline(ends)).where("opening OR closing")
    return counted.groupBy("month", _q(column)).agg(*[F.count_if(F.col(name)).alias(name) for name in names])
