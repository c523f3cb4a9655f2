"""The Spark replay against a plain-Python model of the Type 2 merge."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators import scd2

COLS = ["a", "b"]
T0 = dt.datetime(2020, 1, 1)


def model(history, batches, null_safe):
    """Apply batches one after another, row by row, exactly as specified."""
    rows = [dict(r) for r in history]
    for version, ts, batch in batches:
        before = [dict(r) for r in rows]
        for r in batch:
            new = {"key": r["key"], **{c: r[c] for c in COLS}, "is_current": "Y", "etl_datetime": ts, "created_by": version, "deactivated_date": None}
            if r["key"] is None:
                rows.append(new)
                continue
            opened = [x for x in before if x["key"] == r["key"] and x["is_current"] == "Y"]
            if not opened:
                rows.append(new)
                continue
            o = max(opened, key=lambda x: (x["created_by"], x["etl_datetime"]))
            if null_safe:
                diff = any(o[c] != r[c] for c in COLS)
            else:
                diff = any(o[c] is not None and r[c] is not None and o[c] != r[c] for c in COLS)
            if o["created_by"] <= version and diff:
                for x in rows:
                    if x["key"] == r["key"] and x["is_current"] == "Y":
                        x["is_current"], x["deactivated_date"] = "N", ts
                rows.append(new)
    return rows


def canon(rows):
    return sorted(
        (tuple((k, r[k]) for k in ["key", *COLS, "is_current", "etl_datetime", "created_by", "deactivated_date"]) for r in rows),
        key=repr,
    )


value = st.sampled_from([None, "x", "y"])
hist_row = st.fixed_dictionaries(
    {"key": st.sampled_from(["a", "b", "c", None]), "a": value, "b": value, "is_current": st.sampled_from(["Y", "N"]), "v": st.integers(0, 2)}
)
batch_rows = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.tuples(value, value), max_size=4)


@settings(max_examples=8, deadline=None)
@given(
    hist=st.lists(hist_row, max_size=6),
    batches=st.lists(st.tuples(st.integers(1, 6), batch_rows, st.booleans()), min_size=1, max_size=4),
    null_safe=st.booleans(),
)
def test_replay_matches_model(spark, hist, batches, null_safe):
    history = [
        {
            "key": h["key"], "a": h["a"], "b": h["b"], "is_current": h["is_current"],
            "etl_datetime": T0 + dt.timedelta(hours=i), "created_by": f"{h['v']:03d}",
            "deactivated_date": None if h["is_current"] == "Y" else T0 + dt.timedelta(days=1),
        }
        for i, h in enumerate(hist)
    ]
    # One batch per version; a batch may also carry a null-key row.
    seen, plan = set(), []
    for v, rows, with_null in batches:
        if v in seen:
            continue
        seen.add(v)
        batch = [{"key": k, "a": a, "b": b} for k, (a, b) in rows.items()]
        if with_null:
            batch.append({"key": None, "a": "x", "b": None})
        plan.append((f"{v:03d}", T0 + dt.timedelta(days=10 + v), batch))
    plan.sort()
    want = model(history, plan, null_safe)

    schema = "key string, a string, b string, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp"
    hist_df = spark.createDataFrame([tuple(r.values()) for r in history], schema)
    rows = [(r["key"], r["a"], r["b"], v, ts) for v, ts, batch in plan for r in batch]
    batch_df = spark.createDataFrame(rows, "key string, a string, b string, created_by string, batch_ts timestamp")
    got = scd2.replay(hist_df, batch_df, "key", null_safe=null_safe).collect()
    assert canon(r.asDict() for r in got) == canon(want)
