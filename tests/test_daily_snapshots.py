"""Daily snapshots of a small history against a plain search of every day."""

import datetime as dt

from strata.operators.history import daily_snapshots

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


def test_daily_snapshots(spark):
    # Key, first and last moment in days from the start, version: overlaps, gaps, rows of one day, a key with very many rows.
    rows = [("A", 0.5, 3.0, "v1"), ("A", 1.2, None, "v2"), ("A", 1.2, 2.0, "v3"), ("B", 0.1, 0.9, "v1"), ("B", 4.0, 5.0, "v2"), (None, 0.0, None, "v1")]
    rows += [("C", i / 50, None if i % 3 else i / 50 + 2, f"v{i:03d}") for i in range(300)]
    stored = [(k, i, "Y", START + a * DAY, v, None if b is None else START + b * DAY) for i, (k, a, b, v) in enumerate(rows)]
    history = spark.createDataFrame(stored, "k string, n int, is_current string, etl_datetime timestamp, created_by string, deactivated_date timestamp")
    expected = set()
    for d in range(6):
        end = START + (d + 1) * DAY - dt.timedelta(microseconds=1)
        for key in "ABC":
            valid = [(v, t, n) for k, n, _, t, v, stop in stored if k == key and t <= end and (stop is None or end < stop)]
            if valid:
                expected.add(((START + d * DAY).date(), key, max(valid)[2]))
    found = daily_snapshots(history, "k")
    assert sorted((r["snapshot_date"], r["k"], r["n"]) for r in found.collect()) == sorted(expected)
    later = daily_snapshots(history, "k", after=dt.date(2024, 1, 3))
    assert {(r["snapshot_date"], r["k"], r["n"]) for r in later.collect()} == {e for e in expected if e[0] > dt.date(2024, 1, 3)}
    # Rows are shuffled as stored and expanded into days afterwards.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("sequence(") < plan.index("Aggregate")
