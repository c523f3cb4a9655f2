"""Load a multi-batch feed into a fresh Type 2 history.

The feed is one DataFrame holding every batch; a batch column names each row's
batch (its version) and a batch-time column its load time.  The steps are the
job spec's: email domain, drop personal data, per-batch de-duplication, then
rounding of balances and the merge in batch order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.operators.transforms import apply_transformations, round_floats
from strata.session import work_root


def history_from_feed(
    feed: DataFrame,
    key: str,
    transformations: Sequence[dict],
    *,
    batch: str = "batch",
    batch_ts: str = "batch_ts",
    audit: scd2.Audit = scd2.UPPER,
    null_safe: bool = False,
) -> DataFrame:
    """Transform each batch, round floats, and replay the batches in version
    order into an empty history (no pre-existing rows)."""
    helper = [batch, batch_ts]
    rows = apply_transformations(feed, transformations, batch_columns=helper)
    values = [c for c in rows.columns if c not in helper]
    rounded = round_floats(rows.select(values)).columns  # names only
    prepared = round_floats(rows).withColumn(audit.created_by, F.col(batch).cast("string"))
    # Rows equal only after rounding are one row.
    prepared = prepared.select(rounded + [audit.created_by, batch_ts]).dropDuplicates()
    empty = scd2.empty_history(feed.sparkSession, prepared.select(rounded).schema, audit)
    work_root(feed.sparkSession)
    return scd2.replay(
        empty, prepared, key, audit=audit, batch_ts=batch_ts, null_safe=null_safe, materialize=True
    )
