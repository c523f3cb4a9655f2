"""Staged CSV batches: all-text files with a header, one folder per batch.

Writer and reader options are chosen so that text survives exactly: quotes are
doubled (RFC 4180) rather than backslash-escaped, leading and trailing spaces
are kept, values with line breaks are quoted and read back with ``multiLine``,
and the empty string is written as an empty field, which reads back as null
(the warehouse treats both alike).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.snapshots import open_partitions

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}


def write_batches(df: DataFrame, root: str, batch: str = "batch") -> None:
    """Write each batch as CSV below ``<root>/<batch>=<version>/``.

    Dynamic partition overwrite replaces an earlier staged batch of the same
    version and leaves the other batches in place.  ``batch`` is a copy of the
    version, so the audit column itself stays inside the files.  The rebalance
    hint groups rows by batch but lets adaptive execution split a large batch
    over several tasks (and files) and merge small ones, so no delivery is
    written by a single task.
    """
    with open_partitions(df.sparkSession, 16):
        (
            df.hint("rebalance", batch)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**WRITE_OPTIONS)
            .partitionBy(batch)
            .csv(root)
        )


def read_batches(spark: SparkSession, root: str, columns: Sequence[str], batch: str = "batch") -> DataFrame:
    """Read staged batches as text columns by header name, plus the batch column.

    With ``enforceSchema`` off, every file's header must name the expected
    columns, so files are never matched by position.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField(batch, T.StringType())])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(root)
