"""Erasing customers who asked to be forgotten."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_key(key: str | Column) -> Column:
    """A key without surrounding spaces and with a-z as A-Z; other letters stay."""
    return F.translate(F.trim(key), string.ascii_lowercase, string.ascii_uppercase)


def without(rows: DataFrame, key: str, requests: DataFrame) -> DataFrame:
    """``rows`` without those of requested customers; repeats and rows without a key stay.

    ``requests`` has one column of keys; case and surrounding spaces do not matter."""
    asked = requests.select(normal_key(F.col(requests.columns[0])).alias("_asked")).distinct()
    return rows.join(asked, normal_key(F.col(key)) == F.col("_asked"), "left_anti")


def erased_counts(rows: DataFrame, key: str, version: Column, requests: DataFrame) -> DataFrame:
    """``version``, ``c_customer_id`` (in normal form) and ``rows_erased`` of what
    :func:`without` leaves out."""
    asked = requests.select(normal_key(F.col(requests.columns[0])).alias("c_customer_id")).distinct()
    named = rows.select(version.alias("version"), normal_key(F.col(key)).alias("c_customer_id"))
    return named.join(asked, "c_customer_id", "left_semi").groupBy("version", "c_customer_id").agg(F.count(F.lit(1)).alias("rows_erased"))
