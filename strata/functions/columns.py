"""Column-level building blocks.

Each function takes and returns a :class:`pyspark.sql.Column`; none uses a
Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(address: str | Column) -> Column:
    """Second ``@``-separated token of an address.

    ``a@x.com`` -> ``x.com``, ``a@b@c`` -> ``b``, ``a@`` -> ``''``; no ``@`` or a
    null address gives null.  No trimming or case folding.  ``F.get`` returns
    null for a missing element where ``[1]`` would raise under ANSI mode.
    """
    return F.get(F.split(_col(address), "@", -1), 1)


def file_version(file_name: str | Column) -> Column:
    """Batch version: the file name without its last extension.

    ``customer_20240304_r000.txt`` -> ``customer_20240304_r000``,
    ``c.txt.gz`` -> ``c.txt``; a name without ``.`` is its own version.
    """
    return F.regexp_replace(_col(file_name), r"\.[^.]*$", "")


def region_of_version(version: str | Column) -> Column:
    """The ``_``-separated token of the form ``r`` + three digits, if any."""
    return F.regexp_extract(_col(version), r"(?:^|_)(r[0-9]{3})(?:_|$)", 1)


def round_half_even(value: str | Column) -> Column:
    """Round a double to a whole number, exact halves to the even neighbour.

    ``rint`` rounds ties to even (``round`` would send them away from zero).
    NaN and null give null; the result is a ``bigint``.
    """
    v = _col(value)
    return F.when(F.isnan(v), F.lit(None)).otherwise(F.rint(v)).cast("long")


def blank_to_null(value: str | Column) -> Column:
    """Empty text becomes null; white space, padding and ``'NA'`` stay."""
    return F.nullif(_col(value), F.lit(""))


def text_or_empty(value: str | Column) -> Column:
    """Render a value as text for an all-text staged file, null as ``''``."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


def prefs_json(prefs: str | Column) -> Column:
    """Compact JSON text of a struct, fields in declared order, null fields omitted."""
    return F.to_json(_col(prefs))
