"""Scalar Column expressions used by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from strata.functions.columns import (
    blank_to_null,
    email_domain,
    file_version,
    prefs_json,
    round_half_even,
    text_or_empty,
    region_of_version,
)

__all__ = [
    "blank_to_null",
    "email_domain",
    "file_version",
    "prefs_json",
    "round_half_even",
    "text_or_empty",
    "region_of_version",
]
