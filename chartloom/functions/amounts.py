"""Arithmetic helpers for monetary amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, when

from chartloom.functions.parsing import ColumnOrName


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def truncated_total(value: ColumnOrName) -> Column:
    """Return ``total`` truncated toward zero to an integer."""
    return total(value).try_cast("bigint")


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, ties away from zero, avoiding ``round``'s string conversion."""
    rounded = rint(value)
    is_tie = F.abs(value - rounded) == 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_tie, value + signum(value) * 0.5).otherwise(rounded + 0.0)
