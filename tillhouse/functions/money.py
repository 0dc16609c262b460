"""Exact sums and ratios. Monetary values are always decimal, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tillhouse.tables import MONEY, PERCENT


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def ratio(numerator: Column, count: Column) -> Column:
    """Return ``numerator / count`` rounded half away from zero to four places, or null if ``count`` is 0."""
    return try_divide(numerator.cast("decimal(26,4)"), count).cast(MONEY)


def average(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` as a monetary value, or 0 if ``count`` is 0."""
    return coalesce(ratio(amount, count), lit(0).cast(MONEY))


def percentage(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of ``total_count``, or 0 if ``total_count`` is 0."""
    return average(count * 100, total_count).cast(PERCENT)
