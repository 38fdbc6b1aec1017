"""Sums and ratios. Monetary values use decimals; only ratios are floating point."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of amounts matching `where`; nulls and empty sums count as zero."""
    return to_money(_conditional_sum(amount, where))


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or quantity with zero."""
    return F.coalesce(value, F.lit(0))


def integer_sum(value: Column | str, where: Column | None = None) -> Column:
    """Sum the counts or quantities matching `where`; nulls and empty sums count as zero."""
    return zero_if_null(_conditional_sum(value, where))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is null or zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from `previous`, or null if `previous` is null or zero."""
    return safe_divide(_to_column(current) - _to_column(previous), previous)


def share_of_total(value: str, *partition_cols: str) -> Column:
    """Return a value's share of its window partition total, or null if the total is zero.

    Intended for partitions with only a few rows.
    """
    return safe_divide(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def _conditional_sum(value: Column | str, where: Column | None) -> Column:
    return F.sum(value if where is None else F.when(where, _to_column(value)))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
