"""Rounding, coercion and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def half_even(col: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to the even neighbour (98.5 -> 98)."""
    return F.bround(col, digits)


def loose_int(text: Column) -> Column:
    """Loose text to an integer: read as a decimal number, truncated toward zero.

    ``'7.7'`` gives 7, ``'24.0'`` gives 24, ``'-1'`` stays -1; NULL, empty or
    non-numeric text gives 0.  Going through double is needed because a direct
    cast of ``'7.7'`` to int is NULL; the pattern keeps out text such as ``'7d'``,
    which the cast would take for a number.
    """
    number = F.when(F.trim(text).rlike(_NUMBER), text.try_cast("double"))
    return F.coalesce(number.try_cast("int"), F.lit(0))


def loose_flag(text: Column) -> Column:
    """``'true'`` or ``'1'`` (case and surrounding blanks ignored) is true, all else false."""
    return F.coalesce(F.lower(F.trim(text)).isin("true", "1"), F.lit(False))


def occupancy_pct(bikes: Column, capacity: Column) -> Column:
    """Bikes over capacity in percent, one decimal, ties to even; capacity 0 gives 0.0.

    Divide first, then multiply by 100, so that 1 of 16 gives 6.25 and rounds to 6.2.
    """
    return half_even(F.coalesce(F.try_divide(bikes, capacity) * 100, F.lit(0.0)), 1)


def tenths(col: Column) -> Column:
    """A one-decimal value as an exact integer count of tenths."""
    return F.bround(col * 10, 0).cast("bigint")


def mean_tenths_half_even(tenths_sum: Column, n: Column) -> Column:
    """Mean of values given as a sum of tenths, rounded half-even to one decimal.

    The division is done in decimal arithmetic so that partitioning cannot move
    a tie, then the result is returned as a double.
    """
    q = tenths_sum.cast("decimal(38,0)") / n.cast("decimal(20,0)")
    return (F.bround(q, 0) / 10).cast("double")


def minutes_between(later: Column, earlier: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (both instants)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
