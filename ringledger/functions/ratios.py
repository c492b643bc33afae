"""Helpers for ratios stored as a numerator and a denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is 0."""
    operands = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))


def compare_fractions(
    left: tuple[Column, Column], right: tuple[Column, Column]
) -> Column:
    """Return the sign of ``left - right`` for two (numerator, denominator) pairs, or null if either is undefined.

    Cross-multiplies because floating-point division can make equal fractions compare as unequal.
    """
    (a, b), (c, d) = left, right
    return F.signum(a * d - c * b) * F.nullifzero(F.signum(b) * F.signum(d))
