"""Ratios, rounding and correlation. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def round_half_even(value: str, decimals: int) -> Column:
    """Round half to even in floating point to match NumPy; ``bround`` breaks ties in decimal."""
    return expr(f"rint(({value}) * 1e{decimals}) / 1e{decimals}")


def pearson(x: str, y: str, tolerance: float = 0.0) -> Column:
    """Return an aggregate for the Pearson correlation over rows where both values are non-null.

    The result is null if either column's range is at most ``tolerance``, whereas ``corr`` raises
    an error on zero variance in ANSI mode.
    """
    a = f"IF({y} IS NULL, NULL, {x})"
    b = f"IF({x} IS NULL, NULL, {y})"
    return expr(
        f"""CASE WHEN least(max({a}) - min({a}), max({b}) - min({b})) > {tolerance!r}D
            THEN try_divide(covar_pop({x}, {y}), stddev_pop({a}) * stddev_pop({b})) END"""
    )
