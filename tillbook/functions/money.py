"""Exact decimal arithmetic for money and percentages."""

from decimal import Decimal

CENT = Decimal("0.01")


def amount(value: str) -> str:
    """Cast `value` to the decimal type used for all computed monetary amounts."""
    return f"CAST({value} AS DECIMAL(38, 2))"


def total(value: str) -> str:
    """Sum an amount, ignoring nulls. Return 0 if there are no non-null values."""
    return amount(f"coalesce(sum({value}), 0)")


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Return the exact quotient rounded to `places`, half away from zero, or null if the denominator is 0.

    Spark rounds a high-precision decimal quotient to six places, and double rounding can be off by a cent: 100 / 20001
    would give 0.01. Subtracting the remainder first truncates the quotient after one guard digit, so it is rounded
    only once. The numerator may have up to four decimal places and the denominator two.
    """
    scale_factor = 10 ** (places + 1)
    dividend = f"CAST(({numerator}) * {scale_factor}BD AS DECIMAL(37, 2))"
    divisor = f"nullif(CAST({denominator} AS DECIMAL(37, 2)), 0)"
    truncated = f"({dividend} - {dividend} % {divisor}) / {divisor} / {scale_factor}"
    return f"CAST({truncated} AS DECIMAL(38, {places}))"


def percent(part: str, whole: str) -> str:
    """Return 100 * part / whole, with the same rounding as `ratio`."""
    return ratio(f"100BD * ({part})", whole)
