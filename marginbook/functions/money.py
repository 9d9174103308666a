"""Exact monetary arithmetic, so that results do not depend on partitioning.

User-facing amounts are decimals. Sums and ratios are computed in integer cents, because Spark adds
decimals of more than 18 digits as big integers, at several times the cost of adding longs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_multiply,
)
from pyspark.sql.types import DecimalType

from marginbook.schemas import MONEY

# Rounding tolerances for a single record and for a grand total.
RECORD_TOLERANCE = Decimal("0.02")
TOTAL_TOLERANCE = Decimal("1.00")


def exact(number: float | Decimal) -> Decimal:
    """Convert a number to Decimal via its string form, so a threshold such as 0.2 has no floating-point error."""
    return Decimal(str(number))


def round_money(value: Column | str) -> Column:
    """Round to two decimal places, half away from zero."""
    return _column(value).cast(MONEY.simpleString())


def to_cents(amount: Column | str, decimal_type: DecimalType = MONEY) -> Column:
    """Convert a decimal of the given type to its unscaled integer value (cents by default)."""
    return (_column(amount) * 10**decimal_type.scale).cast("long")


def from_cents(cents: Column | str, decimal_type: DecimalType = MONEY) -> Column:
    """Convert an unscaled integer back to a decimal; the inverse of ``to_cents``."""
    return (_column(cents) * Decimal(1).scaleb(-decimal_type.scale)).cast(
        decimal_type.simpleString()
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def total(amount: Column | str, weight: Column | None = None) -> Column:
    """Sum an amount, optionally multiplying each row by ``weight``. Returns null if there are no non-null values."""
    return from_cents(
        F.sum(to_cents(amount) if weight is None else to_cents(amount) * weight)
    )


def sum_or_zero(amount: Column | str, weight: Column | None = None) -> Column:
    """Sum an amount like ``total``, but return 0 instead of null."""
    return coalesce_zero(total(amount, weight))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_quotient(
    dividend: Column | str, divisor: Column | str, scale: int = 1
) -> Column:
    """Round ``scale * dividend / divisor`` to an integer, half away from zero. Returns null if the divisor is 0.

    Spark's decimal division keeps as few as six decimal places, so rounding its result causes double
    rounding. Truncating to tenths does not affect the rounded result. The slower decimal path is used
    only when the product overflows a long.
    """
    divisor = nullif(divisor, lit(0))
    tenths = coalesce(
        integer_divide(try_multiply(dividend, lit(10 * scale)), divisor),
        integer_divide(_column(dividend) * Decimal(10 * scale), divisor),
    )
    return integer_divide(F.round(tenths, -1), 10)


def basis_points(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two cent amounts in basis points, or null if ``denominator`` is 0."""
    return rounded_quotient(numerator, denominator, 10_000)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two amounts as a percentage with two decimal places, or null if ``denominator`` is 0."""
    return from_cents(basis_points(to_cents(numerator), to_cents(denominator)))


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
