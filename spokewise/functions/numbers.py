"""Exact decimal parsing, rounding and currency conversion."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Table types: prices in EUR keep 14 decimals and up to 17 integer digits; a
# per-unit exchange rate keeps 12 decimals; CZK amounts and temperatures are
# stored with 9 decimals.
PRICE_EUR = DecimalType(31, 14)
RATE = DecimalType(18, 12)
AMOUNT = DecimalType(38, 9)
QUOTE = DecimalType(12, 3)


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Exact decimal straight from text; non-numeric or too-wide text gives null."""
    return text.try_cast(dtype)


def parse_decimal_comma(text: Column, dtype: DecimalType) -> Column:
    """Decimal from text that may use a comma as its decimal point."""
    return F.translate(text, ",", ".").try_cast(dtype)


def unit_rate(quote: Column, units: Column) -> Column:
    """Price of one unit: ``quote / units`` as an exact decimal; null when units is 0."""
    return F.try_divide(quote, units.cast(DecimalType(20, 0)))


def round_significant(value: Column, digits: int = 10, max_exponent: int = 17,
                      min_exponent: int = -12) -> Column:
    """Round a decimal to ``digits`` significant digits, ties to even.

    ``bround`` needs a constant scale, so the expression picks the scale from the
    value's order of magnitude with one comparison per power of ten in
    ``[min_exponent, max_exponent]``. Everything stays exact decimal arithmetic.
    """
    magnitude = F.abs(value)
    expr = None
    for exponent in range(max_exponent, min_exponent - 1, -1):
        threshold = F.lit(Decimal(f"1E{exponent}"))
        rounded = F.bround(value, digits - 1 - exponent)
        expr = (F.when(magnitude >= threshold, rounded) if expr is None
                else expr.when(magnitude >= threshold, rounded))
    return expr.otherwise(F.bround(value, digits - 1 - min_exponent))


def round_half_away(value: Column, scale: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round``; ``bround`` is half-even)."""
    return F.round(value, scale)


def convert_currency(amount: Column, rate: Column, dtype: DecimalType = AMOUNT) -> Column:
    """``amount * rate`` rounded to a whole number, halves away from zero.

    A ``decimal(31,14)`` amount times a ``decimal(18,12)`` rate is typed
    ``decimal(38,14)``, so nothing is lost before the rounding.
    """
    return round_half_away(amount * rate, 0).cast(dtype)
