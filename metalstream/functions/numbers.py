"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. No spaces, thousands separators, NaN or Infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def usable_price(c: Column | str) -> Column:
    """The value if it is a real number; null for null and NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def parse_plain_decimal(text: Column) -> Column:
    """Double value of plain decimal text; null when the text is not one or not finite."""
    value = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(is_finite(value), value)
