"""Numeric parsing and validity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Words such as NaN, Infinity or N.A. never match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, finite double."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_nav(c) -> Column:
    """NAV text to a double; NULL unless it is a finite decimal number."""
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(is_finite(value), value)


def digits_to_long(c) -> Column:
    """Text made only of digits to a bigint; NULL otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("long"))
