"""Price parsing and the spread formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

POSITIVE_INFINITY = float("inf")


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value) < F.lit(POSITIVE_INFINITY), F.lit(False))


def parse_price(text: Column) -> Column:
    """The price as a double when the text is a finite decimal number, otherwise NULL."""
    value = text.try_cast("double")
    return F.when(is_decimal_text(text) & is_finite(value), value)


def spread_percent(bid: Column, ask: Column) -> Column:
    """Bid-ask spread as a percent of the ask: (ask - bid) * 100 / ask, in double precision.

    The multiplication happens before the division, in that order; a zero ask gives NULL instead of
    failing the query.
    """
    return F.try_divide((ask - bid) * F.lit(100.0), ask)
