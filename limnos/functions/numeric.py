"""Strict parsing of delivered numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# point and digits), optional exponent. Anything else (NaN, Inf, hex, 1,200, <0.5,
# non-ASCII digits) is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_edges(col: Column) -> Column:
    """Remove spaces, tabs and line breaks at both ends of a text."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_number(col: Column) -> Column:
    """Text to double, or NULL when the trimmed text is not a plain decimal number."""
    text = strip_edges(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
