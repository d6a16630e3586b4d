"""Text tests on delivered fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed site id starts with a word character and ends with a non-space
# character; (?U) makes the classes Unicode-aware.
WELL_FORMED_ID_PATTERN = r"(?U)[\w]+.*[\S]"


def is_malformed_id(col: Column) -> Column:
    """True when an id differs from its first well-formed match.

    Such ids (a leading non-word character, trailing whitespace) cannot be used in
    a request by id. An id without any match is not flagged, and the test is never
    NULL for a non-NULL id.
    """
    match = F.regexp_substr(col, F.lit(WELL_FORMED_ID_PATTERN))
    return F.coalesce(match.isNotNull() & (col != match), F.lit(False))


def null_blanks(col: Column, markers: Iterable[str]) -> Column:
    """The text, or NULL when it is exactly one of the blank markers."""
    return F.when(~col.isin(*markers), col)


def contains_any_ignore_case(col: Column, phrases: Iterable[str]) -> Column:
    """True if the text contains any phrase, ignoring case; NULL text gives False."""
    lowered = F.lower(col)
    test = F.lit(False)
    for phrase in phrases:
        test = test | lowered.contains(phrase.lower())
    return F.coalesce(test, F.lit(False))
