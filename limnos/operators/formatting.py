"""Typing and formatting of raw result records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos import settings
from limnos.functions.numeric import parse_number
from limnos.functions.text import null_blanks
from limnos.sources.tables import PORTAL_RESULT_NAMES, RESULT_COLUMNS, rename_columns

# Identity columns that lead every formatted table, in this order.
LEADING_COLUMNS = ("org_id", "site_id", "start_date", "start_time", "time_zone", "characteristic")

# Columns read by later cleaning steps; they may not be dropped.
PROTECTED_COLUMNS = frozenset(
    {
        "characteristic",
        "value",
        "limit_value",
        "unit",
        "limit_unit",
        "detection_condition",
        "result_comment",
        "temperature_basis",
        "fraction",
        *settings.DUPLICATE_KEY,
    }
)


def formatted_order(columns: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """Leading identity columns, the originals, the numerics, then the rest in input order."""
    originals = [f"{c}_original" for c in numeric]
    head = [c for c in LEADING_COLUMNS if c in columns] + originals + list(numeric)
    return head + [c for c in columns if c not in head]


def arrange_columns(
    df: DataFrame, numeric: Sequence[str] = ("value", "limit_value"), drop: Sequence[str] = ()
) -> DataFrame:
    """Put columns in formatted order and drop the requested ones.

    Absent names in ``drop`` are ignored; protected names are refused.
    """
    refused = sorted(set(drop) & PROTECTED_COLUMNS)
    if refused:
        raise ValueError(f"cannot drop columns used by later steps: {refused}")
    order = [c for c in formatted_order(df.columns, numeric) if c not in set(drop)]
    return df.select(*[F.col(f"`{c}`") for c in order])


def coerce_numeric(
    df: DataFrame, numeric: Sequence[str] = ("value", "limit_value"), drop: Sequence[str] = ()
) -> DataFrame:
    """Keep each numeric column's text as <name>_original and parse the column to double.

    Text that is not a plain decimal number becomes NULL. Columns come out in
    formatted order.
    """
    typed = df.withColumns(
        {**{f"{c}_original": F.col(c).cast("string") for c in numeric}, **{c: parse_number(F.col(c)) for c in numeric}}
    )
    return arrange_columns(typed, numeric, drop)


def blank_to_null(df: DataFrame, markers: Sequence[str] = settings.BLANK_MARKERS) -> DataFrame:
    """In every text column, exact blank markers become NULL; nothing is trimmed."""
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_blanks(F.col(f"`{c}`"), markers) for c in text_columns})


def format_results(
    df: DataFrame, numeric: Sequence[str] = ("value", "limit_value"), drop: Sequence[str] = ()
) -> DataFrame:
    """Typed, arranged results with blank markers nulled."""
    return blank_to_null(coerce_numeric(df, numeric, drop))


def unparsed_values(formatted: DataFrame, column: str = "value") -> DataFrame:
    """Distinct texts that failed to parse as numbers, with their row counts."""
    original = f"{column}_original"
    return (
        formatted.where(F.col(column).isNull() & F.col(original).isNotNull())
        .groupBy(original)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column cast to text, so chunks with disagreeing types can be combined."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def union_chunks(chunks: Sequence[DataFrame]) -> DataFrame:
    """Append chunks by column name, keeping duplicates and filling absent columns with NULL."""
    if not chunks:
        raise ValueError("no chunks to combine")
    out = chunks[0]
    for chunk in chunks[1:]:
        out = out.unionByName(chunk, allowMissingColumns=True)
    return out


def append_results(chunks: Sequence[DataFrame]) -> DataFrame:
    """Result chunks under portal or library names, whose columns, types and column order may differ, as one raw table.

    Every field becomes text as delivered, but for the landing time. A column that a
    chunk lacks is NULL in its rows.
    """
    def text(chunk: DataFrame) -> DataFrame:
        renamed = rename_columns(chunk, PORTAL_RESULT_NAMES, strict=False)
        kinds = {c: "timestamp" if c == "landed_at" else "string" for c in RESULT_COLUMNS}
        return renamed.select(*[
            (F.col(c) if c in renamed.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()
        ])

    return union_chunks([text(chunk) for chunk in chunks])
