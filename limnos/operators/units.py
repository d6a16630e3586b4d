"""Unit harmonization per parameter.

A cleaner is registered for a parameter. Column cleaners give new expressions
for some columns; all column cleaners fold into one projection keyed on the
parameter, so harmonization is a single pass without a shuffle. Table cleaners
take and return a DataFrame; their parameter's rows are split off, cleaned and
appended back by name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnRules = Callable[[], dict[str, Column]]
TableCleaner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ColumnCleaner:
    """A cleaner given as new expressions for columns, evaluated on the input row."""

    rules: ColumnRules

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.rules())


def temperature_rules() -> dict[str, Column]:
    """Fahrenheit to Celsius: a value whose unit contains 'deg F' (any case) becomes (v - 32) * 5 / 9, unit 'deg C'."""
    value, unit = F.col("value"), F.col("unit")
    hit = value.isNotNull() & F.coalesce(F.lower(unit).contains("deg f"), F.lit(False))
    return {
        "value": F.when(hit, (value - 32.0) * 5.0 / 9.0).otherwise(value),
        "unit": F.when(hit, F.lit("deg C")).otherwise(unit),
    }


def _conductivity_rules(unit: Column) -> dict[str, Column]:
    value = F.col("value")
    has_value = value.isNotNull()
    milli = has_value & (unit == "mS/cm")
    micro = has_value & unit.isin("umho/cm", "uS/cm @25C")
    return {"milli": milli, "micro": micro, "value": value, "unit": unit}


def conductivity_rules(borrow_limit_unit: bool = False) -> ColumnRules:
    """Conductivity to uS/cm, with exact, case-sensitive unit matches.

    With a value: 'mS/cm' is multiplied by 1000; 'mS/cm', 'umho/cm' and
    'uS/cm @25C' become 'uS/cm'. By default a value with a NULL unit is erased to
    NULL, since its unit cannot be known. With ``borrow_limit_unit``
    a NULL unit is first filled from the detection limit's unit, and no value is
    ever erased.
    """

    def rules() -> dict[str, Column]:
        value = F.col("value")
        unit = F.col("unit")
        if borrow_limit_unit:
            unit = F.when(value.isNotNull() & unit.isNull(), F.col("limit_unit")).otherwise(unit)
        r = _conductivity_rules(unit)
        new_value = F.when(r["milli"], value * 1000.0).otherwise(value)
        if not borrow_limit_unit:
            new_value = F.when(value.isNotNull() & unit.isNull(), F.lit(None).cast("double")).otherwise(new_value)
        new_unit = F.when(r["milli"] | r["micro"], F.lit("uS/cm")).otherwise(unit)
        return {"value": new_value, "unit": new_unit}

    return rules


def nitrate_rules() -> dict[str, Column]:
    """Micrograms to milligrams per litre: a value whose unit contains 'ug/l' (any case) is scaled by 0.001, unit 'mg/L'."""
    value, unit = F.col("value"), F.col("unit")
    hit = value.isNotNull() & F.coalesce(F.lower(unit).contains("ug/l"), F.lit(False))
    return {
        "value": F.when(hit, value * 0.001).otherwise(value),
        "unit": F.when(hit, F.lit("mg/L")).otherwise(unit),
    }


def default_cleaners(borrow_limit_unit: bool = False) -> dict[str, ColumnCleaner | TableCleaner]:
    """The shipped cleaners: temperature and conductivity; every other parameter passes through."""
    return {
        "temperature": ColumnCleaner(temperature_rules),
        "conductivity": ColumnCleaner(conductivity_rules(borrow_limit_unit)),
    }


def harmonize_temperature(df: DataFrame) -> DataFrame:
    return ColumnCleaner(temperature_rules)(df)


def harmonize_conductivity(df: DataFrame, borrow_limit_unit: bool = False) -> DataFrame:
    return ColumnCleaner(conductivity_rules(borrow_limit_unit))(df)


def harmonize_nitrate(df: DataFrame) -> DataFrame:
    return ColumnCleaner(nitrate_rules)(df)


def clean_by_parameter(df: DataFrame, cleaners: Mapping[str, ColumnCleaner | TableCleaner] | None = None) -> DataFrame:
    """Apply each parameter's cleaner to its rows and recombine all rows.

    Rows of unregistered parameters, and rows whose parameter is NULL, pass
    through unchanged, so every input row gives exactly one output row.
    """
    cleaners = default_cleaners() if cleaners is None else dict(cleaners)
    parameter = F.col("parameter")
    column_cleaners = {p: c for p, c in cleaners.items() if isinstance(c, ColumnCleaner)}
    table_cleaners = {p: c for p, c in cleaners.items() if not isinstance(c, ColumnCleaner)}

    out = df
    if column_cleaners:
        branches: dict[str, Column] = {}
        for p, cleaner in column_cleaners.items():
            for column, expr in cleaner.rules().items():
                current = branches.get(column, None)
                branches[column] = (
                    F.when(parameter == p, expr) if current is None else current.when(parameter == p, expr)
                )
        out = out.withColumns({c: e.otherwise(F.col(c)) for c, e in branches.items()})

    if table_cleaners:
        listed = list(table_cleaners)
        rest = out.where(parameter.isNull() | ~parameter.isin(*listed))
        parts = [rest]
        for p, cleaner in table_cleaners.items():
            parts.append(cleaner(out.where(parameter == p)).select(*out.columns))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
    return out
