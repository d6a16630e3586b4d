import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "wq_results", "wq_sites", "wq_inventory", "wq_inventory_prev", "param_groups",
    "char_vocab", "watersheds", "lakes", "flowlines",
)


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None and v == v.normalize():
            return v.date()
        return v.tz_localize(None) if v.tzinfo is not None else v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return repr(sorted(v.asDict().items()))
    if isinstance(v, dict):
        return repr(sorted(v.items()))
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return repr([_round(_norm(x)) for x in list(v)])
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _round(v):
    return round(v, 6) if isinstance(v, float) else v


def _sort_key(row):
    # Floats are rounded only for ordering; values are compared with a tolerance.
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def rows_of(pdf: pd.DataFrame, columns=None):
    cols = columns or list(pdf.columns)
    return sorted((tuple(_norm(x) for x in r) for r in pdf[cols].itertuples(index=False)), key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(a, b) -> bool:
    return len(a) == len(b) and all(
        len(x) == len(y) and all(same_value(u, v) for u, v in zip(x, y)) for x, y in zip(a, b)
    )


def assert_same_rows(spark_df, duck_pdf):
    sp = spark_df.toPandas()
    assert list(sp.columns) == list(duck_pdf.columns), (list(sp.columns), list(duck_pdf.columns))
    a, b = rows_of(sp), rows_of(duck_pdf)
    assert len(a) == len(b), (len(a), len(b))
    if not same_rows(a, b):
        diff = [(x, y) for x, y in zip(a, b) if not same_rows([x], [y])]
        raise AssertionError(f"{len(diff)} rows differ, first: {diff[0]}")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
