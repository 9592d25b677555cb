"""Compare a Spark result with rows from DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        # Naive values are local wall-clock times, as PySpark returns them.
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(f"{float(value):.12g}")
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating, float)):
        # Twelve significant digits: sums taken in different orders may differ in the last bits.
        return float(f"{float(value):.12g}")
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return int(value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def multiset_diff(left: list[tuple], right: list[tuple]) -> tuple[Counter, Counter]:
    a, b = Counter(left), Counter(right)
    return a - b, b - a


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("mail_files", "mail_feed", "header_values"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    order = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in order) for row in result.fetchall()]
