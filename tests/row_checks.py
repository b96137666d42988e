"""Comparing results: DuckDB views of a data folder and rows in any order."""

from __future__ import annotations

import math

import duckdb


def duck_views(data_dir: str, tables=("trip_records", "taxi_zones")) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    return value


def normalize_rows(rows, digits: int = 9) -> list[tuple]:
    """Rows as tuples with floats rounded to ``digits`` significant digits,
    sorted so that order does not matter."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    a, e = normalize_rows(actual, digits), normalize_rows(expected, digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"row {x} != expected {y}"
