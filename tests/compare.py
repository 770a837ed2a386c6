"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["yellow_tripdata", "green_tripdata", "taxi_zones", "ingest_ledger", "pages"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(df, sql: str, data_dir: str, rel_tol: float = 1e-6, digits: int = 6,
                     ordered: bool = False, abs_tol: float = 1e-6, only: list[str] | None = None) -> int:
    """Assert equal multisets of rows (columns matched by name); returns the row count.

    ``only`` restricts the comparison to the named columns.
    """
    cols, expected = duckdb_rows(sql, data_dir)
    if only:
        idx = [cols.index(c) for c in only]
        expected = [tuple(r[i] for i in idx) for r in expected]
        cols = list(only)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key([_norm(v, 3) for v in r]))
        expected = sorted(expected, key=lambda r: _key([_norm(v, 3) for v in r]))
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{c}: {a!r} != {b!r}\n{g}\n{e}"
                    continue
                assert math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol), \
                    f"{c}: {a!r} != {b!r}\n{g}\n{e}"
            else:
                assert _norm(a, digits) == _norm(b, digits), f"{c}: {a!r} != {b!r}\n{g}\n{e}"
    return len(got)
