"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["songs", "song_lines", "fetch_manifest", "incoming_songs", "staging_status", "catalog_refreshes"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0nan",)
        return ("1num", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("2list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ("3ts", str(v.to_pydatetime()))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return ("3ts", str(v))
    if isinstance(v, bool):
        return ("4b", v)
    if isinstance(v, int):
        return ("1num", round(float(v), 6))
    return ("5s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def close(a, b, tol=1e-6) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "1num" and b[0] == "1num":
            return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
        return all(close(x, y, tol) for x, y in zip(a, b))
    return False


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ls, rs = sorted(left, key=repr), sorted(right, key=repr)
    for i, (a, b) in enumerate(zip(ls, rs)):
        if not close(a, b):
            return False, f"row {i} differs:\n  {a}\n  {b}"
    return True, ""
