"""Compare a Spark result with the same question asked of DuckDB.

Rows are compared as multisets: both sides are sorted on every column after
floats are rounded, so row order never matters but a ranking shows through
its rank column.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "hourly_temps", "temp_csv_lines", "songs", "verses", "stopwords", "typed_lines",
    "sensor_feed", "image_files", "people", "player_seasons", "teams", "state_names",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, digits))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return (1, tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items())))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return (1, v.isoformat())
    return (1, v if isinstance(v, (int, str, bool)) else str(v))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(records, digits: int = 6) -> list:
    """Rows as (sort key, exact values), ordered by the rounded key."""
    keyed = [(tuple(_norm(v, digits) for v in r), tuple(_norm(v, 15) for v in r)) for r in records]
    return sorted(keyed, key=lambda kv: kv[0])


def spark_rows(df, digits: int = 6) -> list:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6) -> list:
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(spark_df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for (gk, g), (wk, w) in zip(got, want):
        assert gk == wk or _close(g, w), f"{g} != {w}"
