"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    def part(v):
        if v is None:
            return (0, "")
        if hasattr(v, "isoformat"):
            return (1, str(v)[:19])
        if isinstance(v, (int, float)):
            return (2, float(v))
        return (3, str(v))

    return tuple(part(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        width = 10 if len(str(a)) == 10 or len(str(b)) == 10 else 19
        return str(a)[:width] == str(b)[:width]
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Rows of ``spark_df`` equal DuckDB's rows for ``sql``, as multisets (or in order)."""
    expected = duckdb_result(data_dir, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a_rows, e_rows = _rows(actual, cols), _rows(expected, cols)
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    if not ordered:
        a_rows = sorted(a_rows, key=_key)
        e_rows = sorted(e_rows, key=_key)
    for ra, re_ in zip(a_rows, e_rows):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), (ra, re_)
    return len(a_rows)
