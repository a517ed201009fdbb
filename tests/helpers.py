"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("rentals", "car_listings", "price_requests", "model_registry", "bookings")


def data_dir(name: str) -> str:
    """Folder of one data set below ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)  # DuckDB hands dates over as timestamps
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object)
    return [tuple(_norm_value(v) for v in row) for row in frame.itertuples(index=False)]


def _sort_key(row):
    return tuple((v is None, repr(type(v)), v if not isinstance(v, list) else repr(v))
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(ra, re_))
        assert ok, f"row {i} differs:\n spark  {ra}\n duckdb {re_}"


def assert_matches_sql(df, sql: str, tables_dir: str, ordered: bool = False, **tol) -> None:
    assert_frames_match(df.toPandas(), duckdb_frame(sql, tables_dir), ordered=ordered, **tol)
