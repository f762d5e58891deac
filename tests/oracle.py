"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

PACKAGE = Path(__file__).resolve().parent.parent / "marketlens"


def reference_sql(name: str) -> str:
    hits = sorted(PACKAGE.rglob(f"{name}.sql"))
    assert hits, f"no SQL for {name}"
    return hits[0].read_text()


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "is_integer") and isinstance(v, float):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if type(a).__name__ == "datetime" and type(b).__name__ == "date":
        return a.date() == b
    if type(b).__name__ == "datetime" and type(a).__name__ == "date":
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None) -> None:
    """Order-insensitive comparison; doubles compared with a tiny relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    cols = key or list(got.columns)
    idx = [list(got.columns).index(c) for c in cols]
    g = sorted(_rows(got), key=lambda r: _key([r[i] for i in idx]))
    e = sorted(_rows(expected), key=lambda r: _key([r[i] for i in idx]))
    for rg, re_ in zip(g, e):
        for c, a, b in zip(got.columns, rg, re_):
            assert _same(a, b), f"column {c}: {a!r} != {b!r}\nrow got {rg}\nrow exp {re_}"


def check_against_sql(spark_df, name: str, data_dir: str, key: list[str] | None = None) -> None:
    assert_same_rows(spark_df, duckdb_frame(reference_sql(name), data_dir), key)
