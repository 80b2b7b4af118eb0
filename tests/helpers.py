"""Shared test helpers: DuckDB over the same Parquet tables, tolerant comparison."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np

TABLES = [
    "purchases", "members", "member_actions", "bodies", "person_lines", "person_json", "student_lines",
    "measure_lines", "pair_lines", "labeled_lines", "embeddings", "lineitem",
]


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _key(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, base_dir: str, rel: float = 1e-7) -> int:
    """Spark result equals the DuckDB result as a multiset, floats within ``rel``."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, want = duck_rows(sql, base_dir)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [tuple(_norm(x) for x in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    got.sort(key=lambda r: tuple(_key(x) for x in r))
    want.sort(key=lambda r: tuple(_key(x) for x in r))
    bad = [(g, w) for g, w in zip(got, want) if not all(close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(got)
