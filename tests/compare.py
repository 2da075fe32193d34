"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(x, y, digits, rel):
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=10 ** (-digits))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return float(x) == float(y)
    return x == y


def assert_same_rows(spark_df, base_dir: str, sql: str, key=None, digits: int = 6, rel: float = 1e-9):
    """Rows of ``spark_df`` equal the statement's rows, columns matched by name.

    With ``key`` (column names) rows are paired by key; otherwise both sides
    are sorted and paired in order.
    """
    cols, expected = duckdb_rows(base_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if key:
        idx = [cols.index(k) for k in key]
        gd = {tuple(r[i] for i in idx): r for r in got}
        ed = {tuple(r[i] for i in idx): r for r in expected}
        assert len(gd) == len(got), "duplicate keys in the Spark result"
        assert gd.keys() == ed.keys(), f"keys differ: {list(set(gd) ^ set(ed))[:5]}"
        pairs = [(gd[k], ed[k]) for k in ed]
    else:
        g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
        e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
        pairs = list(zip(g, e))
    bad = [(a, b) for a, b in pairs if not all(_close(x, y, digits, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} of {len(pairs)} rows differ, first: {bad[:3]} columns {cols}"
