"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

VIEWS = (
    "raw_orders", "raw_customers", "raw_products", "raw_fx_rates",
    "source_config", "schema_registry", "quality_rules", "watermark_state",
)
IGNORED = {"_ProcessedTimestamp"}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(columns, rows):
    keep = [i for i, c in enumerate(columns) if c not in IGNORED]
    return [tuple(_norm(r[i]) for i in keep) for r in rows]


def spark_rows(df):
    cols = [c for c in df.columns if c not in IGNORED]
    return cols, rows_of(cols, [tuple(r) for r in df.select(*cols).collect()])


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return rows_of(columns, [tuple(r[i] for i in idx) for r in data])


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(a, b, limit=5):
    """Rows only in a, rows only in b (multiset difference, floats within 1e-6 relative)."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    if only_a and only_b and len(only_a) == len(only_b):
        sa, sb = sorted(only_a, key=_key), sorted(only_b, key=_key)
        if all(_close(x, y) for x, y in zip(sa, sb)):
            return [], []
    return only_a[:limit], only_b[:limit]


def _close(x, y):
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if abs(u - v) > 1e-6 * max(1.0, abs(u), abs(v)):
                return False
        elif u != v:
            return False
    return True
