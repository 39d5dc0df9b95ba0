"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), places)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def _close(x, y, rel=1e-9, abs_=2e-6):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b, rel, abs_) for a, b in zip(x, y))
    return x == y


def diff(left, right, limit=5):
    """Rows only in left and only in right, as multisets; empty lists mean equal.

    Rows left over after exact matching are paired when every value agrees and
    numbers differ only by rounding in the last printed place.
    """
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if only_a and only_b and len(only_a) == len(only_b):
        rest = list(only_b)
        unmatched = []
        for row in only_a:
            for i, other in enumerate(rest):
                if _close(row, other):
                    rest.pop(i)
                    break
            else:
                unmatched.append(row)
        only_a, only_b = unmatched, rest
    return only_a[:limit], only_b[:limit]


def duckdb_over(tables_dir, names):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return con
