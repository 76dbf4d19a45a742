"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_rows_match(spark_df, duck_rows, duck_columns, rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    """Same columns, same multiset of rows, floats within tolerance."""
    assert list(spark_df.columns) == list(duck_columns), (spark_df.columns, duck_columns)
    ours = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(ours) == len(theirs), f"{len(ours)} rows against {len(theirs)}"
    if not ordered:
        ours = sorted(ours, key=_key)
        theirs = sorted(theirs, key=_key)
    for a, b in zip(ours, theirs):
        assert _close(a, b, rel, abs_tol), f"row differs:\n ours   {a}\n theirs {b}"


def assert_matches_sql(spark_df, con, sql: str, **kw):
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    assert_rows_match(spark_df, cur.fetchall(), columns, **kw)
