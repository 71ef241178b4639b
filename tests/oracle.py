"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("districts", "accounts", "dispositions", "cards", "loans", "bank_txns", "blacklist_lines",
          "txn_messages", "metric_messages", "metric_reports", "fraud_reports", "model_releases")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v.is_finite() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float, decimal.Decimal)) and isinstance(b, (int, float, decimal.Decimal)) \
                and not isinstance(a, bool) and not isinstance(b, bool):
            return float(a) == float(b) or math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in _coarse(row))


def rows_spark(df) -> list:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_duck(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(_norm(v) for v in r) for r in con.sql(f"SELECT {cols} FROM rel").fetchall()]


def _match(left: list, right: list) -> tuple[list, list]:
    """Rows of each side without a partner on the other (floats equal within 1e-9 relative)."""
    groups: dict = {}
    for r in right:
        groups.setdefault(_coarse(r), []).append(r)
    unmatched = []
    for r in left:
        bucket = groups.get(_coarse(r), [])
        for i, cand in enumerate(bucket):
            if _close(r, cand):
                bucket.pop(i)
                break
        else:
            unmatched.append(r)
    rest = [r for bucket in groups.values() for r in bucket]
    return unmatched, rest


def compare(df, con, sql: str) -> tuple[bool, str]:
    left = rows_spark(df)
    right = rows_duck(con, sql, df.columns)
    only_l, only_r = _match(left, right)
    if not only_l and not only_r and len(left) == len(right):
        return True, f"{len(left)} rows equal"
    return False, (f"spark {len(left)} rows, duckdb {len(right)} rows; only spark e.g. {sorted(only_l, key=_sort_key)[:2]}; "
                   f"only duckdb e.g. {sorted(only_r, key=_sort_key)[:2]}")
