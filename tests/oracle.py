"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def as_multiset(rows) -> dict:
    out: dict = {}
    for r in rows:
        key = tuple(canon(x) for x in r)
        out[key] = out.get(key, 0) + 1
    return out


def assert_same_rows(spark_rows, sql_rows, label: str = "") -> None:
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    if a != b:
        only_a = [k for k in a if a[k] != b.get(k)][:5]
        only_b = [k for k in b if b[k] != a.get(k)][:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} Spark rows vs {sum(b.values())} SQL rows; "
            f"Spark only {only_a}; SQL only {only_b}"
        )
