"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "saldo_favor_cab",
    "saldo_favor_det",
    "factura_cab",
    "factura_det",
    "predios_cohorte",
    "progvehiculos",
    "eventos",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"spark rows {len(spark_rows)}, sql rows {len(duck_rows)}; "
        f"only in spark {list(only_a.elements())[:limit]}; only in sql {list(only_b.elements())[:limit]}"
    )
