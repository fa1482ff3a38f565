"""Helpers for checking query results: multiset comparison and DuckDB reference runs."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

RAW_TABLES = ("associado", "conta", "cartao", "movimento", "metadados_cargas", "analises_fraude")


def _norm(v):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows: Iterable[Sequence]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str, tables: Iterable[str] = RAW_TABLES) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB with each raw table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def diff(df: DataFrame, expected: Iterable[Sequence], limit: int = 5) -> tuple[list, list]:
    """Rows only in ``df`` and rows only in ``expected``, compared as multisets."""
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return extra, missing


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    extra, missing = diff(df, expected)
    assert not extra and not missing, f"unexpected rows: {extra}\nmissing rows: {missing}"
