"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["votacao_secao", "candidatos", "legendas", "dim_candidato_salva", "eleitorado_secao"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def as_multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, tables_dir: str, sql: str):
    names, expected = duckdb_rows(tables_dir, sql)
    assert [n.upper() for n in df.columns] == [n.upper() for n in names], (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    a, b = as_multiset(got), as_multiset(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
