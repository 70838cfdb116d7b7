"""Helpers shared by the tests: DuckDB over a source folder and row-multiset comparison."""

from __future__ import annotations

import collections
import decimal

import duckdb

from tillstar.sources.tables import table_path

SOURCE_TABLES = ["src_products", "src_stores", "src_sales", "inv_products", "inv_depots", "inv_stock"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(source_dir, t)}')")
    return con


def _norm(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal, int)):
        return round(float(v), 6)
    return v


def as_bag(rows) -> collections.Counter:
    """Rows as a multiset of tuples, numbers compared as rounded floats."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, source_dir: str) -> None:
    """The DataFrame has the columns and the multiset of rows of ``sql`` run by DuckDB."""
    rel = duck(source_dir).sql(sql)
    assert list(df.columns) == list(rel.columns)
    got, want = as_bag(df.collect()), as_bag(rel.fetchall())
    assert got == want, (f"only in Spark: {list((got - want).items())[:3]}; "
                         f"only in SQL: {list((want - got).items())[:3]}")
