"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets. Instants (``TIMESTAMP`` in Spark,
``TIMESTAMP WITH TIME ZONE`` in DuckDB) are compared as epoch microseconds,
wall-clock timestamps as naive datetimes, arrays as tuples, maps as sorted
pairs and doubles to nine decimals.
"""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "pr_details",
    "pr_issues",
    "log_lines",
    "commit_prs",
    "repo_tags",
    "release_plans",
    "type_rules",
    "category_rules",
    "severity_ranks",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    sel = ", ".join(
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP WITH TIME ZONE") else f'"{n}"'
        for n, t in zip(names, types)
    )
    rows = con.sql(f"SELECT {sel} FROM ({sql})").fetchall()
    return names, [tuple(_norm(x) for x in r) for r in rows]


def _key(row: tuple):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, name: str = "") -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    names, expected = duck_rows(con, sql)
    assert list(df.columns) == list(names), f"{name}: columns {df.columns} != {names}"
    got = spark_rows(df)
    got_s, exp_s = sorted(got, key=_key), sorted(expected, key=_key)
    if got_s != exp_s:
        gs, es = set(got), set(expected)
        only_spark = [r for r in got_s if r not in es][:5]
        only_duck = [r for r in exp_s if r not in gs][:5]
        raise AssertionError(
            f"{name}: {len(got)} Spark rows vs {len(expected)} DuckDB rows\n"
            f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
        )
    return len(got)
