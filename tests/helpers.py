"""Comparison helpers: Spark results against DuckDB statements and small
expected tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["clientes", "transacciones", "categorias_consumo", "rachas", "retiros", "tarjetas_crudas"]


# DuckDB type names of the Spark types the jobs return.
SPARK_TO_DUCK = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE", "double": "DOUBLE",
    "boolean": "BOOLEAN",
}


def duck_type(spark_type: str) -> str:
    return SPARK_TO_DUCK.get(spark_type, spark_type.upper())


def _connect(folder: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str, tables=TABLES):
    cur = _connect(folder, tables).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duck_types(folder: str, sql: str, tables=TABLES) -> list[str]:
    rel = _connect(folder, tables).sql(sql)
    return [str(t) for t in rel.types]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    return v


def norm_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected_rows, columns=None):
    got = [tuple(r) for r in df.collect()]
    if columns is not None:
        assert df.columns == list(columns)
    g, e = norm_rows(got), norm_rows(expected_rows)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


def assert_matches_sql(df, folder: str, sql: str):
    cols, rows = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got_types = [duck_type(f.dataType.simpleString()) for f in df.schema.fields]
    assert got_types == duck_types(folder, sql), (got_types, duck_types(folder, sql))
    assert_same_rows(df, rows)
