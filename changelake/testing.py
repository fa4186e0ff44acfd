"""Comparing a Spark result with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame

TABLE_NAMES = (
    "purchase",
    "product_item",
    "purchase_extra_info",
    "producer_product_range",
    "gold_partition",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with the lake's tables registered as views under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(df: DataFrame, root: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    problems = []
    cols, expected = duckdb_rows(root, sql)
    got = spark_rows(df)
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalise(got), normalise(expected)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    if a != b:
        from collections import Counter

        ca, cb = Counter(a), Counter(b)
        extra = list((ca - cb).elements())[:3]
        missing = list((cb - ca).elements())[:3]
        problems.append(f"rows differ; spark-only {extra}; sql-only {missing}")
    return problems
