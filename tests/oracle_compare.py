"""Run a job in Spark and its DuckDB statement over the same tables, and compare rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("shift_log", "roster", "program_directory", "export_cells", "audit_runs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, datetime):
        return (3, v.isoformat())
    if isinstance(v, date):
        return (3, datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (6, str(v))


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalize(got), normalize(expected)
    if a == b:
        return True, f"{len(a)} rows"
    extra = [r for r in a if r not in set(b)][:3]
    missing = [r for r in b if r not in set(a)][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {extra}; only sql: {missing}"
