"""Comparing a Spark result with a DuckDB result over the same input tables."""

import datetime
import math

import duckdb

from sitescope.sources.tables import AUDIT_TABLES, table_path


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for name in AUDIT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("n",)
    return ("s", str(v))


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        return abs(a[1] - b[1]) <= 1e-6 * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _coarse(x):
    if x[0] == "f":
        return ("f", f"{x[1]:.4g}")
    if x[0] == "l":
        return ("l", tuple(_coarse(y) for y in x[1]))
    return x


def _sort_key(row):
    return tuple(repr(_coarse(x)) for x in row)


def compare(spark_df, data_dir, sql):
    """Return a list of differences (empty when both engines agree on the rows)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()] if set(cols) <= set(spark_df.columns) else None
    if got is None:
        return [f"columns differ: spark {spark_df.columns} vs duckdb {cols}"]
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(g) != len(e):
        problems.append(f"row counts differ: spark {len(g)} vs duckdb {len(e)}")
    for a, b in zip(g, e):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n      duckdb {b}")
            if len(problems) > 4:
                break
    return problems
