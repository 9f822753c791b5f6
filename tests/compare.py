"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("book_lines", "books", "serial_lines", "poll_lines", "tax_lines", "states", "districts")


def duckdb_on(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, columns) -> Counter:
    """Rows as a multiset of tuples in ``columns`` order, floats rounded."""
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, explanation) of a Spark DataFrame against the SQL result, as bags of rows."""
    cols = spark_df.columns
    got = bag([r.asDict() for r in spark_df.collect()], cols)
    rel = con.sql(sql)
    names = rel.columns
    want = bag([dict(zip(names, r)) for r in rel.fetchall()], cols)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"spark {sum(got.values())} rows, sql {sum(want.values())}; extra {extra}; missing {missing}"
