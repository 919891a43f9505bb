"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb

from conftest import normalized_rows


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(df, base: str, sql: str):
    """Same column names and the same multiset of rows (doubles to six places)."""
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized_rows(df.collect())
    want = normalized_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
