"""Comparing a job's result with reference SQL run by DuckDB over the same Parquet tables."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

def run_sql(folder, sql):
    con = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        con.execute(f"create view {table.stem} as select * from read_parquet('{table}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(df, folder, sql):
    got = bag(df.collect())
    want = bag(run_sql(folder, sql))
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
