"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from fieldsales.plans.reference_sql import statement

TABLES = ["order_feed", "visit_feed", "order_details", "report_requests"]


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.0001")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def reference_rows(data_dir: str, name: str):
    return duck_rows(data_dir, statement(name))


def assert_same(got: Counter, want: Counter, limit: int = 5):
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:limit]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:limit]}")
