"""Run a query and its reference SQL on the same tables and compare the rows."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ["candidacy_lines", "donation_receipts", "receipt_amendments", "candidacy_status_log",
          "municipalities", "parties"]


def duckdb_over(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(value):
    """Comparable form: doubles to 6 places, money to cents, times in UTC, lists as tuples."""
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _order(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_order)


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_order)
