"""Helpers shared by the tests: table folders, DuckDB views over them and a
comparison of a Spark result with a reference SQL query."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

TABLES = ("listing_cards", "listing_details", "list_captures", "detail_captures", "web_pages",
          "start_urls", "search_specs", "label_examples", "title_vectors", "model_responses")


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale (or 'odd'), under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_matches_sql(df, folder: str, sql: str):
    """The Spark result equals the SQL result as a multiset of rows."""
    con = duck(folder)
    res = con.sql(sql)
    assert list(df.columns) == list(res.columns), (df.columns, res.columns)
    expected = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
