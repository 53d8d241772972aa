"""Every query with reference SQL returns the same rows as that SQL on DuckDB.

The tables of a data folder are registered in DuckDB as views under their
own names; the query's Spark result and the SQL result are compared as
multisets of rows, column names and order included, with a relative
tolerance on floating-point values.  The odd folder carries NULLs, repeated
rows and repeated keys, the sf0.001 folder the ordinary shape of the data.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from panelkit import jobs
from panelkit.plans.reference import reference_names, reference_sql

FOLDERS = ["sf0.001", "odd"]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _value(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _rows(records) -> list[tuple]:
    return sorted((tuple(_value(v) for v in r) for r in records), key=_sort_key)


@pytest.fixture(scope="module")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            con = duckdb.connect()
            for name in os.listdir(folder):
                if name.endswith(".parquet"):
                    path = os.path.join(folder, name)
                    pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                    con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{pattern}')")
            cache[folder] = con
        return cache[folder]

    yield connect
    for con in cache.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_sql(spark, data_root, duck, name, folder):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    got_columns = result.columns
    got = _rows(tuple(r) for r in result.collect())

    expected_frame = duck(data_dir).execute(reference_sql(name))
    want_columns = [d[0] for d in expected_frame.description]
    want = _rows(expected_frame.fetchall())

    assert got_columns == want_columns
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{name}: {g} != {w}"
