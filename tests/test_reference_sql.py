"""Spark jobs against their reference SQL in DuckDB, over the small and the odd tables."""

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pytest

from psephos.operators.reference_sql import REFERENCE_SQL
from psephos.plans import jobs, training

RAW = ("poll_results", "affidavit_rows", "census_rows", "result_pages", "open_data_pages",
       "score_requests")


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _job(name):
    return getattr(jobs, name, None) or getattr(training, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = _rows(con.execute(REFERENCE_SQL[name]).fetchall())
    got = _rows(_job(name)(spark, d).collect())
    assert got == expected
