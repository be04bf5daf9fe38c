"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from touchline import jobs
from touchline.plans.reference_sql import REFERENCE_SQL
from touchline.sources.tables import LANDED_TABLES


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def as_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    """DuckDB views over one folder: a regular scale, and (when present) the
    small copy with NULLs, repeated rows and repeated keys."""
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is not present")
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con, root


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, name):
    con, root = duck
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, root)
    assert len(got.columns) == len(con.execute(REFERENCE_SQL[name]).description)
    got_rows = got.collect()
    assert as_rows(got_rows) == as_rows(expected)
