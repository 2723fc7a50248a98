"""Every cross-check SQL statement, run in DuckDB, against the Spark job of the same name."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from surfrank.plans import approx_jobs, dump_ranking, dump_reports, feed_jobs, saved_runs, sql_checks
from surfrank.streaming import jobs as stream_jobs

MODULES = [dump_reports, dump_ranking, feed_jobs, saved_runs, approx_jobs, stream_jobs]
TABLES = ["dump_lines", "page_updates", "state_lines", "run_snapshots"]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(sql_checks.statements()))
def test_job_matches_cross_check_sql(spark, duck, name):
    d, con = duck
    sql = sql_checks.statements()[name]
    want_rel = con.execute(sql)
    cols = [c[0] for c in want_rel.description]
    want = Counter(tuple(norm(v) for v in row) for row in want_rel.fetchall())
    df = job(name)(spark, d)
    assert df.columns == cols
    got = Counter(tuple(norm(v) for v in row) for row in df.collect())
    assert got == want
