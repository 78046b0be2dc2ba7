"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.plans import activity_sql, chain_sql, eventlog_sql, transfers_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_views

SQL_MODULES = [eventlog_sql, chain_sql, activity_sql, transfers_sql]
PAIRS = sorted(
    (name[: -len("_sql")], getattr(mod, name))
    for mod in SQL_MODULES
    for name in dir(mod)
    if name.endswith("_sql") and hasattr(jobs, name[: -len("_sql")])
)

@pytest.fixture(scope="module")
def duck():
    return {scale: duck_views(scale) for scale in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, duck, scale, name, sql):
    from tests.conftest import data_folder

    df = getattr(jobs, name)(spark, data_folder(scale))
    got = [tuple(r) for r in df.collect()]
    expected = duck[scale].sql(sql(DEFAULT_CONFIG)).fetchall()
    assert_same_rows(got, expected, df.columns)


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 43
