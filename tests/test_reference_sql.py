"""Batch jobs against their reference SQL, run in DuckDB over the same tables."""

import pytest

from nimbus.plans import batch
from nimbus.plans import reference_sql as ref
from tests import compare

JOBS = [n.lower() for n in dir(ref)
        if n.isupper() and not n.startswith("_") and not n.endswith(("_CTE", "_COLUMNS"))
        and hasattr(batch, n.lower())]
# Jobs the SQL describes only partly: validity without the free-text reason.
PARTIAL = {"validate_payloads"}


@pytest.fixture(scope="module")
def ducks(sf001, odd):
    return {"sf0.01": (sf001, compare.duck(sf001)), "odd": (odd, compare.duck(odd))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, ducks, folder, job):
    tables, con = ducks[folder]
    sql = getattr(ref, job.upper())
    df = getattr(batch, job)(spark, tables)
    cols = con.sql(sql).columns
    if job not in PARTIAL:
        assert sorted(cols) == sorted(df.columns)
    got = compare.spark_rows(df, cols)
    want = compare.duck_rows(con, sql, cols)
    assert compare.same(got, want), compare.diff(got, want)
