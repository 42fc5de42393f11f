"""Every job with a DuckDB reference statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from tests.conftest import data_dir
from tidemark.plans import jobs, sql


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, connections, scale, name):
    root = data_dir(scale)
    con = connections.setdefault(scale, duck(root))
    got = getattr(jobs, name)(spark, root).collect()
    want = con.sql(sql.load(name)).fetchall()
    assert diff(got, want) == []
