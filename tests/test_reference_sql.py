"""Every folder query equals its DuckDB reference SQL on the small test tables."""

from __future__ import annotations

import pytest

from shopscope.plans import queries as Q
from shopscope.plans.reference_sql import REFERENCE_SQL
from tests.frames import compare_rows, duckdb_for_folder

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_for_folder(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, con, name):
    df = getattr(Q, name)(spark, folder)
    rel = con.execute(REFERENCE_SQL[name])
    columns = [d[0] for d in rel.description]
    assert columns == df.columns
    diffs = compare_rows(df, rel.fetchall(), columns, tol=1e-6)
    assert not diffs, diffs
