"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from reelframe import jobs
from reelframe.plans.reference_sql import BY_QUERY, NESTED_BY_QUERY
from tests.helpers import alike, bag, duck

# Queries whose job lives outside the library (the streaming check stages its input first).
LIBRARY_QUERIES = sorted(name for name in BY_QUERY if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    rel = duck(path).sql(BY_QUERY[name])
    assert list(df.columns) == list(rel.columns)
    assert alike(bag(df.collect()), bag(rel.fetchall()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(NESTED_BY_QUERY))
def test_nested_results_match_reference_sql(spark, data_root, folder, name):
    path = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    rel = duck(path).sql(NESTED_BY_QUERY[name])
    assert list(df.columns) == list(rel.columns)
    assert alike(bag(df.collect()), bag(rel.fetchall()))
