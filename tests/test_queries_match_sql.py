"""Check that each query with a SQL equivalent matches it exactly on the sample data and on edge cases."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql


def queries_with_sql():
    for package in ("sources", "operators", "reports", "plans"):
        queries = import_module(f"voxelmill.{package}.queries")
        for name, statement in vars(import_module(f"voxelmill.{package}.sql")).items():
            if name.isupper() and not name.startswith("_"):
                yield pytest.param(
                    getattr(queries, name.lower()), statement, id=name.lower()
                )


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
@pytest.mark.parametrize("folder", ["small_data_dir", "awkward_data_dir"])
def test_query_matches_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
