"""Tests that each query with a reference SQL statement matches its columns, types and rows."""

import inspect

import pytest

from roadtally.queries import catalog
from tests.support import assert_same_rows, run_sql, arrow_to_tuples


def _sql_query_params():
    for name, query in catalog().items():
        if statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(_sql_query_params()))
def test_query_matches_reference_sql(spark, any_tables, query, statement):
    actual = query(spark, any_tables).toArrow()
    expected = run_sql(any_tables, statement)

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
