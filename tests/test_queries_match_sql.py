"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import inspect

import pytest

from funnelmill.queries import (
    behaviour,
    behaviour_sql,
    conversions,
    conversions_sql,
    funnels,
    funnels_sql,
    loading,
    loading_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.helpers import assert_same_rows, get_normalized_column_types, run_sql
from tests.scenarios import DEFAULT_SCENARIOS

SQL_BY_MODULE = {
    loading: loading_sql,
    upkeep: upkeep_sql,
    funnels: funnels_sql,
    conversions: conversions_sql,
    behaviour: behaviour_sql,
    streams: streams_sql,
}


@pytest.mark.parametrize(
    ("outcome", "sql"),
    [
        pytest.param(
            (query, scenario),
            getattr(sql_module, name.upper()),
            id=f"{name}-{scenario.name}",
        )
        for module, sql_module in SQL_BY_MODULE.items()
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if hasattr(sql_module, name.upper())
        for scenario in DEFAULT_SCENARIOS
    ],
    indirect=["outcome"],
)
def test_query_matches_reference_sql(outcome, sql):
    expected = run_sql(sql, outcome.tables)
    assert outcome.columns == expected.column_names
    assert outcome.types == get_normalized_column_types(expected)
    assert_same_rows(outcome.rows, expected.to_pylist())
