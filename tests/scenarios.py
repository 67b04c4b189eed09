"""Input datasets and Spark settings for testing the shop queries.

A test decorated with ``parametrize_scenarios`` receives the query result in its ``outcome`` argument. Queries on
tables this small use few cores, so each test module's queries run concurrently in separate Spark sessions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrame, SparkSession

from funnelmill import settings
from tests.helpers import get_normalized_column_types, sort_rows

Query = Callable[[SparkSession, str], DataFrame]

# Low thresholds force small tables through the code paths for hot keys and tables too large to broadcast.
LOW_THRESHOLD_CONF = {
    settings.MAX_GROUP_ROWS.key: 7,
    settings.MAX_LIST_EVENTS.key: 12,
    settings.MAX_LOCAL_BYTES.key: 1000,
    settings.MAX_GZIP_BYTES.key: 1500,
    settings.MAX_LOG_LINES.key: 40,
    settings.MAX_BATCH_LINES.key: 50,
    settings.MAX_UNCOMPACTED_BATCHES.key: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@dataclass(frozen=True, eq=False)
class Scenario:
    """An input directory, identified by its fixture name, and the Spark session settings used to read it."""

    name: str
    tables_fixture: str
    settings: Mapping[str, object] = field(default_factory=dict)


SHOP = Scenario("shop", "shop_dir")
LARGER_SHOP = Scenario("larger_shop", "larger_shop_dir")
EDGE_CASES = Scenario(
    "odd",
    "odd_dir",
    {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    },
)
EDGE_CASES_LOW_THRESHOLDS = Scenario("odd_as_if_huge", "odd_dir", LOW_THRESHOLD_CONF)
EMPTY = Scenario("empty", "empty_dir")
DEFAULT_SCENARIOS = (SHOP, EDGE_CASES, EDGE_CASES_LOW_THRESHOLDS, EMPTY)


@dataclass(frozen=True)
class QueryOutcome:
    """A collected query result and the directory containing its input tables."""

    tables: str
    columns: list[str]
    types: list[str]
    rows: list[tuple]


def run_query(
    spark: SparkSession, query: Query, scenario: Scenario, tables: str
) -> QueryOutcome:
    session = spark.newSession()
    with settings.overridden(session, scenario.settings):
        result = query(session, tables).toArrow()
        return QueryOutcome(
            tables,
            result.column_names,
            get_normalized_column_types(result),
            sort_rows(result.to_pylist()),
        )


def parametrize_scenarios(query: Query, *scenarios: Scenario):
    """Parametrize a test with the query's outcome for each scenario, defaulting to ``DEFAULT_SCENARIOS``."""
    cases = [
        pytest.param((query, scenario), id=scenario.name)
        for scenario in scenarios or DEFAULT_SCENARIOS
    ]
    return pytest.mark.parametrize("outcome", cases, indirect=True)
