"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitchmart.definitions import sql_definition
from pitchmart.registry import QUERIES
from tests.support import assert_matches_sql, open_duckdb

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


def check(spark, name, archive):
    assert_matches_sql(
        QUERIES[name](spark, archive),
        open_duckdb(archive),
        sql_definition(QUERIES[name]),
    )


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_archive):
    """Check the selected queries and return the completed futures by query name.

    The checks run concurrently because a single small query leaves most cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "awkward_checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, name, awkward_archive) for name in names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.parametrize(
    "name",
    ["home_away_goals", "team_goals_by_month", "best_attackers", "stadium_goals"],
)
def test_core_reports_match_sql_on_sample_archive(spark, small_archive, name):
    check(spark, name, small_archive)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sql_definition_returns_rows_on_edge_cases(awkward_archive, name):
    assert open_duckdb(awkward_archive).sql(sql_definition(QUERIES[name])).fetchall()
