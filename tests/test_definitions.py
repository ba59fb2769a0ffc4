"""Verify that every query with a SQL definition returns the same result as that definition."""

import re

import pytest

from filmfold.plans import definitions
from filmfold.plans.registry import all_queries
from tests.support import (
    assert_matches_definition,
    get_physical_plan,
    recorded_plans,
    write_inputs,
)

QUERIES = all_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if definitions.exists(name)]
# Queries whose physical plans change the most when no table is small enough to broadcast.
EXPENSIVE_QUERIES = {
    "co_liked_movies",
    "predict_unrated_movies",
    "recommend_batch",
    "recommend_for_users",
    "search_demand",
    "stream_voting_sessions",
}
DISALLOWED_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_definition_on_edge_case_rows(spark, awkward_dir, name):
    with recorded_plans() as plans:
        result = QUERIES[name](spark, awkward_dir)
    assert_matches_definition(result, name, awkward_dir)
    for plan in (*plans, get_physical_plan(result)):
        assert not DISALLOWED_OPERATOR_PATTERN.search(plan)


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_definition_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in EXPENSIVE_QUERIES
            else pytest.param(name, marks=pytest.mark.slow)
        )
        for name in QUERIES_WITH_DEFINITIONS
    ],
)
def test_matches_definition_without_broadcast_joins(spark, awkward_dir, name):
    assert_matches_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_input(spark, tmp_path, name):
    data_dir = write_inputs(tmp_path)
    result = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_DEFINITIONS:
        assert_matches_definition(result, name, data_dir)
    else:
        assert result.dropna().isEmpty()
