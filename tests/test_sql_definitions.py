"""Tests that each query matches its SQL definition on sample, edge-case and empty tables."""

import re

import pytest

from jobtide.queries.catalog import get_all_queries, load_sql_definitions
from tests.support import assert_same_table, get_physical_plan, run_sql

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_query_matches_sql_definition(spark, data_dir, name):
    result_df = get_all_queries()[name](spark, data_dir)
    assert_same_table(result_df.toArrow(), run_sql(SQL_DEFINITIONS[name], data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
