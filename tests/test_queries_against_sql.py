"""Check that every registered query with reference SQL matches DuckDB's result for that SQL."""

from __future__ import annotations

import pytest

from reelkin.plans.registry import QUERIES
from tests.comparison import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, small_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, small_tables), get_reference_sql(name), small_tables
    )
