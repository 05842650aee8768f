"""Every query with a reference SQL statement returns what DuckDB computes from
the same tables, on a sample and on the small table set full of odd rows."""

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from feedpulse.operators.sql import oracle_queries
from feedpulse.plans import standard

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, data_root, name, sample):
    data_dir = os.path.join(data_root, sample)
    cols, expected = duckdb_rows(data_dir, oracle_queries()[name])
    result = getattr(standard, name)(spark, data_dir)
    assert_same_rows(result, cols, expected)
