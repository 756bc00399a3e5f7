"""Each job with a reference SQL query must return the same rows as that query does in DuckDB."""

import pytest

from tests.compare import assert_same_rows, run_named_query
from worksledger.catalog import all_jobs
from worksledger.statements import statements


@pytest.mark.parametrize("name", sorted(all_jobs().keys() & statements().keys()))
def test_job_matches_reference_sql(spark, tables, name):
    expected = run_named_query(tables, name)
    result_df = all_jobs()[name](spark, tables)
    assert all(result_df.columns == list(row) for row in expected[:1])
    assert_same_rows(result_df, expected)
