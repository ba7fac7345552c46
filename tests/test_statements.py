"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from tests.support import assert_rows_equal, get_dataset_path, run_reference_query
from tillstar.jobs import jobs
from tillstar.sql_text import definitions

JOBS_WITH_REFERENCE_SQL = [name for name in jobs() if name in definitions()]
RAW_TABLE_JOBS = [
    name
    for name in JOBS_WITH_REFERENCE_SQL
    if "landing_files" not in definitions()[name]
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_on_sample_data(spark, name):
    assert_rows_equal(
        jobs()[name](spark, get_dataset_path("sf0.01")),
        run_reference_query(name, get_dataset_path("sf0.01")),
    )


@pytest.mark.parametrize("name", RAW_TABLE_JOBS)
def test_matches_reference_on_edge_cases(spark, odd_shop, name):
    expected = run_reference_query(name, odd_shop)
    assert expected.num_rows
    assert_rows_equal(jobs()[name](spark, odd_shop), expected)


@pytest.mark.parametrize("name", RAW_TABLE_JOBS)
def test_matches_reference_on_empty_tables(spark, empty_shop, name):
    assert_rows_equal(
        jobs()[name](spark, empty_shop), run_reference_query(name, empty_shop)
    )
