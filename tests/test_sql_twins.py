"""Check that every job expressible in SQL returns the same rows as its DuckDB equivalent."""

import pytest

from lotline.catalog import get_all_jobs
from lotline.sql_twins import load_sql_equivalents
from tests.support import assert_matches_sql

JOBS = get_all_jobs()
SQL_STATEMENTS = load_sql_equivalents()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_hot_keys(
    strained_spark, awkward_dir, name
):
    assert (
        assert_matches_sql(
            JOBS[name](strained_spark, awkward_dir), SQL_STATEMENTS[name], awkward_dir
        )
        > 0
    )
