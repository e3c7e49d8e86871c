import os
from pathlib import Path

import duckdb
import pytest

from tests.compare import assert_rows_equal
from zonetag.catalog import JOBS
from zonetag.plans import plain_sql
from zonetag.sources.tables import SCHEMAS

SQL_ONLY_JOBS = ["stacked_positions", "map_coverage_by_district", "loss_share_by_label"]
MODELLED_JOBS = [
    name
    for name in JOBS
    if hasattr(plain_sql, name.upper()) and name not in SQL_ONLY_JOBS
]


def assert_job_matches_sql(spark, job_name, folder):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(plain_sql, job_name.upper()))
        actual_df = JOBS[job_name](spark, folder)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


@pytest.mark.parametrize("name", SQL_ONLY_JOBS)
def test_job_matches_sql_on_all_datasets(spark, book, name):
    assert_job_matches_sql(spark, name, book.folder)


@pytest.mark.parametrize("name", MODELLED_JOBS)
def test_job_matches_sql_on_larger_dataset(spark, name):
    assert_job_matches_sql(
        spark, name, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    )
