"""Compare every deterministic job with its SQL or brute-force reference implementation."""

import duckdb
import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from pixelmill.jobs import discover_jobs
from pixelmill.plain_sql import load_sql_statements
from pixelmill.sources.tables import SCHEMAS, table_path
from tests.support.brute_force import BruteForce
from tests.support.compare import assert_same_rows

JOBS = discover_jobs()
SQL_STATEMENTS = load_sql_statements()
BRUTE_FORCE_JOBS = sorted(name for name in JOBS if hasattr(BruteForce, name))


@pytest.mark.parametrize("job", sorted(SQL_STATEMENTS))
def test_job_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = conn.sql(SQL_STATEMENTS[job]).to_arrow_table()
    result_df = JOBS[job](spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize("job", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force(spark, data_dir, brute_force, job):
    assert_same_rows(JOBS[job](spark, data_dir), getattr(brute_force, job)())
