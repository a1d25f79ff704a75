"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from kitbase.plans import jobs
from kitbase.plans.sql import available, reference_sql
from kitbase.schemas import SCHEMAS
from tests.compare import assert_same_rows, duckdb_result

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job", available())
def test_job_matches_reference_sql(spark, data_root, dataset, job):
    tables_dir = f"{data_root}/{dataset}"
    got = getattr(jobs, job)(spark, tables_dir)
    want = duckdb_result(tables_dir, list(SCHEMAS), reference_sql(job))
    assert_same_rows(got, want)
