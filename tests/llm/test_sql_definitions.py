"""Test corpus jobs that have reference SQL against the results of running it in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from deskscope.llm import jobs
from deskscope.llm.tables import corpus_reference_sql
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "job", [jobs.archived_pages, jobs.url_verdicts, jobs.boilerplate_removal]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    result = connection.sql(corpus_reference_sql(job.__name__))
    assert_same_rows(
        collect_rows(job(spark, sample_dir)),
        [dict(zip(result.columns, row)) for row in result.fetchall()],
    )
