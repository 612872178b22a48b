"""Load corpus tables from ``<data_dir>/<table>.parquet``, and the reference SQL for jobs that have it."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskscope.sources.files import HadoopFileSystem, MissingInputError


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``embeddings`` without enforcing a schema."""
    path = f"{data_dir}/{table}.parquet"
    if not HadoopFileSystem(spark).exists(path):
        raise MissingInputError(
            f"The input table {table} is missing: nothing found at {path}"
        )
    return spark.read.parquet(path)


def corpus_reference_sql(job: str) -> str:
    """Return the DuckDB query over the corpus tables that tests use to validate a job's output."""
    return (Path(__file__).with_name("sql") / f"{job}.sql").read_text(encoding="utf-8")
