"""Readers for input tables stored at ``<data_dir>/<table>.parquet``, as either a single file or a directory.

Batch reads also support ``<data_dir>/<table>.csv`` with a header row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskscope.sources.csv_export import read_csv
from deskscope.sources.files import HadoopFileSystem, MissingInputError
from deskscope.sources.schemas import TABLE_SCHEMAS

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


def _resolve_table_path(
    spark: SparkSession,
    data_dir: str,
    table: str,
    formats: Sequence[str] = ("parquet",),
) -> str:
    paths = [f"{data_dir}/{table}.{suffix}" for suffix in formats]
    if path := next(filter(HadoopFileSystem(spark).exists, paths), None):
        return path
    raise MissingInputError(
        f"The input table {table} is missing: nothing found at {' or '.join(paths)}"
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are filled with nulls."""
    path = _resolve_table_path(spark, data_dir, table, ("parquet", "csv"))
    if path.endswith(".csv"):
        return read_csv(spark, path, table)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and newly arriving files, using its declared schema."""
    path = _resolve_table_path(spark, data_dir, table)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source requires a directory or glob, so pass a single file as a glob matching only that file.
    return reader.parquet(
        path
        if HadoopFileSystem(spark).is_folder(path)
        else f"{data_dir}/{{{table}.parquet}}"
    )
