"""Lossless reading and writing of CSV files with headers, the landing format of the raw export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from deskscope.sources.files import HadoopFileSystem, MissingInputError
from deskscope.sources.schemas import (
    conform_to_schema,
    normalize_column_name,
    get_table_schema,
)

# Multi-line CSV files aren't splittable, so cap each file at a size a single task can read quickly.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, encoding nulls as empty fields and empty strings as ``""``."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.csv(path, lineSep="\n", nullValue="", emptyValue='""')


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files with a common header, using the column types declared for ``table``.

    Columns are matched by normalized name, in any order. Values that fail to parse become null.
    """
    if not HadoopFileSystem(spark).exists(path):
        raise MissingInputError(
            f"The CSV files of {table} are missing: nothing found at {path}"
        )
    # Spark reads any field equal to nullValue as null, even when quoted. Use a sentinel that can't occur
    # in the data so only unquoted empty fields become null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex, enforceSchema=False
    )
    types = {field.name: field.dataType for field in get_table_schema(table)}
    headers = reader.csv(path).columns
    schema = StructType(
        [
            StructField(name, types.get(normalize_column_name(name), StringType()))
            for name in headers
        ]
    )
    return conform_to_schema(reader.schema(schema).csv(path), table)
