"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from deskscope.plans.definitions import load_sql_definition
from deskscope.sources.schemas import TABLE_SCHEMAS, get_table_schema
from deskscope.sources.store import Store


@contextmanager
def settings(spark, overrides: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def add_table_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet part file to an input table under ``data_dir``; omitted columns are null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(get_table_schema(table))
    )
    # Write to a temporary file and rename it atomically so a running stream never reads a partial file.
    temp_path = table_dir / "_pending"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_table_as_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read an input table into pandas, replacing infinities with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    float_columns = pdf.select_dtypes("float")
    return pdf.assign(**float_columns.where(float_columns.abs() < math.inf))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting the plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
    )
    return df.toArrow().to_pylist()


def collect_single_row(df: DataFrame) -> dict:
    [row] = collect_rows(df)
    return row


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_tables(data_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    result = connection.sql(sql)
    return [dict(zip(result.columns, values)) for values in result.fetchall()]


def _sort_key(row: Mapping) -> tuple:
    non_numeric = [
        repr(row[name])
        for name in sorted(row)
        if not isinstance(row[name], (float, int))
    ]
    numeric = [row[name] for name in sorted(row) if isinstance(row[name], (float, int))]
    return non_numeric, [
        repr(int(value)) if float(value).is_integer() else f"{value:.6g}"
        for value in numeric
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], rel: float = 1e-8
) -> None:
    """Assert that rows match in any order, comparing floats with relative tolerance ``rel``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert_close(actual_row, expected_row, rel)


def assert_close(row: Mapping, expected: Mapping, rel: float = 1e-7) -> None:
    """Assert that the row has the expected values (floats within tolerance), ignoring other columns."""
    for name, expected_value in expected.items():
        abs_tol = 1e-15 if name == "p_value" or name.endswith("_p") else 1e-10
        actual = row[name]
        if isinstance(expected_value, float) and actual is not None:
            matches = math.isclose(
                actual, expected_value, rel_tol=rel, abs_tol=abs_tol
            ) or (math.isnan(actual) and math.isnan(expected_value))
        else:
            matches = actual == expected_value
        assert matches, f"{name}: {actual} instead of {expected_value} in {row}"


def assert_keyed_rows(df: DataFrame, keys: Sequence[str], expected: Mapping) -> None:
    """Assert that ``df`` has exactly the expected keys, each with one row matching its expected values."""
    actual = collect_by_key(df, *keys)
    assert set(actual) == set(expected)
    for key, values in expected.items():
        assert_close(actual[key], values)


def assert_matches_reference_sql(spark, job, data_dir: str) -> None:
    """Assert that the job's output matches the result of the reference SQL file with the same name."""
    assert_same_rows(
        collect_rows(job(spark, data_dir)),
        query_tables(data_dir, load_sql_definition(job.__name__)),
    )


def read_exported_json(store: Store, name: str) -> list[dict]:
    """Read the records of a JSON export in file order, without Spark."""
    part_files = sorted(Path(store.current(name).path(name)).glob("part-*.json"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def read_stored_rows(store: Store, name: str, table: str | None = None) -> list[dict]:
    """Read the rows of a stored table in file order, without Spark."""
    part_files = sorted(
        Path(store.current(name).path(table or name)).glob("part-*.parquet")
    )
    return [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
