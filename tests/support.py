"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from filmfold.plans import definitions
from filmfold.sources import schemas

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


class Stopped(Exception):
    """Raised to simulate a job being killed mid-write."""


def create_arrow_table(values: Iterable, schema: str) -> pa.Table:
    """Create an Arrow table from tuples, or from scalars if the schema has one column."""
    fields = [field.split() for field in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        dict(zip(names, row if len(names) > 1 else [row], strict=True))
        for row in values
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def frame(spark: SparkSession, values: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or the name of an input table."""
    schema = schemas.INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(values, schema), schema)


def write_inputs(folder: Path, **tables: Iterable) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing non-float values before floats."""

    def sort_key(row: tuple) -> list:
        non_float_values = [
            None if isinstance(value, float) else value for value in row
        ]
        return [(value is not None, value) for value in (*non_float_values, *row)]

    return sorted(records, key=sort_key)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in schemas.INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_definition(
    data_dir: str | Path, name: str, select_sql: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run ``select_sql`` with the named SQL definition as the ``result`` CTE and return sorted rows."""
    statement = f"WITH result AS ({definitions.sql(name)}) {select_sql}"
    return sort_rows(connect_duckdb(data_dir).execute(statement).fetchall())


def assert_matches_definition(df: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame's columns, types and rows match the named SQL definition."""
    cursor = connect_duckdb(data_dir).execute(definitions.sql(name))
    assert df.dtypes == [(c[0], SPARK_TYPES[str(c[1])]) for c in cursor.description]
    actual = rows(df)
    expected = sort_rows(cursor.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written within the context."""
    plans: list[str] = []
    original_checkpoint = ClassicDataFrame.checkpoint
    get_writer = ClassicDataFrame.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with mock.patch.multiple(
        ClassicDataFrame,
        checkpoint=lambda df: original_checkpoint(record_plan(df)),
        write=property(lambda df: get_writer(record_plan(df))),
    ):
        yield plans


@contextmanager
def stop_at_write(number: int) -> Iterator[None]:
    """Fail the ``number``-th table write, leaving a partial file, and assert that the block raises."""
    original_save = DataFrameWriter.save
    call_counter = iter(range(1, 1000))

    def save_or_fail(writer: DataFrameWriter, path: str, **options) -> None:
        if next(call_counter) == number:
            Path(path).mkdir(parents=True)
            (Path(path) / "part-torn.parquet").write_text("half a file")
            raise Stopped(f"Stopped at {path}")
        original_save(writer, path, **options)

    with (
        mock.patch.object(DataFrameWriter, "save", save_or_fail),
        pytest.raises(Exception, match="Stopped at"),
    ):
        yield
