"""Shared test data helpers and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sort_rows

TEXT_SCHEMA = "doc_id long, text string"
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")
CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")
# Column names that the operators use themselves, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row digest node size count key document taken shard epoch payload vector space overlap "
    "language secrets license_matches component_id kept n_rows odd.name"
).split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: Path, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for file in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return sort_rows(connection.execute(sql).fetchall())


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(rng: random.Random, n_words: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(n_words)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
