"""Helpers for materializing DataFrames to storage that survives executor loss."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from filmfold.scale.limits import broadcast_bytes
from filmfold.sources.folders import scratch_folder, shared_folder

FIELD_BYTES = 8
BYTES_PER_BUSY_CORE = 8 << 20
MIN_ROWS_TO_REPARTITION = 3_000


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and uncompressed size in bytes.

    A measured frame is materialized. A derived frame is a lazy plan whose sizes are upper bounds.
    """

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)
    derived: bool = False

    @property
    def broadcastable(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_bytes <= broadcast_bytes(self.frame.sparkSession)

    def derive(self, df: DataFrame, growth: int = 1) -> SizedFrame:
        """Wrap a DataFrame that is derived from this one and at most ``growth`` times as large."""
        return SizedFrame(df, self.n_rows * growth, self.n_bytes * growth, derived=True)

    def renamed(self, *columns: str) -> SizedFrame:
        """Return a copy with the columns renamed by position."""
        return replace(self, frame=self.frame.toDF(*columns))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def measure(df: DataFrame, **metrics: Column) -> SizedFrame:
    """Checkpoint ``df``, collecting its size and any aggregate ``metrics`` in the same pass."""
    observed, observation = _observe(df, metrics)
    return _sized_from_observation(checkpoint(observed), observation)


def ensure_sized(df: DataFrame | SizedFrame) -> SizedFrame:
    """Measure ``df`` unless its size is already known."""
    return df if isinstance(df, SizedFrame) else measure(df)


def measure_as_table(df: DataFrame, **metrics: Column) -> SizedFrame:
    """Like ``measure``, but write to a Parquet table that is kept until the application ends.

    A checkpoint inherits the optimizer's size estimate, which iterative self-joins inflate
    without bound. Reading a table back resets the estimate to the actual size.
    """
    spark = df.sparkSession
    folder = f"{scratch_folder(spark, 'working-table')}/rows"
    observed, observation = _observe(df, metrics)
    observed.write.parquet(folder)
    return _sized_from_observation(
        spark.read.schema(df.schema).parquet(folder), observation
    )


def ensure_parallelism(sized: SizedFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before an operation that fans out its rows.

    Spark packs small inputs into few partitions. Large inputs have enough and are not shuffled.
    """
    cores = sized.frame.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        sized.n_rows > MIN_ROWS_TO_REPARTITION
        and sized.n_bytes < cores * BYTES_PER_BUSY_CORE
    )
    return sized.frame.repartition(cores, *keys) if should_repartition else sized.frame


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, even when a downstream filter uses it.

    Predicate pushdown inlines an expression into each filter that references it, but the optimizer
    cannot push such a filter below a generator.
    """
    return F.explode(F.array(expr))


def _observe(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    row_bytes = " + ".join(
        _bytes_sql(f"`{col.name}`", col.dataType) for col in df.schema
    )
    observation = Observation()
    observed = df.observe(
        observation,
        F.expr("count(1) AS n_rows"),
        F.expr(f"coalesce(sum({FIELD_BYTES}L + {row_bytes}), 0) AS n_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return observed, observation


def _sized_from_observation(df: DataFrame, observation: Observation) -> SizedFrame:
    metrics = dict(observation.get)
    return SizedFrame(df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)


def _bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the size in bytes of ``expr`` in a Spark row."""
    if isinstance(dtype, StringType | BinaryType):
        data_bytes = f"octet_length({expr})"
    elif isinstance(dtype, ArrayType):
        element_bytes = _bytes_sql("element", dtype.elementType)
        sum_sql = f"aggregate({expr}, 0L, (total, element) -> total + {element_bytes})"
        data_bytes = (
            f"{element_bytes}L * array_size({expr})"
            if element_bytes.isdigit()
            else sum_sql
        )
    elif isinstance(dtype, StructType):
        data_bytes = " + ".join(
            _bytes_sql(f"{expr}.`{col.name}`", col.dataType) for col in dtype
        )
    else:
        return str(FIELD_BYTES)
    return f"{2 * FIELD_BYTES} + coalesce({data_bytes}, 0)"
