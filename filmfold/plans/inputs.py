"""Input loading and setup helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.jobs.ingest import read_catalog
from filmfold.operators import parsing, votes
from filmfold.operators.catalog import build_catalog, prepare_catalog
from filmfold.sources.folders import new_folder
from filmfold.sources.inputs import read_input


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed movie lines into listings."""
    return parsing.parse_movies(read_input(spark, data_dir, "movie_lines"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed rating lines into votes."""
    return parsing.parse_ratings(read_input(spark, data_dir, "rating_lines"))


def load_catalog(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Read the catalog from the ``stored`` folder if given, or build it from the raw files.

    Intended for queries that scan the catalog only once.
    """
    if stored:
        return read_catalog(spark, stored)
    return build_catalog(movies(spark, data_dir), ratings(spark, data_dir))


def load_prepared_catalog(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Load and materialize the catalog for queries that scan it multiple times."""
    return prepare_catalog(load_catalog(spark, data_dir, stored))


def load_vote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw vote feed."""
    return read_input(spark, data_dir, "vote_feed")


def current_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's latest valid vote on each movie."""
    return votes.current_votes(load_vote_feed(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new folder on shared storage."""
    return output or new_folder(spark, "output")


def batch_by_id_range(
    df: DataFrame, id_col: str, n_batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Split ``df`` into batches by ascending ranges that cover every integer id.

    Each batch is yielded with a label made of its id range and a content checksum. The same label
    therefore identifies the same rows, and a range that gains late rows counts as a new batch.
    """
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return
    bounds = [
        min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)
    ]
    ranges = [(start, end - 1) for start, end in pairwise(bounds) if start < end]
    row_hash = F.xxhash64(*df.columns).cast("decimal(20)")
    checksums = df.agg(
        *(
            F.sum(F.when(F.col(id_col).between(*id_range), row_hash))
            for id_range in ranges
        )
    )
    for (first_id, last_id), checksum in zip(ranges, checksums.first()):
        label = f"ids_{first_id}_to_{last_id}_{int(checksum or 0) % (1 << 64):016x}"
        yield df.filter(F.col(id_col).between(first_id, last_id)), label
