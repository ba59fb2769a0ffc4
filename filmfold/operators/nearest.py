"""Exact nearest-neighbor candidate generation by year, rating and genre, for a batch of queries.

Without keywords, a score is the grid distance minus a genre bonus. The top ``depth`` movies are
therefore among the ``depth`` nearest in two pools: movies of the requested genre, and all movies.
Movies in a cell have the same score, so only the first few in tie-break order are needed. Each
query is thus joined to a small multiple of ``depth`` movies, regardless of catalog size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions.scoring import GENRE_POINTS
from filmfold.operators.grid import CELL_KEYS, find_nearby_cells, assign_grid_cells
from filmfold.operators.substrings import containing
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, measure, ensure_parallelism
from filmfold.scale.ranking import Order, explode_ranks, top_per_group

PREFERENCE_KEYS = ["wanted_year", "wanted_rating", "wanted_genre", "depth_class"]
POOL_CELL_KEYS = ["pool", *CELL_KEYS]
# A pool is keyed by a substring of its movies' genres, so the empty string matches all movies.
ALL_MOVIES_POOL = ""


def nearest_candidates(
    catalog: DataFrame, queries: DataFrame, tie_breakers: Order
) -> DataFrame:
    """Join each query to candidates that include its top ``depth`` movies, adding their ``score``.

    ``queries`` has ``wanted_year``, ``wanted_rating``, ``wanted_genre`` and a positive ``depth``.
    ``tie_breakers`` is a total order on movies of equal score. Movies without a year are excluded.
    Queries with the same preference and a similar depth share one grid lookup.
    """
    next_power_of_two = F.expr("shiftleft(1L, length(bin(depth - 1)))")
    sized_queries = measure(queries.withColumn("depth_class", next_power_of_two))
    members = _pool_members(assign_grid_cells(catalog), sized_queries)
    preferences = (
        ensure_parallelism(sized_queries, *PREFERENCE_KEYS)
        .select(*PREFERENCE_KEYS)
        .distinct()
    )
    cells = measure(
        _candidate_cells(members, preferences),
        deepest=F.max(_cell_row_limit("depth_class")),
    )
    max_rank = cells.figures["deepest"] or 1

    top_per_cell = top_per_group(
        members, POOL_CELL_KEYS, tie_breakers, max_rank
    ).withColumnRenamed("rank", "place")
    query_cells = skew_join(ensure_parallelism(sized_queries), cells, PREFERENCE_KEYS)
    query_ranks = explode_ranks(query_cells, _cell_row_limit("depth"), max_rank)
    # A movie of the requested genre is in both pools; keep the genre pool's row, which has the bonus.
    return (
        skew_join(query_ranks, top_per_cell, [*POOL_CELL_KEYS, "place"])
        .filter("pool = wanted_genre OR NOT contains(genres, wanted_genre)")
        .select(*queries.columns, *catalog.columns, "score")
    )


def _pool_members(movies: DataFrame, queries: SizedFrame) -> DataFrame:
    """Return one row per movie and pool that it belongs to."""
    pools = queries.derive(queries.frame.select(_explode_pools()).distinct())
    memberships = containing(
        movies.select("genres").distinct(), "genres", pools, "pool"
    )
    return skew_join(movies, memberships, "genres")


def _candidate_cells(members: DataFrame, preferences: DataFrame) -> DataFrame:
    """Find each preference's candidate cells, with the count of better-scoring movies in the pool."""
    pool_queries = preferences.select(
        "*", _explode_pools(), F.expr("depth_class AS depth"), F.expr("0 AS slack")
    )
    score_window = Window.partitionBy(*PREFERENCE_KEYS, "pool").orderBy("score")
    n_better = F.sum("n_in_cell").over(
        score_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    reaches_depth = F.sum("n_in_cell").over(score_window) >= F.col("depth")
    # Once either pool has enough movies, cells with a worse score can be pruned from both.
    cutoff = F.expr("min(if(enough, score, NULL))").over(
        Window.partitionBy(*PREFERENCE_KEYS)
    )
    return (
        find_nearby_cells(members, pool_queries, on=["pool"])
        .withColumn(
            "score", F.expr(f"distance + if(pool = wanted_genre, {GENRE_POINTS}, 0)")
        )
        .withColumns(
            {"n_better": F.coalesce(n_better, F.lit(0)), "enough": reaches_depth}
        )
        .withColumn("cutoff", cutoff)
        .filter("cutoff IS NULL OR score <= cutoff")
        .select(*PREFERENCE_KEYS, *POOL_CELL_KEYS, "n_in_cell", "n_better", "score")
    )


def _explode_pools() -> Column:
    return F.explode(
        F.array_distinct(F.array("wanted_genre", F.lit(ALL_MOVIES_POOL)))
    ).alias("pool")


def _cell_row_limit(depth_col: str) -> Column:
    return F.expr(f"least(n_in_cell, {depth_col} - n_better)")
