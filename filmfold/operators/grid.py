"""A grid index on year and truncated rating, where the two score penalties are a Manhattan distance.

Movie counts over square blocks of the grid give each query a search radius that contains enough
movies, and the query is joined only to the non-empty cells within that radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import truncate_rating
from filmfold.functions.scoring import RATING_POINTS, YEAR_POINTS
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import measure

CELL_KEYS = ["year", "whole_rating"]
BLOCK_KEYS = ["level", "block_x", "block_y"]

# Coordinates are in score points, and a block of level n has sides of 2^n points. ORIGIN makes all
# coordinates positive and below 2^36, so the last level has a single block.
LEVELS = (2, 4, 5, 6, 7, 8, 10, 16, 36)
ORIGIN = 1 << 35


def assign_grid_cells(catalog: DataFrame) -> DataFrame:
    """Return the movies that have a year, with their grid cell keys."""
    return catalog.filter("year IS NOT NULL").withColumn(
        "whole_rating", truncate_rating()
    )


def find_nearby_cells(
    movies: DataFrame, queries: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each distinct query to nearby cells, adding their ``n_in_cell`` and ``distance``.

    ``queries`` must have ``wanted_year``, ``wanted_rating``, ``depth`` and ``slack``. The result
    includes every cell at most ``slack`` further away than the query's ``depth``-th nearest movie,
    or all cells if there are fewer movies. Only movies that match on the join keys ``on`` count.
    """
    block_keys = [*on, *BLOCK_KEYS]
    cells = measure(
        movies.groupBy(*on, *CELL_KEYS).agg(F.count("*").alias("n_in_cell"))
    )
    cell_blocks = _assign_blocks(cells.frame, "year", "whole_rating")
    block_stats = cell_blocks.groupBy(*block_keys).agg(
        F.expr("sum(n_in_cell) AS n_in_block"),
        F.expr(
            "struct(min(x) AS left, max(x) AS right, min(y) AS low, max(y) AS high) AS box"
        ),
    )

    # Any enclosing block with enough movies bounds the radius by the distance to its far corner.
    corner_distance = (
        "greatest(x - box.left, box.right - x) + greatest(y - box.low, box.high - y)"
    )
    query_blocks = _assign_blocks(queries, "wanted_year", "wanted_rating")
    radii = (
        skew_join(
            query_blocks, cells.derive(block_stats, growth=3 * len(LEVELS)), block_keys
        )
        .filter(f"n_in_block >= depth OR level = {LEVELS[-1]}")
        .groupBy(*queries.columns, F.expr("x AS wish_x"), F.expr("y AS wish_y"))
        .agg(F.expr(f"min({corner_distance} + slack) AS radius"))
    )

    # With sides of at least half the radius, at most 25 blocks cover the search area.
    eligible_levels = (
        f"filter(array{LEVELS}, n -> shiftleft(2L, n) >= radius OR n = {LEVELS[-1]})"
    )
    search_blocks = radii.withColumn("level", F.expr(f"array_min({eligible_levels})"))
    for axis in "xy":
        first, last = (f"shiftright(wish_{axis} {sign} radius, level)" for sign in "-+")
        search_blocks = search_blocks.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS block_{axis}"
        )
    return (
        skew_join(
            search_blocks, cells.derive(cell_blocks, growth=3 * len(LEVELS)), block_keys
        )
        .selectExpr("*", "abs(x - wish_x) + abs(y - wish_y) AS distance")
        .filter("distance <= radius")
        .select(*queries.columns, *CELL_KEYS, "n_in_cell", "distance")
    )


def _assign_blocks(points: DataFrame, year_col: str, rating_col: str) -> DataFrame:
    """Explode each point into one row per level, with its coordinates and enclosing block."""
    return points.selectExpr(
        "*",
        f"{ORIGIN} + {YEAR_POINTS}L * {year_col} AS x",
        f"{ORIGIN} + {RATING_POINTS}L * {rating_col} AS y",
        f"explode(array{LEVELS}) AS level",
    ).selectExpr(
        "*", "shiftright(x, level) AS block_x", "shiftright(y, level) AS block_y"
    )
