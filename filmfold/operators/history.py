"""Movie listing history as validity periods (SCD Type 2), with vote statistics per period."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.times import day_of
from filmfold.operators.catalog import LISTING_TEXT_COLUMNS
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint
from filmfold.scale.ranking import top_per_group, with_lead_values

PERIOD_KEYS = ["movie_id", "version"]


def listing_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions of a movie with the same listing into one validity period.

    The greatest edit_id breaks timestamp ties. ``version`` numbers a movie's periods from 1.
    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.
    """
    listing = F.when(F.col("n_listings") == 1, F.struct(*LISTING_TEXT_COLUMNS))
    snapshots = versions.groupBy(
        "movie_id", F.col("edited_at").alias("valid_from")
    ).agg(F.max_by(listing, F.struct("edit_id")).alias("listing"))
    newest_first = [F.col("valid_from").desc_nulls_last()]
    with_previous = with_lead_values(
        checkpoint(snapshots), "movie_id", newest_first, "listing"
    )
    changes = with_previous.filter(
        ~F.col("listing").eqNullSafe(F.col("following")[0])
    ).drop("following")
    periods = (
        with_lead_values(checkpoint(changes), "movie_id", ["valid_from"], "valid_from")
        .filter(F.col("listing").isNotNull())
        .withColumn("valid_to", F.col("following")[0])
    )
    return top_per_group(periods, ["movie_id"], ["valid_from"], sys.maxsize).select(
        "movie_id",
        F.col("rank").alias("version"),
        "listing.*",
        "valid_from",
        "valid_to",
    )


def with_vote_stats(periods: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the movie's vote count and mean rating for each period.

    The range join is binned by day, so a vote is compared only with the periods that overlap its
    day, however often the movie was edited.
    """
    votes = checkpoint(votes.withColumn("day", day_of(F.col("rated_at"))))
    start = F.col("valid_from")
    end = F.col("valid_to")

    def is_in_period(after_start: Column, before_end: Column) -> Column:
        return (start.isNull() | after_start) & (end.isNull() | before_end)

    vote_days = votes.select("movie_id", "day").distinct()
    periods_by_day = skew_join(
        vote_days, periods.select(*PERIOD_KEYS, start, end), "movie_id"
    ).filter(is_in_period(F.col("day") >= day_of(start), F.col("day") <= day_of(end)))
    vote_stats = (
        skew_join(votes, periods_by_day, ["movie_id", "day"])
        .filter(is_in_period(F.col("rated_at") >= start, F.col("rated_at") < end))
        .groupBy(*PERIOD_KEYS)
        .agg(F.count("*").alias("n_votes"), F.avg("rating").alias("avg_rating"))
    )
    return periods.join(vote_stats, PERIOD_KEYS, "left").fillna(0, ["n_votes"])
