"""Detect movies listed under multiple ids, using fuzzy title matching to allow for typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import vote_sum
from filmfold.operators.edit_distance import edit_distance_join
from filmfold.scale.components import connected_components
from filmfold.scale.joins import skew_join

BLOCKING_KEYS = ("year", "genres", "digits")


def duplicate_listings(catalog: DataFrame) -> DataFrame:
    """Return the members of each duplicate cluster, with its most-voted id and pooled votes.

    Two movies match if they have the same year and genres and their titles are within edit distance
    1. The digits in their titles must also match, so numbered sequels are not merged. Clusters are
    the connected components of the match graph. Exact duplicates share a node and are never
    compared pairwise.
    """
    movies = catalog.filter(F.col("year").isNotNull())
    movies = movies.withColumn("digits", F.regexp_replace("title", "[^0-9]+", ""))
    titles = movies.select(*BLOCKING_KEYS, "title")
    matches = edit_distance_join(
        titles, "title", titles.withColumnRenamed("title", "twin"), "twin", 1
    )
    edges = matches.select(_node_key("title").alias("a"), _node_key("twin").alias("b"))

    nodes = movies.withColumn("node", _node_key("title"))
    members = skew_join(nodes, connected_components(edges), "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    clusters = (
        members.groupBy("component")
        .agg(
            F.min_by("movie_id", F.struct(-F.col("rating_count"), "movie_id")).alias(
                "keeper_id"
            ),
            F.count("*").alias("n_listings"),
            F.sum("rating_count").alias("pooled_count"),
            (F.sum(vote_sum()) / F.sum("rating_count")).alias("pooled_rating"),
        )
        .filter(F.col("n_listings") > 1)
    )
    duplicates = skew_join(
        members.select("movie_id", "component"), clusters, "component"
    )
    return duplicates.drop("component")


def _node_key(title_col: str) -> Column:
    return F.struct(*BLOCKING_KEYS, F.col(title_col).alias("title"))
