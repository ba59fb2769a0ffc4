"""Build candidate groups from half keys without enumerating the pairs in each LSH bucket.

Each bucket is assigned a pivot, and buckets with the same pivot merge into one candidate group. Two
texts that share a bucket therefore share a group, while a text that shares hundreds of buckets with
its duplicates belongs to only a few groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.common.columns import uniform
from filmfold.llm.minhash.sketches import Banding
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint


def build_lsh_keys(texts: DataFrame, banding: Banding) -> DataFrame:
    """Hash each pair of left and right half keys in ``texts`` (node, halves) into an LSH ``key``.

    A half key unique to one text cannot produce a shared key, so these are dropped first, leaving
    most texts with no keys. ``standing`` is the pivot priority. It is highest for the text with the
    most frequent half keys, which in a group of variants is the one closest to the original.
    """
    half_keys = texts.select("node", F.posexplode("halves").alias("place", "half"))
    shared_half_keys = (
        half_keys.groupBy("half")
        .agg(F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") > 1)
    )
    is_left = F.col("place") < banding.halves
    half_keys_by_node = checkpoint(
        skew_join(half_keys, shared_half_keys, "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
            (F.sum("n_texts") + uniform("node")).alias("standing"),
        )
        .filter((F.size("lefts") > 0) & (F.size("rights") > 0))
    )
    return (
        half_keys_by_node.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select(F.xxhash64("left", "right").alias("key"), "standing", "node")
    )


def build_candidate_groups(members: DataFrame) -> DataFrame:
    """Replace ``key`` and ``standing`` with each bucket's ``pivot``, dropping singleton buckets."""
    pivots = (
        members.groupBy("key")
        .agg(
            F.max_by("node", "standing").alias("pivot"), F.count("*").alias("n_members")
        )
        .filter(F.col("n_members") > 1)
        .drop("n_members")
    )
    return skew_join(members, pivots, "key").drop("key", "standing").distinct()
