"""Compute the target word count for each source in a mix."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.scale.ranking import rank_all

# Adds a ``weight`` column to a DataFrame with one row per source (source, source_size, ...).
WeightFunction = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_all(sources, [F.col("source").asc_nulls_last()])
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        return ranked.withColumn("weight", weight_array[weight_index]).drop("rank")

    return assign_weights


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default_weight)))
    )


def with_targets(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target``: each source's weighted share of ``word_budget``.

    Targets are capped at ``max_epochs`` times the source size. Any excess is iteratively
    redistributed by weight among the uncapped sources until none exceeds its cap.
    """
    cap = max_epochs * F.col("source_size").cast("double")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = (word_budget - (capped_words or 0.0)) / uncapped_weight
        prev_n_capped = n_capped
