"""Allocate exact block quotas to shards using a multivariate hypergeometric tree.

The root holds every source's quota. Each node samples, without replacement, the exact number of
blocks due to the first half of its shards and assigns the remainder to the second half. The leaves
are therefore distributed as if all blocks had been globally shuffled and split into equal shards,
although no step handles more than one count per source. Large numbers of sources are partitioned
across several trees to keep each node small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.llm.common.columns import let, uniform
from filmfold.scale.limits import shuffle_partitions

# Sampling only considers outcomes within this many standard deviations of the mean, plus a margin.
# By Bernstein's inequality, the remaining tail probability is negligible at double precision.
DEVIATIONS, MARGIN = 9, 30
SWAP_ROUNDS = 48
LEVELS_PER_SHUFFLE = 6


def split_quotas(
    quotas: DataFrame, n_shards: int, seed: int, n_trees: int = 1
) -> DataFrame:
    """Split each source's quota in ``quotas`` (source_key, quota) across the shards.

    Each output row assigns ``count`` draws from a source, starting at index ``first``, to a
    ``shard``. A source's ranges are disjoint and cover its quota. Shard totals differ by at most
    one per tree.
    """
    root_allocation = _allocation_struct(
        F.col("source_key"), F.col("quota"), F.lit(0).cast("long"), F.col("quota")
    )
    nodes = (
        quotas.filter(F.col("quota") > 0)
        .groupBy(F.pmod("source_key", F.lit(n_trees)).alias("tree"))
        .agg(F.array_sort(F.collect_list(root_allocation)).alias("holdings"))
        .withColumns({"shard": F.lit(0), "n_shards": F.lit(n_shards)})
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select("tree", F.inline(_split_node(seed)))
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                shuffle_partitions(quotas.sparkSession), "tree", "shard"
            )
    # Remainder blocks go to a tree's first shards, so rotate each tree's shards to avoid skew.
    shard = (F.col("shard") + F.pmod(F.hash("tree"), F.lit(n_shards))) % n_shards
    return nodes.select(shard.alias("shard"), F.inline("holdings"))


def explode_draws_to_blocks(allocations: DataFrame, seed: int) -> DataFrame:
    """Explode draw ranges into one row (source_key, block, shard) per block."""
    draws = F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)
    key = F.xxhash64(F.lit(seed), "source_key")
    return allocations.withColumn("draw", F.explode(draws)).select(
        "source_key",
        permute_index(F.col("draw"), F.col("quota"), key).alias("block"),
        "shard",
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed swap-or-not permutation of [0, ``size``) (Hoang, Morris and Rogaway, 2012)."""

    def swap(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAP_ROUNDS)), index, swap)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the population's ``successes`` occur in ``draws`` without replacement.

    Uses weighted reservoir sampling: outcomes are visited in order, and each replaces the current
    choice with probability equal to its share of the cumulative probability mass. This requires
    only the ratio between consecutive probabilities.
    """
    success_rate = successes / population
    mean = draws * success_rate
    half_width = DEVIATIONS * F.sqrt(mean * (1 - success_rate)) + MARGIN
    excess_failures = population - successes - draws
    lower_bound = F.greatest(F.lit(0), -excess_failures, F.floor(mean - half_width))
    upper_bound = F.least(successes, draws, F.ceil(mean + half_width))

    def make_state(share: Column, choice: Column) -> Column:
        return F.struct(share.alias("share"), choice.alias("choice"))

    def update_state(acc: Column, outcome: Column) -> Column:
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (excess_failures + outcome + 1)
        )
        odds = acc["share"] * ratio
        is_selected = uniform(key, outcome) < acc["share"]
        return make_state(
            odds / (1 + odds), F.when(is_selected, outcome).otherwise(acc["choice"])
        )

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(1.0), lower_bound),
        update_state,
    )["choice"]


def _allocation_struct(
    source_key: Column, quota: Column, first: Column, count: Column
) -> Column:
    return F.struct(
        source_key.alias("source_key"),
        quota.alias("quota"),
        first.alias("first"),
        count.alias("count"),
    )


def _split_node(seed: int) -> Column:
    """Split a node in two, dropping any child without shards. A single-shard node yields itself."""
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    allocations = F.col("holdings")
    n_left = F.shiftright(n_shards, 1)
    n_blocks = F.aggregate(
        allocations["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    per_shard = F.call_function("div", n_blocks, n_shards)
    remainder = n_blocks % n_shards
    left_blocks = per_shard * n_left + F.least(remainder, n_left)
    key = F.xxhash64(F.lit(seed), "tree", shard, n_shards)

    def make_node(
        first_shard: Column, shard_count: Column, node_allocations: Column
    ) -> Column:
        node_allocations = F.filter(
            node_allocations, lambda allocation: allocation["count"] > 0
        )
        return F.struct(
            first_shard.alias("shard"),
            shard_count.alias("n_shards"),
            node_allocations.alias("holdings"),
        )

    def allocate_left(allocation: Column, left_count: Column) -> Column:
        return _allocation_struct(
            allocation["source_key"],
            allocation["quota"],
            allocation["first"],
            left_count,
        )

    def allocate_right(allocation: Column, left_count: Column) -> Column:
        first = allocation["first"] + left_count
        count = allocation["count"] - left_count
        return _allocation_struct(
            allocation["source_key"], allocation["quota"], first, count
        )

    def make_children(left_counts: Column) -> Column:
        return F.array(
            make_node(
                shard, n_left, F.zip_with(allocations, left_counts, allocate_left)
            ),
            make_node(
                shard + n_left,
                n_shards - n_left,
                F.zip_with(allocations, left_counts, allocate_right),
            ),
        )

    children = let(
        _sample_multivariate_hypergeometric(
            allocations["count"], n_blocks, left_blocks, key
        ),
        make_children,
    )
    return F.filter(children, lambda child: child["n_shards"] > 0)


def _sample_multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample each source's count in turn, conditional on the counts of the preceding sources."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return F.struct(
            remaining_items.alias("items"),
            remaining_draws.alias("draws"),
            sampled_counts.alias("drawn"),
        )

    def sample_source(acc: Column, count: Column) -> Column:
        sampled_count = sample_hypergeometric(
            acc["items"], count, acc["draws"], F.xxhash64(key, acc["items"])
        )
        return let(
            sampled_count,
            lambda n: make_state(
                acc["items"] - count, acc["draws"] - n, F.array_append(acc["drawn"], n)
            ),
        )

    initial_state = make_state(population, draws, F.array().cast("array<bigint>"))
    return F.aggregate(counts, initial_state, sample_source)["drawn"]
