"""Selection of the token subset used to match a proposed title against the catalog.

A subset matches a movie in *words* mode if the movie's title contains every token, and in *chars*
mode if it contains every character of the space-joined tokens. A subset's support is the number of
movies it matches. Its bitmask has one bit per token, with the first token as the highest bit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions.text import (
    distinct_characters,
    distinct_tokens,
    normalize_text,
    has_all_characters,
    tokens,
)
from filmfold.operators.characters import containing_characters
from filmfold.operators.substrings import containing_tokens
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure, ensure_parallelism

CHARS, WORDS = "chars", "words"
# A title of n tokens has 2^n - 1 subsets, so longer titles are rejected rather than truncated.
MAX_TOKENS = 12
# While subsets * movies is within this limit, counting every subset in one pass is faster than
# finding the best subset size first.
ONE_PASS_WORK = 200_000_000
WITNESSES = 64

TITLE_COLUMN = "proposed_title"


def exceeds_max_tokens() -> Column:
    """Return whether ``proposed_title`` has more than ``MAX_TOKENS`` tokens."""
    return _n_tokens() > MAX_TOKENS


def token_subsets(titles: DataFrame, masks: Column | None = None) -> DataFrame:
    """Return a row with ``mask``, ``size`` and ``phrase`` per subset in ``masks`` (default: all)."""
    selected_tokens = F.filter(
        tokens(TITLE_COLUMN),
        lambda _, index: F.getbit("mask", F.col("n_tokens") - 1 - index) == 1,
    )
    return (
        titles.filter(~exceeds_max_tokens())
        .withColumn("n_tokens", _n_tokens())
        .withColumn("mask", F.explode(_all_masks() if masks is None else masks))
        .withColumns(
            {"size": F.bit_count("mask"), "phrase": F.array_join(selected_tokens, " ")}
        )
    )


def explode_match_modes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per match ``mode``."""
    return df.withColumn("mode", F.explode(F.lit([CHARS, WORDS])))


def select_best_subset(subsets_with_support: DataFrame) -> DataFrame:
    """Select the best subset per title and mode.

    The best size is the length of the longest token prefix with non-zero support, and at least 1.
    The subset of that size with the highest support is selected, preferring earlier tokens on ties.
    """
    title_mode_window = Window.partitionBy(TITLE_COLUMN, "mode")
    rank_window = title_mode_window.orderBy(F.desc("support"), F.desc("mask"))
    return (
        subsets_with_support.repartition(TITLE_COLUMN)
        .withColumn(
            "best_size", F.max(_size_if_supported_prefix()).over(title_mode_window)
        )
        .filter(F.col("size") == F.col("best_size"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(TITLE_COLUMN, "mode", "size", "mask", "phrase", "support")
    )


def with_support(movies: DataFrame, subsets: DataFrame) -> DataFrame:
    """Add the ``support`` of each subset's ``phrase`` in its ``mode``.

    ``movies`` is pre-aggregated: each row has a ``title`` and represents ``n_movies`` movies.
    Phrases with the same set of characters or tokens are deduplicated before the lookup.
    """
    is_chars_mode = F.col("mode") == CHARS
    char_key = F.array_join(F.sort_array(distinct_characters("phrase")), "")
    word_key = F.array_join(F.sort_array(distinct_tokens("phrase")), " ")
    keyed_subsets = measure(
        subsets.withColumn("probe", F.when(is_chars_mode, char_key).otherwise(word_key))
    )
    probes = keyed_subsets.frame.select("mode", "probe").distinct()

    titles = movies.select("title", "n_movies")
    word_probes = keyed_subsets.derive(probes.filter(~is_chars_mode))
    word_matches = containing_tokens(titles, "title", word_probes, "probe", MAX_TOKENS)
    char_matches = containing_characters(
        titles, "title", probes.filter(is_chars_mode), "probe"
    )
    support_counts = (
        word_matches.unionByName(char_matches)
        .groupBy("mode", "probe")
        .agg(F.sum("n_movies").alias("support"))
    )
    joined = skew_join(
        keyed_subsets.frame,
        keyed_subsets.derive(support_counts),
        ["mode", "probe"],
        "left",
    )
    return joined.select(
        *subsets.columns, F.coalesce("support", F.lit(0)).alias("support")
    )


def best_subsets(
    movies: DataFrame, proposals: DataFrame, prune: bool = False
) -> DataFrame:
    """Apply ``select_best_subset`` per mode to each distinct title within the token limit.

    With ``prune``, support is computed only where it affects the selection, so it is null when the
    best subset is the full title.
    """
    titles = measure(
        proposals.filter(~exceeds_max_tokens()).select(TITLE_COLUMN).distinct(),
        n_subsets=F.sum(_leading_mask(_n_tokens())),
    )
    title_modes = explode_match_modes(ensure_parallelism(titles))
    n_subsets = titles.figures["n_subsets"] or 0
    if not prune and n_subsets * movies.count() <= ONE_PASS_WORK:
        return select_best_subset(with_support(movies, token_subsets(title_modes)))
    best_size_masks = F.filter(
        _all_masks(), lambda mask: F.bit_count(mask) == F.col("best_size")
    )
    candidates = token_subsets(_best_sizes(movies, title_modes), best_size_masks)
    needs_support = F.lit(not prune) | (F.col("size") < F.col("n_tokens"))
    selected = select_best_subset(
        with_support(movies, candidates.filter(needs_support))
    )
    full_titles = candidates.filter(~needs_support).withColumn("support", F.lit(None))
    return selected.union(full_titles.select(*selected.columns))


def best_phrases(catalog: DataFrame, title: str) -> dict[str, str]:
    """Return one title's ``select_best_subset`` phrase per mode, using one scan and no join.

    Movies are grouped by the tokens they match, which yields at most 2^(n+1) rows per mode
    regardless of catalog size.
    """
    reversed_tokens = [
        normalize_text(F.lit(token)) for token in reversed(title.split(" "))
    ]

    def build_match_struct(
        mode: str,
        predicate: Callable[[str, Column], Column],
        allows_multi_token: Column,
    ) -> Column:
        bits = (
            predicate("title", token).cast("int") * 2**bit
            for bit, token in enumerate(reversed_tokens)
        )
        return F.struct(F.lit(mode), sum(bits), allows_multi_token)

    char_match = build_match_struct(
        CHARS, has_all_characters, F.col("title").contains(" ")
    )
    word_match = build_match_struct(WORDS, F.contains, F.lit(True))
    match_condition = "held & mask = mask AND (joinable OR bit_count(mask) = 1)"
    support_counts = (
        catalog.select(
            F.inline(F.array(char_match, word_match)).alias("mode", "held", "joinable")
        )
        .groupBy("mode", "held", "joinable")
        .agg(F.count("*").alias("n_movies"))
        .selectExpr(
            "*", f"explode(sequence(1, {2 ** len(reversed_tokens) - 1})) AS mask"
        )
        .groupBy(normalize_text(F.lit(title)).alias(TITLE_COLUMN), "mode", "mask")
        .agg(F.expr(f"sum(if({match_condition}, n_movies, 0)) AS support"))
    )
    selected = select_best_subset(
        token_subsets(support_counts, F.array("mask"))
    ).select("mode", "phrase")
    # Collects one row per mode, or none for an empty catalog, where any default matches nothing.
    return {CHARS: "", WORDS: "", **dict(selected.collect())}


def select_title_or_first_token(movies: DataFrame, proposals: DataFrame) -> DataFrame:
    """Select the full title or its first token as ``phrase`` for each distinct title and mode.

    The full title is selected if any token has higher support than the first, or if the first two
    together have non-zero support. This needs one lookup per token, so no token limit applies.
    """
    first_token = F.substring_index(TITLE_COLUMN, " ", 1)
    first_bigram = F.substring_index(TITLE_COLUMN, " ", 2)
    title_modes = explode_match_modes(proposals.select(TITLE_COLUMN).distinct())
    lookup_phrase = F.explode(
        F.array_union(tokens(TITLE_COLUMN), F.array(first_bigram))
    )

    def max_support_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("support")).otherwise(0))

    is_bigram = F.col("phrase").contains(" ")
    has_better_token = max_support_where(~is_bigram) > max_support_where(
        F.col("phrase") == first_token
    )
    return (
        with_support(movies, title_modes.withColumn("phrase", lookup_phrase))
        .groupBy(TITLE_COLUMN, "mode")
        .agg((has_better_token | (max_support_where(is_bigram) > 0)).alias("whole"))
        .withColumn(
            "phrase", F.when(F.col("whole"), F.col(TITLE_COLUMN)).otherwise(first_token)
        )
        .drop("whole")
    )


def _best_sizes(movies: DataFrame, title_modes: DataFrame) -> DataFrame:
    """Find the best subset size per title and mode, checking only prefixes of 2 or more tokens."""
    masks = F.transform(F.sequence(F.lit(2), _n_tokens()), _leading_mask)
    prefixes = token_subsets(title_modes.filter(_n_tokens() > 1), masks)
    # One match proves non-zero support, so first check the titles with the most distinct characters.
    # Prefixes of common characters, which would join to much of the catalog, nearly always match one.
    char_sets = movies.select(
        F.array_join(distinct_characters("title"), "").alias("characters")
    )
    char_sets = char_sets.orderBy(F.length("characters").desc()).limit(WITNESSES)
    largest_char_sets = char_sets.agg(F.collect_list("characters")).scalar()
    has_match = F.exists(
        "witnesses", lambda char_set: has_all_characters(char_set, "phrase")
    )
    prefixes = checkpoint(
        prefixes.withColumn("witnesses", largest_char_sets)
        .withColumn("support", ((F.col("mode") == CHARS) & has_match).cast("long"))
        .drop("witnesses")
    )
    counted_prefixes = with_support(
        movies, prefixes.filter("support = 0").drop("support")
    )
    prefixes = prefixes.filter("support > 0").unionByName(counted_prefixes)
    sizes = prefixes.select(
        TITLE_COLUMN, "mode", _size_if_supported_prefix().alias("size")
    )
    sizes = sizes.unionByName(title_modes.withColumn("size", F.lit(1)))
    return ensure_parallelism(
        measure(
            sizes.groupBy(TITLE_COLUMN, "mode").agg(F.max("size").alias("best_size"))
        )
    )


def _n_tokens() -> Column:
    return F.size(tokens(TITLE_COLUMN))


def _all_masks() -> Column:
    return F.sequence(F.lit(1).cast("long"), _leading_mask(_n_tokens()))


def _leading_mask(size: Column) -> Column:
    """Return the bitmask selecting a title's first ``size`` tokens."""
    return (F.pow(2, _n_tokens()) - F.pow(2, _n_tokens() - size)).cast("long")


def _size_if_supported_prefix() -> Column:
    is_prefix = F.col("mask") == _leading_mask(F.col("size"))
    return F.when(is_prefix & (F.col("support") > 0), F.col("size")).otherwise(1)
