"""Substring matching between two tables using equi-joins instead of a cross join.

Strings are sliced as UTF-8 bytes, which gives the same matches as slicing by character and avoids
decoding. Substrings are joined on their hash, and every match is verified against the bytes. When
the join requires a shuffle, a Bloom filter first drops nearly all non-matching substrings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.text import contains_all, tokens
from filmfold.scale.joins import skew_join, prepare_for_skew_join
from filmfold.scale.materialize import SizedFrame, ensure_sized
from filmfold.scale.sieve import apply_bloom_filter

# Each needle is indexed by its first 1, 4 or 8 bytes, using the longest prefix that fits.
PREFIX_WIDTHS = (1, 4, 8)
# Up to this many phrases, skew from phrases sharing an anchor token is harmless.
FEW_PHRASES = 15_000


def containing(
    rows: DataFrame, text: str, needles: DataFrame | SizedFrame, needle: str
) -> DataFrame:
    """Join ``rows`` to ``needles`` where the ``text`` column contains the ``needle`` column.

    At each offset in the text, one join finds the lengths of the needles with a matching prefix,
    and a second looks up the substrings of those lengths. The cost scales with the input sizes and
    the number of matches, not with the product of the inputs. Neither column may be null.
    """
    needles = ensure_sized(needles)
    # Width 0 handles the empty needle, which only needs to be checked at offset 0.
    widths = f"array{PREFIX_WIDTHS}"
    widths_with_zero = f"array{(0, *PREFIX_WIDTHS)}"
    prefix_width = f"array_max(filter({widths_with_zero}, width -> width <= octet_length({needle})))"
    prefix_hash = F.expr(
        f"xxhash64(substr(binary({needle}), 1, {prefix_width})) AS hashed"
    )
    needle_lengths = needles.frame.groupBy(prefix_hash).agg(_lengths(needle))

    prefixes = _pieces(
        _explode_offsets(rows, text),
        text,
        f"if(start = 0, {widths_with_zero}, {widths})",
    )
    if not needles.broadcastable:
        prefixes = apply_bloom_filter(
            prefixes, needles.frame.select(prefix_hash), "hashed"
        )
    candidates = skew_join(
        prefixes.drop("piece"), needles.derive(needle_lengths, growth=2), "hashed"
    )
    return _verify_matches(candidates.drop("hashed"), text, needles, needle, on=[])


def containing_per_key(
    rows: DataFrame,
    text: str,
    needles: DataFrame | SizedFrame,
    needle: str,
    on: Sequence[str],
) -> DataFrame:
    """Like ``containing``, but also require equality on the join keys ``on``."""
    needles = ensure_sized(needles)
    needle_lengths = needles.frame.groupBy(*on).agg(_lengths(needle))
    candidates = _explode_offsets(
        skew_join(rows, needles.derive(needle_lengths, growth=2), on), text
    )
    return _verify_matches(candidates, text, needles, needle, on)


def containing_tokens(
    rows: DataFrame,
    text: str,
    phrases: DataFrame | SizedFrame,
    phrase: str,
    at_most: int | None = None,
) -> DataFrame:
    """Join ``rows`` to distinct ``phrases`` where ``text`` contains every token of ``phrase``.

    Each phrase is looked up by one anchor token: its longest or, if there are many phrases, the one
    used by the fewest. This avoids joining a text to every phrase that shares a common word with it.
    ``at_most`` is an upper bound on the number of tokens per phrase, if known.
    """
    phrases = ensure_sized(phrases)
    tokenized = phrases.frame.withColumn("tokens", F.array_distinct(tokens(phrase)))
    if phrases.n_rows <= FEW_PHRASES:
        longest_token = "reduce(tokens, '', (best, next) -> if(length(next) > length(best), next, best))"
        anchored = phrases.derive(
            tokenized.withColumn("anchor", F.expr(longest_token)), growth=4
        )
    else:
        anchored = ensure_sized(_with_rarest_token(tokenized))
    candidates = containing(rows, text, anchored, "anchor")
    return candidates.filter(contains_all(text, "tokens", at_most)).drop(
        "anchor", "tokens"
    )


def _with_rarest_token(phrases: DataFrame) -> DataFrame:
    phrase_tokens = phrases.withColumn("token", F.explode("tokens"))
    token_counts = phrase_tokens.groupBy("token").agg(F.count("*").alias("n_phrases"))
    rarest_token = F.expr(
        "min_by(token, struct(token = '', n_phrases, -length(token), token)) AS anchor"
    )
    return (
        skew_join(phrase_tokens, token_counts, "token")
        .groupBy(*phrases.columns)
        .agg(rarest_token)
    )


def _lengths(needle: str) -> Column:
    return F.expr(f"collect_set(octet_length({needle})) AS lengths")


def _explode_offsets(rows: DataFrame, text: str) -> DataFrame:
    """Return one row per byte offset in ``text``. An empty string yields offset 0."""
    offsets = f"sequence(0, greatest(octet_length({text}) - 1, 0))"
    return rows.selectExpr("*", f"explode({offsets}) AS start")


def _pieces(offsets: DataFrame, text: str, widths: str) -> DataFrame:
    """Extract and hash the substring (``piece``) at each offset, for every width that fits."""
    return (
        offsets.selectExpr("*", f"explode({widths}) AS width")
        .filter(f"start + width <= octet_length({text})")
        .selectExpr(
            "* EXCEPT (width)", f"substr(binary({text}), start + 1, width) AS piece"
        )
        .selectExpr("*", "xxhash64(piece) AS hashed")
    )


def _verify_matches(
    candidates: DataFrame,
    text: str,
    needles: SizedFrame,
    needle: str,
    on: Sequence[str],
) -> DataFrame:
    # Keep only each substring's first occurrence in the text to deduplicate without a shuffle.
    occurs_earlier = (
        f"contains(substr(binary({text}), 1, start + length(piece) - 1), piece)"
    )
    substrings = _pieces(candidates, text, "lengths").filter(
        f"start = 0 OR NOT {occurs_earlier}"
    )
    hashed_needles = needles.frame.selectExpr(
        "*", f"xxhash64(binary({needle})) AS hashed"
    )
    if not needles.broadcastable:
        substrings = apply_bloom_filter(substrings, hashed_needles, "hashed")
    substrings = prepare_for_skew_join(needles, substrings.drop("start", "lengths"))
    # A plain equality would become part of the join key, and a single integer key is much faster.
    return (
        skew_join(substrings, needles.derive(hashed_needles), [*on, "hashed"])
        .filter(f"string(piece) >= {needle} AND string(piece) <= {needle}")
        .drop("piece", "hashed")
    )
