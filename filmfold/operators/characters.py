"""Set containment join that matches each phrase to the texts containing all of its characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.text import distinct_characters, has_all_characters
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import measure, evaluate_once

# Typical title characters, from least to most frequent. Unlisted characters rank as the rarest.
# The order affects only performance.
CHARS_BY_RARITY = "qzjxvykwbpfgmucdlhsinortae "
CODE_POINT_BITS = 21
# Each of these characters has its own bit in the bitmask. All others share the sign bit.
MASK_CHARS = CHARS_BY_RARITY + "0123456789:,.'-()&!?"


def character_mask(text: Column | str) -> Column:
    """Build a bitmask of the characters in ``text``, negative if any is outside ``MASK_CHARS``."""
    text = F.col(text) if isinstance(text, str) else text
    bit_positions = F.transform(
        F.split(text, ""), lambda char: F.instr(F.lit(MASK_CHARS), char) - 1
    )
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    mask = F.aggregate(
        bit_positions,
        zero,
        lambda acc, bit: acc.bitwiseOR(F.call_function("shiftleft", one, bit)),
    )
    return F.when(text == "", zero).otherwise(mask)


def has_all_characters_masked(
    text: str, text_mask: str, phrase: str, phrase_mask: str
) -> Column:
    """Evaluate ``has_all_characters`` using bitmasks.

    Only phrases with characters outside ``MASK_CHARS`` fall back to the full string check.
    """
    required_bits = F.col(phrase_mask)
    has_bits = required_bits.bitwiseAND(F.bitwise_not(text_mask)) == 0
    return F.when(
        has_bits, (required_bits >= 0) | has_all_characters(text, phrase)
    ).otherwise(False)


def containing_characters(
    rows: DataFrame, text: str, phrases: DataFrame, phrase: str
) -> DataFrame:
    """Join ``rows`` to ``phrases`` where ``text`` contains every character of ``phrase``.

    Phrases are grouped by ``stem``, a blocking key made of their three rarest characters. Each text
    is joined to the stems whose rarest character it contains, and then only to the phrases whose
    stem it fully contains.
    """
    rarity_sql = (
        f"transform(characters, item -> struct(instr('{CHARS_BY_RARITY}', item), item))"
    )
    stem_cols = ("rarest", "second", "third")
    char_exprs = (
        f"substr(characters, {n + 1}, 1) AS {name}" for n, name in enumerate(stem_cols)
    )
    code_exprs = (
        f"shiftleft({_code_point_sql(name)}, {CODE_POINT_BITS * n})"
        for n, name in enumerate(stem_cols)
    )
    probes = measure(
        phrases.withColumn("characters", distinct_characters(phrase))
        .withColumn(
            "characters", F.expr(f"array_join(sort_array({rarity_sql}).item, '')")
        )
        .selectExpr("*", *char_exprs)
        .selectExpr("*", f"{' + '.join(code_exprs)} AS stem")
        .withColumn("phrase_mask", character_mask("characters"))
        .withColumn("stem_mask", character_mask(F.concat(*stem_cols)))
        .withColumn("anchor", F.expr(_code_point_sql("rarest")))
        .drop("characters", *stem_cols)
    )
    stems = probes.frame.select("anchor", "stem_mask", "stem")

    # Also index every text under the empty string, which is the join key of the empty phrase.
    postings = (
        rows.withColumn("text_mask", evaluate_once(character_mask(text)))
        .selectExpr(
            "*", f"explode(array_union(split({text}, ''), array(''))) AS anchor"
        )
        .withColumn("anchor", F.expr(_code_point_sql("anchor")))
    )
    stem_matches = (
        skew_join(postings, probes.derive(stems.distinct()), "anchor")
        .filter("stem_mask & ~text_mask = 0")
        .select(*rows.columns, "text_mask", "stem")
    )
    return (
        skew_join(stem_matches, probes, "stem")
        .filter(has_all_characters_masked(text, "text_mask", phrase, "phrase_mask"))
        .select(*phrases.columns, *rows.columns)
    )


def _code_point_sql(char_col: str) -> str:
    """Return SQL for a character's code point plus one (0 if empty). Integer keys join fastest."""
    return f"(bigint(ascii({char_col})) + length({char_col}))"
