"""Text helpers. No implicit trimming or normalization; "contains" is a literal substring test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark interprets higher-order array functions but generates code for per-element predicates, so
# the predicates are unrolled for arrays up to this size.
MAX_UNROLLED_ELEMENTS = 12


def normalize_text(text: Column | str) -> Column:
    """Lowercase user input for matching, replacing null with an empty string."""
    return F.coalesce(F.lower(text), F.lit(""))


def tokens(text: Column | str) -> Column:
    """Split on single spaces, keeping empty and duplicate tokens."""
    return F.split(text, " ")


def words(text: Column | str) -> Column:
    """Split on Unicode whitespace and U+001C to U+001F, returning non-empty tokens in order."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^\s\x1C-\x1F]+"), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct non-empty space-delimited tokens."""
    return F.array_distinct(F.array_remove(tokens(text), ""))


def distinct_words(text: Column | str) -> Column:
    """Extract the distinct sequences of Unicode word characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?U)\w+"), 0))


def distinct_characters(text: Column | str) -> Column:
    """Return the distinct code points in ``text``."""
    return F.array_distinct(F.array_remove(F.split(text, ""), ""))


def contains_all(text: str, terms_col: str, max_terms: int | None = None) -> Column:
    """Check whether the column ``text`` contains every element of the array column ``terms_col``.

    About twice as fast when ``max_terms`` gives a small upper bound on the array size.
    """
    if max_terms is None or max_terms > MAX_UNROLLED_ELEMENTS:
        return F.expr(f"forall({terms_col}, piece -> contains({text}, piece))")
    predicates = (
        f"contains({text}, get({terms_col}, {i})) IS NOT FALSE"
        for i in range(max_terms)
    )
    return F.expr(" AND ".join(["true", *predicates]))


def count_contained(text: str, terms_col: str, max_terms: int | None = None) -> Column:
    """Count the elements of the array column ``terms_col`` that occur in the column ``text``.

    About twice as fast when ``max_terms`` gives a small upper bound on the array size.
    """
    if max_terms is None or max_terms > MAX_UNROLLED_ELEMENTS:
        return F.expr(f"size(filter({terms_col}, piece -> contains({text}, piece)))")
    indicators = (
        f"if(contains({text}, get({terms_col}, {i})), 1, 0)" for i in range(max_terms)
    )
    return F.expr(" + ".join(["0", *indicators]))


def has_all_characters(text: Column | str, phrase: Column | str) -> Column:
    """Check whether ``text`` contains every character of ``phrase``, e.g. "thing" and "night".

    This holds exactly when trimming the text's characters from the phrase leaves an empty string.
    """
    return F.ltrim(phrase, text) == ""


def genre_labels(genres: Column | str) -> Column:
    """Split a ``|``-delimited genre string into distinct, trimmed, non-empty labels."""
    labels = F.transform(F.split(genres, r"\|"), lambda label: F.trim(label))
    return F.array_distinct(F.array_remove(labels, ""))
