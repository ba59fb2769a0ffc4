"""Strict parsing of numeric input and exact formatting of ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
MAGNITUDE_LIMIT = 1e9


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and outer spaces as a 32-bit int; null if invalid."""
    # Most votes are a single byte, for which the cast is strict enough without the regex.
    is_castable = (F.octet_length(text) == 1) | text.rlike(INTEGER_PATTERN)
    return F.when(is_castable, text.try_cast("int"))


def parse_truncated(text: Column) -> Column:
    """Parse a decimal and truncate it toward zero; null if invalid or its magnitude is >= 1e9."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < MAGNITUDE_LIMIT, value.try_cast("int"))


def truncate_rating(rating_col: str = "avg_rating") -> Column:
    """Truncate a mean rating toward zero, e.g. 7.9 becomes 7."""
    return F.col(rating_col).cast("int")


def vote_sum() -> Column:
    """Recover the sum of a catalog movie's votes from its mean and count (exact below 2^51)."""
    return F.rint(F.col("avg_rating") * F.col("rating_count")).cast("long")


def shortest_text(number: Column | str) -> Column:
    """Format a double with round-trip precision, at least one decimal and no exponent: 6.0, 7.5."""
    return F.call_function("format_number", number, F.lit("0.0" + "#" * 40))


def two_decimals(number: Column | str) -> Column:
    """Format a double's exact value to two decimals, rounding half to even: 7.125 becomes 7.12."""
    return F.call_function("format_number", number, F.lit("0.00"))
