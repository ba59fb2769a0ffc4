"""Column expressions for UTF-8 sanitization, deterministic random numbers and let bindings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_BITS = 53


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string")).alias(col_name)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - DOUBLE_BITS) / float(
        1 << DOUBLE_BITS
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside a lambda."""
    return F.transform(F.array(value), body)[0]
