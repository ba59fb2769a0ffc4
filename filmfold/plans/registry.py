"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from filmfold.plans import (
    catalog,
    predict,
    recommend,
    reports,
    search,
    serving,
    streams,
    votes,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = (
        catalog,
        search,
        recommend,
        predict,
        serving,
        reports,
        votes,
        streams,
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
