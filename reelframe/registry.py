"""Names of the queries, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelframe.plans import catalog, changes, clusters, files, jobs, movies, performers, quality, triplets
from reelframe.streaming import jobs as streams

_MODULES = (catalog, movies, triplets, changes, performers, quality, clusters, files, jobs, streams)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public query function of the plan modules: those taking
    (spark, data_dir), without the table loaders."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith(("_", "load_")) or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found
