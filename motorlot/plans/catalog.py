"""Every end-to-end job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motorlot.plans import feeds, ingest, insights, live, pricing, saved, scoring, search, streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [search, feeds, ingest, pricing, scoring, live, saved, streams, insights]


def jobs() -> dict[str, Job]:
    """Public job functions of the plan modules, keyed by function name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = getattr(fn, "__code__", None)
            returns = getattr(fn, "__annotations__", {}).get("return")
            if params is not None and params.co_varnames[:2] == ("spark", "folder") and params.co_argcount - len(fn.__defaults__ or ()) == 2 and returns == "DataFrame":
                found[name] = fn
    return found
