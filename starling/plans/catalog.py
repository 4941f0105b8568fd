"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from starling.plans import academic, analytics, dimensions, extracts, facts, finance, increments, people, quality, refresh
from starling.streaming import jobs as streams

_MODULES = [dimensions, extracts, facts, increments, quality, refresh, academic, people, finance, analytics, streams]


def jobs() -> dict:
    """Job name to function of (spark, source_dir)."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    found[name] = fn
    return found
