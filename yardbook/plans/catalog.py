"""Registry of ready-to-run queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from yardbook.plans import (
    calls,
    customers,
    deliveries,
    loads,
    payroll,
    services,
    streams,
    technicians,
)

QUERY_MODULES = (
    loads,
    technicians,
    payroll,
    services,
    customers,
    calls,
    deliveries,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each query module, in definition order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
