"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hourvane.plans import (
    climate,
    edits,
    ingestion,
    landing,
    models,
    places,
    quality,
    reports,
    responses,
    store,
    streams,
)

_MODULES = (
    ingestion,
    responses,
    landing,
    edits,
    reports,
    quality,
    climate,
    places,
    models,
    streams,
    store,
)


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
