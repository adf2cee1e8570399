"""Registry for looking up predefined plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    flights,
    ingest,
    learning,
    lists,
    monitoring,
    streams,
    tracks,
    upkeep,
    views,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingest,
    views,
    upkeep,
    lists,
    flights,
    tracks,
    monitoring,
    streams,
    learning,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in `PLAN_MODULES`, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
