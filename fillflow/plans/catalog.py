"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fillflow.plans import (
    accounts,
    downloads,
    estimates,
    fetching,
    ledgers,
    markets,
    performance,
    predictions,
    quality,
    steps,
    streams,
    trips,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    fetching,
    downloads,
    ledgers,
    trips,
    quality,
    markets,
    performance,
    accounts,
    estimates,
    predictions,
    streams,
    steps,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
