"""Look up plans and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from boardpress.plans import (
    extracts,
    metrics,
    predictions,
    privacy,
    publishing,
    refresh,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (refresh, extracts, privacy, publishing, metrics, streams, predictions)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def plan_sql() -> dict[str, str]:
    """Return the available DuckDB reference queries by plan name. They read views named after the warehouse tables."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module in _PLAN_MODULES
        for file in resources.files(module).iterdir()
        if file.name.endswith(".sql")
    }
