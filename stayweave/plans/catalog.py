"""Registry of runnable plans by name, with a lookup for their DuckDB reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from stayweave.plans import (
    cleaning,
    guests,
    hotels,
    incremental,
    ingestion,
    learning,
    quality,
    statistics,
    streams,
    weather,
)

Plan = Callable[..., DataFrame]

PLAN_MODULES = (
    cleaning,
    statistics,
    ingestion,
    quality,
    weather,
    hotels,
    guests,
    incremental,
    streams,
    learning,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_plan_sql(plan: Plan) -> str | None:
    """Return the SQL constant named after the plan in the matching `*_sql` module, or None."""
    module_name = f"{plan.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), plan.__name__.upper(), None)
