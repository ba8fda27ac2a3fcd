"""Plan registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ballotry.plans import (
    audits,
    ingest,
    maintenance,
    models,
    monitoring,
    reports,
    streams,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            streams,
            maintenance,
            reports,
            audits,
            monitoring,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
