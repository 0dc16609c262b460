"""Catalog of named queries. Each takes a SparkSession and a directory of exported tables and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import queries as audits
from tillhouse.insights import queries as insights
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.sources import queries as sources
from tillhouse.streaming import queries as streaming
from tillhouse.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            plans,
            sources,
            quality,
            warehouse,
            reports,
            audits,
            streaming,
            insights,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
