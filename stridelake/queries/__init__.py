"""Named queries: functions that take `(spark, tables_dir)` and compute one result from the source tables.

Queries that write data use a new directory under `spark.checkpoint.dir`. Most queries have a matching `*_SQL` constant
with the equivalent DuckDB SQL; the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridelake.queries import (
    audits,
    dashboards,
    habits,
    models,
    segments,
    statistics,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            audits,
            dashboards,
            habits,
            models,
            segments,
            statistics,
            streams,
            warehouse,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_options(query: Query) -> dict[str, object]:
    """Return a named query's optional parameters, such as a goal or an as-of date, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
