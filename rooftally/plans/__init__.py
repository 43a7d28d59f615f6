"""Predefined queries that each run a job or report against the tables in a data directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` package
holds equivalent DuckDB queries that the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rooftally.plans import (
    extracts,
    models,
    publications,
    reports,
    stage,
    streams,
    warehouse,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (
            extracts,
            stage,
            warehouse,
            streams,
            publications,
            reports,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
