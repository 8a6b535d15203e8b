"""Built-in jobs. Each takes a SparkSession and a book's data directory, and returns a DataFrame.

A job module's companion ``_sql`` module holds the reference implementations in plain DuckDB SQL.
The tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lagbook.plans import (
    audit,
    claims,
    estimates,
    experience,
    exposure,
    forecasts,
    loads,
    report,
    reserving,
    streams,
    triangles,
    views,
    waiting,
)

_JOB_MODULES = (
    report,
    exposure,
    claims,
    triangles,
    views,
    reserving,
    experience,
    waiting,
    audit,
    loads,
    streams,
    estimates,
    forecasts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
