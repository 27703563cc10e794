"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from deedflow.plans import (
    analyses,
    commands,
    csv_files,
    dashboards,
    entitlements,
    indexes,
    lists,
    loading,
    merges,
    models,
    reports,
    warehouse,
)
from deedflow.streaming import jobs as streams


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``(spark, source)``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


JOBS = discover_jobs(
    *(csv_files, loading, indexes, warehouse),
    *(
        reports,
        dashboards,
        lists,
        commands,
        entitlements,
        merges,
        analyses,
        models,
        streams,
    ),
)
