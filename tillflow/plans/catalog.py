"""Job discovery by name for the CLI and tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillflow.plans import (
    assortment,
    customers,
    distributions,
    estimates,
    integrity,
    loading,
    raw_data,
    sales,
    streams,
    upkeep,
)

Job = Callable[..., DataFrame]

TOPICS = (
    loading,
    upkeep,
    raw_data,
    integrity,
    sales,
    distributions,
    assortment,
    customers,
    estimates,
    streams,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for module in TOPICS for name, job in get_module_jobs(module).items()
    }
