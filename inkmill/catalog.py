"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from inkmill.plans import (
    classifiers,
    cluster_scoring,
    cluster_training,
    components,
    datasets,
    idx_files,
    images,
    messages,
    run_reports,
    stream_learning,
    stream_tables,
)

JOB_MODULES = (
    images,
    datasets,
    idx_files,
    messages,
    classifiers,
    cluster_scoring,
    cluster_training,
    components,
    run_reports,
    stream_learning,
    stream_tables,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` (default: the plan modules) by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
