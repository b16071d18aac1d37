"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablework.plans import (
    call_loads,
    call_reports,
    dataset_reports,
    lookups,
    retail_reports,
    streams,
    workbook_loads,
)

_JOB_MODULES = (
    call_loads,
    call_reports,
    workbook_loads,
    retail_reports,
    dataset_reports,
    streams,
    lookups,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
