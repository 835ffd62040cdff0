"""Registry for looking up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallygate.plans import (
    access,
    checks,
    estimates,
    governance,
    ingest,
    metrics,
    refreshes,
    reporting,
    streams,
    updates,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    refreshes,
    ingest,
    checks,
    metrics,
    reporting,
    access,
    governance,
    updates,
    streams,
    estimates,
)


def jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def stores_output(job: Job) -> bool:
    """Return whether the job writes output tables, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters
