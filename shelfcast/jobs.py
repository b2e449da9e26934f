"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.plans import (
    audit,
    baselines,
    end_to_end,
    experiments,
    features,
    forecasting,
    maintenance,
    preparation,
    profiles,
    promotions,
    quality,
    routines,
    steps,
)
from shelfcast.streaming import jobs as streaming

type Job = Callable[..., DataFrame]

_JOB_MODULES = (
    end_to_end,
    routines,
    preparation,
    quality,
    features,
    forecasting,
    baselines,
    audit,
    experiments,
    profiles,
    promotions,
    maintenance,
    streaming,
    steps,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's own public functions whose first parameters are ``spark, input_dir``."""
    return {
        name: func
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS = {
    name: job for module in _JOB_MODULES for name, job in _discover_jobs(module).items()
}
