"""Job registry. A job is a public function in a job module whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.scrape",
    "plans.dashboard",
    "plans.loads",
    "plans.pages",
    "plans.cards",
    "plans.deliveries",
    "incremental.jobs",
    "streaming.jobs",
    "quality.jobs",
    "market.jobs",
    "history.jobs",
    "linking.jobs",
    "estimates.jobs",
    "models.jobs",
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's jobs by name, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name, in ``JOB_MODULES`` order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(import_module(f"lotline.{module}")).items()
    }
