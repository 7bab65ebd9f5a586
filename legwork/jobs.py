"""Job discovery. A job is a public function that takes a Spark session and an input data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from legwork import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if _is_job(value, module.__name__)
    }


def _is_job(value: object, module_name: str) -> bool:
    return (
        inspect.isfunction(value)
        and value.__module__ == module_name
        and not value.__name__.startswith(("_", "read_"))
        and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
    )
