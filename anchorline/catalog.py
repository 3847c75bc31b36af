"""Registry of jobs that can be run by name. A job takes a SparkSession and a source folder, and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "analyses",
    "features",
    "models",
    "plans",
    "quality",
    "recipes",
    "streaming",
)
_JOB_REGISTRY: dict[str, Job] = {}


def job[J: Job](function: J) -> J:
    """Register the decorated function as a job under its own name."""
    if (
        _JOB_REGISTRY.setdefault(function.__name__, function).__module__
        != function.__module__
    ):
        raise ValueError(f"there are two jobs called {function.__name__}")
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name and sorted by module."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"anchorline.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items(), key=lambda item: item[1].__module__))
