"""Job discovery and metadata."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "report",
    "questions",
    "views",
    "quality",
    "warehouse",
    "profitability",
    "traffic",
    "passengers",
    "network",
    "estimates",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, source) -> DataFrame`` functions in ``JOB_PACKAGES``, by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"skytally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and jobs.setdefault(name, member) is not member:
                    raise RuntimeError(f"two jobs are called {name}")
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring, without inline code markup."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source"]
    return has_job_params and signature.return_annotation == "DataFrame"
