"""Registry for looking up jobs and their equivalent SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = (
    "validation",
    "consistency",
    "publishing",
    "freshness",
    "monitoring",
    "lineage",
    "streams",
    "documents",
    "models",
    "issues",
)

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name and ordered by area."""
    return jobs_in(*(import_module(f"{__package__}.{area}.jobs") for area in AREAS))


def jobs_in(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `modules`, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and _is_job(value)
    }


def equivalent_sql(job: Job) -> str | None:
    """Return the SQL equivalent of `job` with its default arguments, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text("utf-8") if sql_path.is_file() else None


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and leading_params == [
        "spark",
        "data_dir",
    ]
