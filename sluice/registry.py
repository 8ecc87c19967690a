"""Job registry. A job is a public function in a ``jobs`` module that takes (spark, data_dir)."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("loading", "plans", "quality", "monitoring", "lineage", "streaming", "models")

Job = Callable[..., DataFrame]


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs keyed by name, in definition order."""
    module = import_module(f"sluice.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
