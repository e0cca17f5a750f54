"""Job catalog: every job of the library by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tidepool import plans
from tidepool.plans.registry import JOBS


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """All functions of the plan modules that are marked as jobs."""
    for module in iter_modules(plans.__path__):
        import_module(f"{plans.__name__}.{module.name}")
    return dict(JOBS)
