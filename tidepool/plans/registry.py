"""The jobs that the command line offers, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Offer ``function``, which takes a session and a table folder, as a job of its name."""
    JOBS[function.__name__] = function
    return function
