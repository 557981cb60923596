"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from postpulse.plans.activity import over_time, users
from postpulse.plans.analysis import full_run, revised
from postpulse.plans.loading import daily, exchange, ingest, upkeep
from postpulse.plans.prediction import (
    assessment,
    experiments,
    features,
    monitoring,
    training,
)
from postpulse.plans.statistics import relationship, reports, summaries, unusual_posts
from postpulse.plans.streams import backfill

Job = Callable[..., DataFrame]

_MODULES = (
    full_run,
    revised,
    ingest,
    upkeep,
    daily,
    reports,
    summaries,
    unusual_posts,
    relationship,
    users,
    over_time,
    features,
    training,
    assessment,
    monitoring,
    experiments,
    backfill,
)


def _is_job(module: ModuleType, name: str, member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(module, name, member)
    }


JOBS = discover_jobs(*_MODULES)

# These jobs use a directory of text files, rather than tables, as their source or sink.
FILE_JOBS = discover_jobs(exchange)
