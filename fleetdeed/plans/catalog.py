"""Catalog of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetdeed.plans import (
    commands,
    journals,
    lookups,
    merges,
    predictions,
    replies,
    reports,
    searches,
    sheets,
    upload_queue,
    uploads,
)

_MODULES = (
    lookups,
    searches,
    commands,
    merges,
    sheets,
    uploads,
    upload_queue,
    replies,
    journals,
    reports,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}
