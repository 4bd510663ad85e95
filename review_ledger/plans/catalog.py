"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from review_ledger.plans import (
    audits,
    calendar,
    contributions,
    documents,
    estimates,
    exchange,
    people,
    risk,
    trends,
    upkeep,
)

_MODULES = (
    audits,
    calendar,
    contributions,
    documents,
    estimates,
    exchange,
    people,
    risk,
    trends,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
