"""Registry of built-in queries, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans import (
    browsing,
    customers,
    estimates,
    insights,
    learning,
    maintenance,
    merchandising,
    mining,
    network,
    preparation,
    runs,
    streams,
    validation,
)

MODULES = (
    runs,
    preparation,
    mining,
    insights,
    browsing,
    validation,
    merchandising,
    customers,
    maintenance,
    streams,
    network,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
