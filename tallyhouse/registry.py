"""Query registry. A query is a public function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "cleaning", "quality", "analytics", "models", "streaming")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session, a data directory and any query options."""
    modules = [import_module(f"tallyhouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
