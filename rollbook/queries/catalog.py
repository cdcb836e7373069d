"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.queries import (
    accounts,
    csv_files,
    feed,
    identity,
    loads,
    monitoring,
    rules,
    updates,
    usernames,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        usernames,
        rules,
        loads,
        updates,
        csv_files,
        feed,
        accounts,
        identity,
        monitoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
