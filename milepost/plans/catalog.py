"""Registry of named queries, used by the CLI and by tools that run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    airports,
    captures,
    crashes,
    estimates,
    feed,
    legs,
    streams,
    waybills,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        captures,
        feed,
        crashes,
        waybills,
        legs,
        airports,
        streams,
        estimates,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and name[0] != "_"
}
