"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import (
    baskets,
    custom_functions,
    customers,
    exports,
    heroes,
    invoice_lines,
    monitoring,
    sales_distributions,
    streams,
    weights,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    exports,
    invoice_lines,
    baskets,
    monitoring,
    customers,
    sales_distributions,
    streams,
    heroes,
    weights,
    custom_functions,
)


def all_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir)` functions defined in the query modules, by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no fixed expected result."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
