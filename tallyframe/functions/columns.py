"""Schema-agnostic helpers that support arbitrary column names."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, split


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `existing_names`."""
    lowercase_names = {name.lower() for name in existing_names}
    name = f"_{base_name}"
    while name in lowercase_names:
        name = f"_{name}"
    return name


def snake_case(header: str) -> str:
    """Convert a header such as `Eye color` or `StockCode` to `eye_color` or `stock_code`."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", header)
    return re.sub(r"[\W_]+", "_", words).strip("_").lower()


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark SQL types."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in column_types.items()
    )


def literal_array(numbers: Sequence[float], element_type: str = "double") -> Column:
    """Build a numeric array literal.

    The numbers are sent to the JVM as one string, which Catalyst constant-folds into an array.
    `F.lit(list)` would need a Py4J round trip and an expression node for every element.
    """
    string_array = (
        split(lit(",".join(map(str, numbers))), ",") if len(numbers) else array()
    )
    return string_array.cast(f"array<{element_type}>")
