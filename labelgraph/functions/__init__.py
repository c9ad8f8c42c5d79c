"""Column expressions that use only built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Spark pushes a filter below the projection that defines its column, re-evaluating the
    expression for each reference. It cannot push the filter below a generator.
    """
    return explode(array(expr))
