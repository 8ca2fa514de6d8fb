"""General helpers for column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, explode, when


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def prevent_pushdown(expr: Column) -> Column:
    """Block predicate pushdown so filters do not re-evaluate a costly expression, such as a parse.

    Spark pushes a filter below a projection by inlining the projected expressions. It cannot do so
    for the output of a generator, even one that yields a single row.
    """
    return explode(array(expr))
