"""Array expression helpers built on native Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum, in ``n log n`` steps."""

    def scan_level(acc: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - offset), x), x)
        )

    def scan_array(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_level)

    return let(values, scan_array)
