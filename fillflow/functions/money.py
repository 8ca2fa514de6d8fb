"""Arithmetic on monetary amounts and lot counts.

Amounts stay decimal until an output requires a double, so sums do not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, rint, try_divide

from fillflow.schemas import MONEY_SUM_TYPE

HIGH_PRECISION_DECIMAL = "decimal(36,16)"
"""Holds the product of two amounts without rounding, and leaves room for two additions."""


def as_money(amount: Column) -> Column:
    """Cast to the decimal type used for monetary totals.

    At precision 38 Spark reduces the scale on the next addition; this type leaves headroom.
    """
    return amount.cast(MONEY_SUM_TYPE)


def null_to_zero(amount: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(amount, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, treating nulls as 0."""
    return as_money(null_to_zero(F.sum(amount)))


def integer_sum(count: Column | str) -> Column:
    """Sum lot or row counts, treating nulls as 0."""
    return null_to_zero(F.sum(count))


def multiply_by_lots(amount: Column, lots: Column) -> Column:
    """Multiply without rounding. An uncast ``bigint`` is one digit too wide to preserve scale 8."""
    return amount * lots.cast("decimal(19,0)")


def points_to_money(points: Column, point_value: Column) -> Column:
    """Convert points to an exact monetary amount.

    The integer and fractional parts of ``point_value`` are multiplied separately because a single
    product would exceed Spark's maximum decimal precision and be rounded.
    """
    points = points.cast("decimal(26,8)")
    integer_part = floor(point_value)
    products = points * integer_part, points * (point_value - integer_part).cast(
        "decimal(8,8)"
    )
    return (products[0].cast(HIGH_PRECISION_DECIMAL) + products[1]).cast(
        HIGH_PRECISION_DECIMAL
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def round_money(amount: Column) -> Column:
    """Round to cents as NumPy does: multiply by 100 as a double, round half to even, divide by 100.

    Adding zero normalizes the ``-0.0`` produced by small negative amounts to ``0.0``.
    """
    return rint(amount.cast("double") * 100) / 100 + 0.0
