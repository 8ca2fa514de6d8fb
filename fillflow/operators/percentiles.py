"""Exact percentiles per group, without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fillflow.operators.ordered import (
    GroupSorter,
    group_sum,
    running_sum,
    transform_with_skew_handling,
)


def cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return a cumulative frequency table with one row per group and distinct ``value``.

    ``equal`` is the value's frequency, ``at_most`` its cumulative frequency and ``in_group`` the
    group size. See :func:`transform_with_skew_handling` for ``sized_by``.
    """

    def add_cumulative_counts(counts: DataFrame, sort_groups: GroupSorter) -> DataFrame:
        sorted_counts = sort_groups(counts, value)
        return sorted_counts.accumulate(
            at_most=running_sum("equal"), in_group=group_sum("equal")
        ).rows

    counts = rows.groupBy(*keys, value).agg(count("*").alias("equal"))
    return transform_with_skew_handling(
        counts, keys, add_cumulative_counts, rows if sized_by is None else sized_by
    )


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], value: str, **percents: int
) -> DataFrame:
    """Compute nearest-rank percentiles per group from the output of :func:`cumulative_counts`.

    The result has the group size ``in_group`` and one column per entry in ``percents``, holding the
    value at position ceil(size * percent / 100) in ascending order.
    """

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("at_most") * 100 >= col("in_group") * percent
        return F.min(when(reaches_rank, col(value)))

    percentiles = (
        compute_percentile(percent).alias(name) for name, percent in percents.items()
    )
    return counts.groupBy(*keys, "in_group").agg(*percentiles)
