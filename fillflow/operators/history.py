"""Paginated fill history per account, sorted newest first to match the broker's order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from fillflow.operators.ordered import (
    GroupSorter,
    running_count,
    transform_with_skew_handling,
)
from fillflow.schemas import ACCOUNT_KEY, FILL_VALUE_COLUMNS

DEFAULT_PAGE_SIZE = 25

SHALLOW_ROWS = 1000
"""Largest row limit for which each task keeps only its top N per account before the shuffle."""

_TIE_BREAKERS = ("contract", "side", "price", "volume", "pnl", "fees")


def _newest_first() -> list[Column]:
    return [desc_nulls_last("filled_at"), *map(asc_nulls_last, _TIE_BREAKERS)]


def _add_row_numbers(fills: DataFrame, sorter: GroupSorter) -> DataFrame:
    # The order of identical fills is arbitrary, so the input partition ID suffices as a tiebreaker.
    with_partition_id = fills.withColumn("_origin", spark_partition_id())
    numbered = sorter(with_partition_id, *_newest_first(), "_origin").accumulate(
        row_no=running_count()
    )
    return numbered.rows.select("account_id", "row_no", *FILL_VALUE_COLUMNS)


def number_newest_first(fills: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` per account, newest first, without merging or dropping fills."""
    return transform_with_skew_handling(
        fills.select("account_id", *FILL_VALUE_COLUMNS), ACCOUNT_KEY, _add_row_numbers
    )


def paginate_fills(
    fills: DataFrame, page: int, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of each account's fills, with its ``total_pages``. ``page`` is 1-based."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    last_row = page * page_size
    if last_row <= SHALLOW_ROWS:
        account_window = Window.partitionBy("account_id").orderBy(*_newest_first())
        numbered = fills.withColumn("row_no", row_number().over(account_window))
    else:
        numbered = number_newest_first(fills)
    page_counts = fills.groupBy("account_id").agg(
        ceil(count("*") / page_size).alias("total_pages")
    )
    return (
        numbered.filter(col("row_no").between(last_row - page_size + 1, last_row))
        .join(page_counts, "account_id")
        .select(
            "account_id",
            col("row_no").cast("bigint"),
            *FILL_VALUE_COLUMNS,
            "total_pages"
        )
    )
