"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

ROWS_PER_SALT = 256

_KEY_HASH = "_key_hash"
_SALT = "_salt"


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that lets AQE split hot keys in ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Joining rows to their own aggregate
    violates the first condition, and grouping by the join keys afterwards violates the second.
    An extra hash key prevents other operators from sharing the join's partitioning. It also gives
    Spark the actual size of ``other``, so it can be broadcast if small enough.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    rows, other = (df.withColumn(_KEY_HASH, key_hash) for df in (rows, other))
    return rows.join(other, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, joining on all columns of ``keys``."""
    return skew_join(rows, keys.distinct(), keys.columns, "semi").select(*rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of :func:`semi_join`."""
    return skew_join(rows, keys.distinct(), keys.columns, "anti").select(*rows.columns)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    group_size: str,
) -> DataFrame:
    """Perform a many-to-many inner join, salting large groups to distribute them across tasks.

    AQE detects skew from input size and cannot predict a large output. Both sides must have the
    ``group_size`` column, which determines the number of salts per group. ``left_df`` is salted by
    a hash of ``salt_by``, and ``right_df`` is replicated once per salt.
    """
    num_salts = ceil(col(group_size) / ROWS_PER_SALT)
    left_df = left_df.withColumn(_SALT, pmod(xxhash64(salt_by), num_salts))
    right_df = right_df.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return left_df.join(right_df, [*keys, group_size, _SALT]).drop(_SALT)
