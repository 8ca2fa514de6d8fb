"""Column expressions and joins shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from fillflow.joins import skew_join
from fillflow.sources.scratch import materialize

ROW_KEY = "row_key"
BROADCAST_KEYS_SETTING = "spark.fillflow.llm.broadcastKeys"

_DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, avoiding name clashes with output columns."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty()
    )


def row_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique.

    Only duplicate rows, with the same id and text, share a key.
    """
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("hash")
    return struct(*fields).alias(ROW_KEY)


def training_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows, taking those with the smallest 64-bit ``sample_hash``.

    Rows are prefiltered by a hash threshold to keep the final sort small.
    """
    fraction = min(1.0, (2 * limit + 100) / max(1, df.count()))
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(limit)
    )


def join_on_row_key(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join a wide ``df`` on :data:`ROW_KEY` to ``keys_df``, a materialized table of keys only.

    The keys are counted first and broadcast if there are at most :data:`BROADCAST_KEYS_SETTING`,
    which avoids shuffling the texts. Larger key sets use a shuffle join, with the same result.
    """
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(_DEFAULT_MAX_BROADCAST_KEYS)
        )
    )
    return skew_join(
        df,
        broadcast(keys_df) if keys_df.count() <= threshold else keys_df,
        [ROW_KEY],
        how,
    )


def filter_kept_documents(
    documents_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return the documents marked as ``kept`` in ``decisions_df``, preserving all columns.

    ``decisions_df`` has one row per row of ``documents_df``, keyed by :func:`row_key`. Among
    duplicate rows that share a key, it must keep all, exactly one or none.
    """
    dropped_keys_df = materialize(
        decisions_df.groupBy(ROW_KEY)
        .agg(bool_and("kept").alias("all_kept"), bool_or("kept").alias("one_kept"))
        .filter(~col("all_kept"))
        .drop("all_kept")
    )
    keyed_df = documents_df.select(row_key(), struct("*").alias("row"))
    result_df = join_on_row_key(keyed_df, dropped_keys_df.select(ROW_KEY), "anti")
    dedup_keys_df = dropped_keys_df.filter("one_kept").select(ROW_KEY)
    if not dedup_keys_df.isEmpty():
        result_df = result_df.unionByName(
            join_on_row_key(keyed_df, dedup_keys_df, "semi").dropDuplicates([ROW_KEY])
        )
    return result_df.select("row.*")
