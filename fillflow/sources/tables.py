"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from fillflow.schemas import INPUT_TABLE_SCHEMAS, to_ddl


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).parquet(
        table_path(tables_dir, name)
    )


def read_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``fills`` table."""
    return read_table(spark, tables_dir, "fills")


def with_numeric_account(df: DataFrame) -> DataFrame:
    """Cast ``account_id`` to bigint to match the input tables. Files store it as a string."""
    return df.withColumn("account_id", df["account_id"].cast("bigint"))
