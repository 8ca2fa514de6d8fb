"""Plans for combining, validating and organizing downloaded CSV exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fillflow.functions.clock import PERIODS
from fillflow.functions.fills import fill_sum_aggregates
from fillflow.jobs import organize
from fillflow.operators.export_lines import (
    audit_files,
    check_lines,
    file_lines,
    good_lines,
)
from fillflow.plans.shared import download_folder
from fillflow.sources.downloads import read_download_lines
from fillflow.sources.scratch import scratch_folder
from fillflow.sources.tables import read_table, with_numeric_account


def combine_csv_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine a folder's valid CSV lines into one typed table, regardless of column order."""
    lines = read_download_lines(spark, download_folder(spark, tables_dir))
    return with_numeric_account(good_lines(check_lines(lines)))


def organize_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition the downloads by day, week and month, and return account totals per period."""
    output_dir = scratch_folder(spark, "organized")
    organize.organize_folder(
        spark, download_folder(spark, tables_dir), output_dir, PERIODS
    )

    def read_period_lines(period: str) -> DataFrame:
        table = organize.period_table(spark, output_dir, period)
        lines = table.read().withColumnRenamed(
            table.layout.partitioning.name, "period_start"
        )
        return lines.withColumn("period_kind", lit(period))

    return (
        with_numeric_account(
            reduce(DataFrame.unionByName, map(read_period_lines, PERIODS))
        )
        .groupBy("period_kind", "account_id", "period_start")
        .agg(
            count("*").alias("row_count"),
            *fill_sum_aggregates(),
            F.min("filled_at").alias("first_at"),
            F.max("filled_at").alias("last_at"),
        )
    )


def rejected_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return incomplete and malformed lines with their file, line number and rejection reason."""
    output_dir = scratch_folder(spark, "lines")
    organize.separate_lines(
        file_lines(read_table(spark, tables_dir, "export_files")), output_dir
    )
    rejected = with_numeric_account(organize.rejected_table(spark, output_dir).read())
    return rejected.select("file_id", "line_no", "account_id", "reason", "line_text")


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each file's status and flag duplicates that would double-count an account's fills."""
    return audit_files(read_table(spark, tables_dir, "export_files"))
