"""Plans for related accounts: mirrored trading and account lineage."""

from pyspark.sql import DataFrame, SparkSession

from fillflow.operators import lineage, mirrors
from fillflow.sources.tables import read_fills, read_table


def mirrored_account_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find account pairs whose fills repeatedly match on contract, side, price and second."""
    return mirrors.find_mirrored_pairs(read_fills(spark, tables_dir))


def mirrored_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of mirrored accounts and their combined P&L."""
    return mirrors.find_mirrored_groups(read_fills(spark, tables_dir))


def account_lineage_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each account's P&L including all of its predecessor accounts."""
    accounts = read_table(spark, tables_dir, "accounts")
    return lineage.lineage_pnl(accounts, read_fills(spark, tables_dir))
