"""Lifetime profit of traders whose accounts were replaced by new ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from fillflow.functions.money import as_money, null_to_zero
from fillflow.joins import skew_join
from fillflow.operators.graph import resolve_chains
from fillflow.operators.ledger import aggregate_net_by_account
from fillflow.sources.scratch import materialize


def lineage_pnl(accounts: DataFrame, fills: DataFrame) -> DataFrame:
    """Compute each account's root account, depth and cumulative profit along its lineage.

    The root is the earliest known predecessor. All three are null if the lineage leads to a cycle.
    """
    nodes = materialize(
        accounts.join(aggregate_net_by_account(fills), "account_id", "left").select(
            "account_id",
            "previous_account_id",
            as_money(null_to_zero("net")).alias("own_net"),
        )
    )
    parents = nodes.select("account_id", "own_net").toDF("reached", "amount")
    joined = skew_join(
        nodes.withColumnRenamed("previous_account_id", "reached"),
        parents,
        ["reached"],
        "left",
    )
    is_root = col("amount").isNull()
    path = col("line")
    own_net = col("own_net")
    edges = joined.filter(~is_root).select(
        col("account_id").alias("node"), "reached", "amount"
    )
    paths = resolve_chains(edges).select(
        col("node").alias("account_id"), struct("*").alias("line")
    )
    lifetime_net = when(is_root, own_net).otherwise(own_net + path["amount"])
    return joined.join(paths, "account_id", "left").select(
        "account_id",
        when(is_root, col("account_id"))
        .otherwise(path["reached"])
        .alias("root_account_id"),
        when(is_root, 0).otherwise(path["depth"]).alias("depth"),
        own_net,
        as_money(lifetime_net).alias("lifetime_net"),
    )
