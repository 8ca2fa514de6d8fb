"""Expressions over the standard columns of a fill table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, when

from fillflow.functions.money import as_money, money_sum, null_to_zero, integer_sum


def is_buy() -> Column:
    """Check whether the side is exactly ``Buy``."""
    return col("side") == "Buy"


def is_sell() -> Column:
    """Check whether the side is exactly ``Sell``."""
    return col("side") == "Sell"


def is_trade() -> Column:
    """Check whether the fill is a buy or sell with positive volume."""
    return (is_buy() | is_sell()) & (col("volume") > 0)


def signed_volume() -> Column:
    """Return the position delta: ``volume`` for ``Buy`` and ``-volume`` for any other side."""
    return when(is_buy(), col("volume")).otherwise(-col("volume"))


def net_profit() -> Column:
    """Return profit net of fees, treating nulls as 0."""
    return as_money(null_to_zero("pnl") - null_to_zero("fees"))


def fill_sum_aggregates() -> list[Column]:
    """Return sum aggregates for ``volume``, ``pnl`` and ``fees``, aliased to the same names."""
    return [
        integer_sum("volume").alias("volume"),
        money_sum("pnl").alias("pnl"),
        money_sum("fees").alias("fees"),
    ]


def extract_product(contract: Column) -> Column:
    """Extract the product symbol by stripping the contract's expiry month code and year."""
    return regexp_replace(contract, r"[A-Z]\d{1,2}\z", "")
