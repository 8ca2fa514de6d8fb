"""Graph algorithms that converge in a logarithmic number of iterations, even on long chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from fillflow.functions.money import as_money, null_to_zero
from fillflow.joins import skew_join
from fillflow.sources.scratch import materialize


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = skew_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node ID in its connected component.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). ``input_edges`` is read twice.
    """
    edges = materialize(
        input_edges.filter(col(src_col) != col(dst_col)).select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return (
        input_edges.select(explode(array(src_col, dst_col)).alias("node"))
        .distinct()
        .join(edges.withColumnRenamed("high", "node"), "node", "left")
        .select("node", coalesce("low", "node").alias("component"))
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to the root of its chain by pointer doubling.

    ``edges`` has one row per ``node`` with an outgoing edge: the target node (``reached``) and a
    monetary ``amount``, which is summed along the path. The result adds the path length as
    ``depth`` and excludes nodes whose chain leads to a cycle.
    """
    paths = materialize(edges.withColumns({"depth": lit(1), "has_ended": lit(False)}))
    unresolved_count = paths.count()
    while unresolved_count:
        next_hop = paths.select(
            col("node").alias("reached"), struct("*").alias("onward")
        )
        extended = skew_join(
            paths.filter(~col("has_ended")), next_hop, ["reached"], "left"
        ).select(
            "node",
            coalesce("onward.reached", "reached").alias("reached"),
            as_money(col("amount") + null_to_zero("onward.amount")).alias("amount"),
            (col("depth") + null_to_zero("onward.depth")).alias("depth"),
            coalesce("onward.has_ended", lit(True)).alias("has_ended"),
        )
        paths = materialize(paths.filter("has_ended").unionByName(extended))
        # Each iteration resolves the shortest remaining chain. No progress means only cycles remain.
        previous_count = unresolved_count
        unresolved_count = paths.filter(~col("has_ended")).count()
        if unresolved_count == previous_count:
            break
    return paths.filter("has_ended").drop("has_ended")
