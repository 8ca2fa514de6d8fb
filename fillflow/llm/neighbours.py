"""Approximate nearest neighbour search using stable random projections (Sun et al., "SRS", 2014).

A Gaussian projection to ``m`` dimensions scales a squared distance by a chi-square variable with
``m`` degrees of freedom. Candidates are therefore verified in order of projected distance, stopping
once any vector closer than the current k-th neighbour would have been seen with high probability.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fillflow.llm.batches import configure_workers
from fillflow.llm.kd_tree import KdTree
from fillflow.sources.scratch import materialize

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 8_192

_VERIFY_BATCH_SIZE = 512
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        log_terms = (
            power * math.log(value / 2) - math.lgamma(power + 1) for power in powers
        )
        return sum(math.exp(log_term - value / 2) for log_term in log_terms)

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    projections: int
    stopping_ratio: float
    seed: int

    def _unpack(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ids, vectors and projections. Equal vectors get exactly equal projections."""
        table = table.sort_by("vec_id")
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        vectors = vectors.astype(np.float64)
        shape = self.projections, vectors.shape[1]
        directions = np.random.default_rng(self.seed).standard_normal(shape)
        projected = np.column_stack(
            [(vectors * direction).sum(axis=1) for direction in directions]
        )
        return table["vec_id"].to_numpy(), vectors, projected

    def cell(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        """Find the nearest neighbours in ``shard`` for each query in ``block``."""
        if not (len(shard) and len(block)):
            return _NEIGHBOUR_SCHEMA.empty_table()
        ids, vectors, projected = self._unpack(shard)
        tree, results = KdTree(projected), []
        for query_id, query, projection in zip(*self._unpack(block)):
            candidates = tree.nearest_first(projection)
            indices, sq_dists = self._verify(candidates, ids, vectors, query_id, query)
            results.append(
                (np.full(len(indices), query_id), ids[indices], np.sqrt(sq_dists))
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], _NEIGHBOUR_SCHEMA
        )

    def _verify(
        self, candidates, ids, vectors, query_id, query
    ) -> tuple[np.ndarray, np.ndarray]:
        top_k = np.empty(0, np.int64)
        sq_dists = np.empty(0)
        kth_sq_dist = np.inf
        for indices, projected_sq_dists in candidates:
            for start in range(0, len(indices), _VERIFY_BATCH_SIZE):
                if projected_sq_dists[start] > self.stopping_ratio * kth_sq_dist:
                    return top_k, sq_dists
                batch = indices[start : start + _VERIFY_BATCH_SIZE]
                diffs = vectors[batch] - query
                batch_sq_dists = np.square(diffs, out=diffs).sum(axis=1)
                mask = (batch_sq_dists <= kth_sq_dist) & (ids[batch] != query_id)
                top_k = np.append(top_k, batch[mask])
                sq_dists = np.append(sq_dists, batch_sq_dists[mask])
                order = np.lexsort((top_k, np.sqrt(sq_dists)))[: self.k]
                top_k, sq_dists = top_k[order], sq_dists[order]
                if len(top_k) == self.k:
                    kth_sq_dist = sq_dists[-1]
        return top_k, sq_dists


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``vec_id`` with a finite, non-zero ``embedding`` free of nulls."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    by_id = df.where(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("vector"))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Hash-partition vectors by id and replicate them to every partition of the other input."""
    return df.select(
        "vec_id",
        "vector",
        size("vector").alias("dimensions"),
        pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int").alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    ).groupBy("dimensions", "shard", "block")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.99,
    n_projections: int = 8,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by Euclidean distance, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Every valid vector is indexed: vectors are
    hash-partitioned by id into shards with one kd-tree each, and every query block searches every
    shard. No training is required. Each true neighbour is found with probability at least
    ``confidence``, regardless of the data distribution. The number of candidates verified depends
    on how much closer the neighbours are than the other vectors.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact distance in double
    precision). Ties are broken by ascending id. Rows with a null id are skipped, as are vectors
    that are null, zero or contain a null or non-finite component. Duplicate ids keep their
    lexicographically smallest vector. Vectors of different dimensions are never compared. Other
    columns are ignored. If either input is empty, no rows are returned.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and the confidence between 0 and 1")
    configure_workers(vectors.sparkSession)
    search = _NeighbourSearch(
        k, n_projections, chi_square_quantile(confidence, n_projections), seed
    )
    vectors, queries = (
        materialize(select_valid_vectors(df)) for df in (vectors, queries)
    )
    n_shards = max(1, -(-vectors.count() // rows_per_shard))
    n_blocks = max(1, -(-queries.count() // queries_per_block))
    candidates = (
        _partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
        .cogroup(
            _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        )
        .applyInArrow(
            lambda shard, block: search.cell(shard, block),
            from_arrow_schema(_NEIGHBOUR_SCHEMA),
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
