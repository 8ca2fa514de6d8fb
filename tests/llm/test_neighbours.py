import numpy as np
import pytest

from fillflow.llm import queries
from fillflow.llm.kd_tree import KdTree
from fillflow.llm.neighbours import (
    _NeighbourSearch,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.llm.corpus import read_table_rows

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).integers(0, 5, (1000, 4)).astype(float)
    batches = KdTree(points, leaf_points=8).nearest_first(np.full(4, 1.25))
    indices, distances = map(np.concatenate, zip(*batches))
    assert sorted(indices) == list(range(1000))
    assert distances.tolist() == sorted(((points - 1.25) ** 2).sum(axis=1))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_search_stops_early_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 64)).repeat(40, axis=0) + rng.normal(
        0, 0.05, (8000, 64)
    )
    projected = vectors @ rng.normal(size=(64, 8))
    visited = []

    def iter_candidates():
        for indices, distances in KdTree(projected).nearest_first(projected[0]):
            visited.extend(indices)
            yield indices, distances

    search = _NeighbourSearch(10, 8, chi_square_quantile(0.99, 8), seed=0)
    indices, _ = search._verify(
        iter_candidates(), np.arange(8000), vectors, 0, vectors[0]
    )
    assert (
        indices.tolist()
        == np.argsort(np.linalg.norm(vectors - vectors[0], axis=1))[1:11].tolist()
    )
    assert len(visited) < 800


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    embeddings = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (6, [4.0, 4.0]),
        (7, None),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [1.0, float("nan")]),
        (11, [float("-inf"), 1.0]),
        (12, []),
        (13, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame([(*row, "clash") for row in embeddings], SCHEMA)
    queries_df = vectors_df.filter("vec_id = 0 or vec_id > 6")
    result_df = nearest_neighbours(
        vectors_df, queries_df, rows_per_shard=2, queries_per_block=1
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 5, 0),
        (0, 2, 3, 2),
        (0, 3, 4, 2),
        (0, 4, 6, 5),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).count() == 0


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors_df = spark.range(3000).selectExpr(
        "id as vec_id", "array(0.1f, 0.7f, 0.3f) as embedding"
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 1"), k=3)
    assert sorted(result_df.collect()) == [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]


def test_query_has_high_recall_against_brute_force(spark, large_tables):
    rows = sorted(read_table_rows(large_tables, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    results = queries.embedding_neighbours(spark, large_tables).collect()
    hits = 0
    for row in results:
        distances = np.linalg.norm(vectors - vectors[row.query_id], axis=1)
        assert row.score == pytest.approx(distances[row.vec_id], rel=1e-14)
        hits += row.vec_id in np.argsort(distances)[1:11]
    assert len(results) == len(rows) // 10 and hits >= 0.97 * len(results)
