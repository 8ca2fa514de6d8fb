from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fillflow.llm import queries, sketches
from fillflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def make_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_dedup(rows, shingle_size):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [make_shingles(text, shingle_size) for _, text in rows]
    roots = np.arange(len(rows))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (
            len(a) + len(b) - overlap
        ):
            roots[roots == max(roots[[i, j]])] = min(roots[[i, j]])
    return Counter(
        (rows[i][0], len(shingle_sets[i]), rows[root][0], i == root)
        for i, root in enumerate(roots)
    )


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(10, 120)
    words = generate_text(11, 400).split()
    rows = [
        *make_edge_case_rows(),
        (150, replace_random_words(base_text, 999, 5)),
        *((200 + n, replace_random_words(base_text, n, n % 6)) for n in range(150)),
        *((400 + n, " ".join(words[8 * n :][:100])) for n in range(12)),
        (500, " ".join(words[250:353])),
        (501, " ".join(words[250:333])),
        (502, " ".join(words[271:353])),
        (600, "Two  words"),
        (601, "two\tWORDS\n"),
        (602, "two words more"),
        (None, base_text.upper()),
    ]
    expected = brute_force_near_dedup(rows, 4)
    assert {(501, 80, 500, False), (502, 79, 502, True), (411, 97, 400, False)} <= set(
        expected
    )
    groups_df = find_near_duplicates(
        create_documents_df(spark, rows), 4, small_bucket=3, tile_nodes=16
    )
    assert collect_row_counts(groups_df, *COLUMNS) == expected


def test_odd_sketches_approximate_high_jaccard_similarity():
    base_text = generate_text(12, 600)
    texts = [replace_random_words(base_text, n, n) for n in range(20)]
    bitmaps = sketches.odd_sketches(
        sketches.minhash_signatures(sketches.shingle_sets(pa.array(texts), 5))
    )
    estimates = sketches.estimated_similarity(
        sketches.hamming_distance(bitmaps[0], bitmaps)
    )
    shingle_sets = [make_shingles(text, 5) for text in texts]
    exact = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert estimates[0] == 1 and estimates == pytest.approx(exact, abs=0.08)


def test_screening_keeps_all_pairs_at_similarity_threshold():
    hashes = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    left, right = (
        sketches.minhash_signatures(list(subset))
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    screening = sketches.Screening.for_similarity(80)
    assert (screening.bands(left) == screening.bands(right)).any(axis=1).all()
    distances = sketches.hamming_distance(
        sketches.odd_sketches(left), sketches.odd_sketches(right)
    )
    assert (
        sketches.estimated_similarity(distances).min() >= screening.least_estimate > 0.6
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    deduped_df = drop_near_duplicates(empty_df)
    assert deduped_df.columns == empty_df.columns and deduped_df.count() == 0


def test_query_matches_brute_force(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    assert collect_row_counts(
        queries.minhash_near_dedup(spark, medium_tables)
    ) == brute_force_near_dedup(rows, 4)
