import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fillflow.llm import bin_completion, queries
from fillflow.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from fillflow.llm.words import tokenizer_file
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
)


def compute_min_bins(sizes, capacity):
    """Return the optimal bin count by dynamic programming on (bins used, last bin's load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + s) if load + s <= capacity else (n + 1, s)
                for (n, load), s in transitions
            )
        )
    return best[-1][0]


def compute_expected_pieces(rows, tokenizer_path, capacity):
    encode = Tokenizer.from_file(tokenizer_path).encode
    for doc_id, text in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def count_contiguous_sequences(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([12, 21, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        bins = bin_completion.pack(sizes, capacity)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert max(map(sum, bins)) <= capacity
        assert bin_completion.bin_count_lower_bound(sizes, capacity) <= len(bins)
        assert len(bins) == compute_min_bins(sizes, capacity)
        num_improved += len(bins) < len(
            bin_completion.best_fit_decreasing(sizes, capacity)
        )
    assert num_improved >= 5


def test_exhausted_search_budget_packs_all_items_no_worse_than_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(1000, 2100) for _ in range(600)]
    bins = bin_completion.pack(sizes, 4096, steps_per_item=0)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert len(bins) <= len(bin_completion.best_fit_decreasing(sizes, 4096))
    assert bin_completion.pack([], 4096) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_grouped_packing_of_edge_cases_matches_full_text_tokenization(spark, name):
    tokenizer_path = tokenizer_file(name)
    rows = make_edge_case_rows()
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), tokenizer_path, 512, end_id=1
    )
    packed_df = pack_pieces(pieces_df, 512, pieces_per_group=60)
    assert collect_row_counts(packed_df, *pieces_df.columns) == Counter(
        compute_expected_pieces(rows, tokenizer_path, 512)
    )
    count_contiguous_sequences(packed_df.collect(), 512)


def test_sequences_concatenate_pieces_in_order(spark):
    rows = [(0, "a b c"), (1, "a b"), (2, None), (3, "a b c d")]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        tokenizer_file("word_bpe_49k.json"),
        4,
        end_id=1,
    )
    ids_by_piece = {
        (row.doc_id, row.piece): bytes(row.ids) for row in pieces_df.collect()
    }
    assert sorted(ids_by_piece) == [(0, 0), (1, 0), (2, 0), (3, 0), (3, 1)]
    sequences = assemble_sequences(pack_pieces(pieces_df, 4)).collect()
    assert sorted(row.length for row in sequences) == [1, 4, 4, 4]
    for row in sequences:
        assert row.ids == b"".join(
            ids_by_piece[entry.doc_id, entry.piece] for entry in row.pieces
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            queries.document_pieces(create_documents_df(spark, [])), 4096
        ).count()
        == 0
    )


def test_rejects_oversized_piece(spark):
    with pytest.raises(Exception, match="1 to 4 are allowed"):
        pack_pieces(spark.createDataFrame([(5,)], "length long"), 4).collect()


def test_query_packs_corpus_into_minimum_number_of_sequences(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    pieces = list(
        compute_expected_pieces(rows, tokenizer_file("word_bpe_49k.json"), 4096)
    )
    packed_rows = queries.best_fit_packing(spark, small_tables).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    ]
    assert count_contiguous_sequences(packed_rows, 4096) == -(
        -sum(p[3] for p in pieces) // 4096
    )
