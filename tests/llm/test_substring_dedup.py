import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fillflow.llm import queries, segments
from fillflow.llm.substring_dedup import remove_duplicate_substrings
from fillflow.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def reference_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_dedup_results(result_df):
    rows = result_df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@pytest.mark.parametrize("depth", [1, 7, 16, 100])
def test_suffix_and_lcp_arrays_match_brute_force(depth):
    rng = random.Random(depth)
    for _ in range(150):
        tokens = rng.choice(
            [[b"a", b"b"], [b"\0", b"\xff", b"ab" * 20], [b"c" * 130, b"a", b"d"]]
        )
        text = b"".join(rng.choices(tokens, k=rng.randint(0, 12)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, depth)
        prefixes = [(text + bytes(depth))[start : start + depth] for start in order]
        assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert lcp_array(data, order, depth).tolist() == expected_lcp


@pytest.mark.parametrize("crowded_variants", [32, 8192])
def test_edge_cases_and_hot_keys_match_brute_force(spark, crowded_variants):
    passage = generate_text(7, 80)
    phrase = generate_text(8, 16)
    window_text = generate_text(9, 40)[:100]
    rows = [
        *make_edge_case_rows(),
        (200, "a" * 70_000),
        (201, "abc" * 500 + "é" * 300),
        (202, f"<{window_text}>"),
        (203, f"[{window_text}]"),
        (204, f"({window_text[:99]})"),
        (205, window_text[:50]),
        (206, window_text[50:]),
        (None, passage),
        *((300 + n, replace_random_words(passage, n, n % 3)) for n in range(60)),
        *(
            (-n, f"{generate_text(n % 150, 5)} {phrase} {generate_text(n % 170, 5)}")
            for n in range(1, 400)
        ),
    ]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), 100, 20_000, crowded_variants
    )
    assert collect_dedup_results(result_df) == Counter(
        reference_substring_dedup(rows, 100)
    )


@pytest.mark.parametrize("window", [1, 9])
def test_short_windows_over_small_alphabet_match_brute_force(spark, window):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(300)]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, block_bytes=700, crowded_variants=32
    )
    assert collect_dedup_results(result_df) == Counter(
        reference_substring_dedup(rows, window)
    )


def test_hot_key_segments_are_deduplicated_before_shuffle():
    starts = np.arange(1000) * 200
    columns = {
        "key": starts * 0,
        "doc_id": -starts,
        "block": starts * 0,
        "start": starts,
    }
    segment_table = pa.table(
        {**columns, "end": starts + 120, "text": [b"x" * 120] * 1000}
    )
    remaining, duplicates = segments.deduplicate_hot_keys(segment_table)
    assert remaining["start"].to_pylist() == [starts[-1]] and len(duplicates) == 999


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0


def test_dedup_query_counts_and_hashes_match_brute_force(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_substring_dedup(rows, 100)
    )
    assert (
        collect_row_counts(queries.suffix_array_dedup(spark, small_tables)) == expected
    )
