import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import count, count_if

from fillflow.llm import queries
from fillflow.llm.documents import BROADCAST_KEYS_SETTING
from fillflow.llm.exact_dedup import (
    MAX_RUN_LENGTH,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.builders import session_settings
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    disable_partition_coalescing,
    run_reference_sql,
)

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def reference_exact_dedup(rows, sign):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, sign * (doc_id or 0)))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content
            ).hexdigest()


@pytest.mark.parametrize(("keep", "sign"), [("smallest", 1), ("largest", -1)])
def test_merges_duplicate_groups_across_partitions(spark, keep, sign):
    prefix = generate_text(5, 40)
    rows = [
        *make_edge_case_rows(),
        *((1000 + n, "Copy" if n % 2 else "cOPY") for n in range(300)),
        *((2000 + n, f"{prefix} ending {n % 40}") for n in range(100)),
        *[(-7, "the very same row")] * 150,
        (None, "copy"),
        (3000, "É"),
        (3001, "é"),
        (3002, "copy "),
    ]
    with disable_partition_coalescing(spark):
        flagged_df = find_exact_duplicates(create_documents_df(spark, rows), keep)
        assert collect_row_counts(flagged_df, *COLUMNS) == Counter(
            reference_exact_dedup(rows, sign)
        )


def test_run_exceeding_max_length_is_split_and_merged(spark):
    group_size = 2 * MAX_RUN_LENGTH + 5
    text_expr = (
        f"CASE id WHEN -1 THEN 'a' WHEN {group_size} THEN 'z' ELSE 'm' END AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        flagged_df = find_exact_duplicates(
            spark.range(-1, group_size + 1).selectExpr("id AS doc_id", text_expr)
        )
    groups_df = flagged_df.groupBy("keep_id", "group_size").agg(
        count("*"), count_if("kept")
    )
    assert sorted(groups_df.collect()) == [
        (-1, 1, 1, 1),
        (0, group_size, group_size, 1),
        (group_size, 1, 1, 1),
    ]


@pytest.mark.parametrize("broadcast_keys", ["0", "1000"])
def test_keeps_one_complete_row_per_group(spark, broadcast_keys):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (None, "c"),
        (None, "a"),
        (4, None),
        (5, ""),
    ]
    source_df = create_documents_df(spark, rows)
    with session_settings(spark, {BROADCAST_KEYS_SETTING: broadcast_keys}):
        deduped_df = drop_exact_duplicates(source_df)
    assert deduped_df.columns == source_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(1, "a"), (1, "b"), (None, "c"), (4, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = queries.exact_dedup(spark, medium_tables)
    assert (result_df.columns, collect_row_counts(result_df)) == run_reference_sql(
        medium_tables, queries.EXACT_DUPLICATES_SQL
    )
