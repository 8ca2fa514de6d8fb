"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fillflow.llm import queries, randomness
from fillflow.llm.secret_scan import redact_secrets, with_secrets
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
NON_SECRET_TEXTS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "how-to-bake-bread-in-2024",
    "usr/local/share/applications",
    "12345678901234567890123",
    "aB1aB1aB1aB1aB1aB1aB1aB1aB1",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "-" * 40,
]


def find_regex_spans(text, whole_matches=False):
    matches = sorted(
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def generate_random_tokens(count, length):
    rng = random.Random(length)
    return [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in randomness.ALPHABETS
        for _ in range(count)
    ]


def test_pattern_spans_match_python_regex_on_edge_cases(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd'",
        "=",
        ": ",
        '"',
        " ",
        "🫠é",
        "\n",
        "AKIA",
    ]
    fragments += ["0123abcd", "ABCDEFG", "x.y", "token=", "secret = 'aaaaaaaaaaa"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "🫠 00112233445566778899 " * 5000], 1000),
    ]
    results = (
        with_secrets(create_documents_df(spark, rows)).select("text", "spans").collect()
    )
    assert len(results) == len(rows)
    for text, spans in results:
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == find_regex_spans(text)


def test_random_tokens_have_uniform_p_values(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in generate_random_tokens(150, 40)], "token string"
    )
    results = tokens_df.select(
        randomness.run_randomness_tests(col("token"))["p_value"]
    ).collect()
    p_values = np.array(results).ravel()
    assert np.mean(p_values < 0.01) < 0.03
    assert np.mean(p_values < 0.5) == pytest.approx(0.5, abs=0.12)


def test_randomness_tests_flag_random_tokens_and_ignore_non_secrets(spark):
    secrets = generate_random_tokens(10, 32) + generate_random_tokens(3, 300)
    rows = [(n, f"é {token}.") for n, token in enumerate(NON_SECRET_TEXTS + secrets)]
    spans = dict(
        with_secrets(create_documents_df(spark, rows))
        .select("doc_id", "spans")
        .collect()
    )
    false_positives = [
        (token, span.kind)
        for n, token in enumerate(NON_SECRET_TEXTS)
        for span in spans[n]
    ]
    assert false_positives == [("12345678901234567890123", "hex")]
    full_match_counts = [
        sum((span.start, span.end) == (2, 2 + len(token)) for span in spans[n])
        for n, token in enumerate(secrets, len(NON_SECRET_TEXTS))
    ]
    assert max(full_match_counts) == 1 and np.mean(full_match_counts) >= 0.97


def test_fdr_threshold_increases_when_false_positives_outnumber_secrets():
    secret_histogram = dict.fromkeys(range(100), 10)
    assert randomness.fdr_threshold(secret_histogram, 0.05) == randomness.MIN_P_VALUE
    assert (
        randomness.fdr_threshold(
            secret_histogram | {0: 5000, 1: 900, 2: 400, 3: 60}, 0.05
        )
        == 0.03
    )
    assert randomness.fdr_threshold({20: 1}, 0.05) == randomness.MIN_P_VALUE


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "🫠 token='0011223344556677.x' and AKIAAAAAAAAAAAAAAA": "🫠 token='*' and *",
        "00112233445566778899 é": "* é",
        "secret=zz00112233445566778899zz00112233445566778899zz!": "secret=*!",
        "password=short": "password=short",
        "": "",
        None: None,
    }
    source_df = create_documents_df(spark, list(enumerate(cases)))
    redacted_df = redact_secrets(source_df, marker="*")
    assert redacted_df.columns == source_df.columns
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        enumerate(cases.values())
    )
    assert redact_secrets(create_documents_df(spark, [])).count() == 0


def test_query_hashes_pattern_spans_without_python_udfs_or_shuffle(
    spark, medium_tables
):
    expected = Counter()
    for doc_id, text in read_table_rows(medium_tables, "documents", "doc_id", "text"):
        spans = find_regex_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in RULES]
        expected[
            doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()
        ] += 1
    result_df = queries.secret_scan(spark, medium_tables)
    assert collect_row_counts(result_df, *result_df.columns[:5]) == expected
    assert not re.search(
        "Python|Arrow|Exchange", str(result_df._jdf.queryExecution().executedPlan())
    )


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = {
        '🫠 Token = "0011223344556677"': "assign:2:27,hex:11:27",
        "my_api_key:AKIAAAAAAAAAAAAAAA": "assign:3:29,access:11:29",
        "password = aaaaaaaaaaaa": "assign:0:23",
        "password = aaaaaaaaaaa": "",
        None: "",
    }
    create_documents_df(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert collect_row_counts(result_df, "doc_id", "spans", "base_sha256") == Counter(
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(cases.values())
    )
