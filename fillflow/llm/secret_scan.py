"""Detect and redact secrets with built-in Spark functions, without shuffling document text.

Three regexes detect well-known secret formats. Any other long token is reported as ``random`` if it
passes the tests in :mod:`fillflow.llm.randomness`, with thresholds calibrated on the whole corpus.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    create_map,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from fillflow.functions.columns import prevent_pushdown
from fillflow.llm.documents import text_or_empty
from fillflow.llm.expressions import let, prefix_scan
from fillflow.llm.randomness import (
    MIN_P_VALUE,
    run_randomness_tests,
    fdr_thresholds_by_stratum,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.05

# Patterns for credential assignments, cloud access keys, hex strings, and candidate tokens
# long enough for the randomness tests to be meaningful.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_TOKEN_PATTERN = r"(?<![\w+/-])[\w+/-]{20,}"

_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"


def _find_match_spans(
    text: Column, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the span of each match's last ``length_fn(match)`` characters, skipping null lengths."""

    def build_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            prefix_scan(strides, add),
            lengths,
            lambda end, length: struct((end - length).alias("start"), end.alias("end")),
        )
        valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return when(array_max(lengths) > 0, valid_spans).otherwise(
            array().cast(_SPAN_ARRAY_TYPE)
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: let(
            transform(matches, length_fn), lambda lengths: build_spans(matches, lengths)
        ),
    )


def _assigned_length(match: Column, use_full_match: bool) -> Column:
    length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
    return when(
        length >= _MIN_ASSIGNED_LENGTH, F.length(match) if use_full_match else length
    )


def _build_spans_column(
    documents_df: DataFrame,
    false_discovery_rate: float,
    whole_assignments: bool = False,
) -> Column:
    """Calibrate thresholds on ``documents_df`` and return an expression for a row's sorted spans."""
    text = text_or_empty()
    tokens = explode(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)).alias("token")
    thresholds = fdr_thresholds_by_stratum(
        documents_df.select(tokens).distinct(), false_discovery_rate
    )
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )

    def meets_threshold(result: Column) -> Column:
        threshold = try_element_at(
            threshold_map.cast("map<int, double>"), result["stratum"]
        )
        return result["p_value"] >= coalesce(threshold, lit(MIN_P_VALUE))

    def build_sorted_spans(pattern_spans: Column) -> Column:
        random_spans = _find_match_spans(
            text,
            _TOKEN_PATTERN,
            lambda t: when(let(run_randomness_tests(t), meets_threshold), F.length(t)),
        )
        spans_by_kind = array_append(
            pattern_spans, array_except(random_spans, flatten(pattern_spans))
        )
        ranked_spans = transform(
            spans_by_kind,
            lambda spans, rank: transform(
                spans,
                lambda span: struct(
                    span["start"].alias("start"), rank.alias("rank"), span.alias("at")
                ),
            ),
        )
        return transform(
            sort_array(flatten(ranked_spans)),
            lambda span: struct(
                lit([*KINDS])[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["at"]["end"].alias("end"),
            ),
        )

    assignment_text = when(text.contains("=") | text.contains(":"), text).otherwise("")
    pattern_matches = array(
        _find_match_spans(
            assignment_text,
            _ASSIGNMENT_PATTERN,
            lambda match: _assigned_length(match, whole_assignments),
        ),
        _find_match_spans(text, _ACCESS_KEY_PATTERN, lambda match: F.length(match)),
        _find_match_spans(text, _HEX_PATTERN, lambda match: F.length(match)),
    )
    return let(pattern_matches, build_sorted_spans)


def with_secrets(
    documents_df: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add or replace a ``spans`` column with the ``kind``, ``start`` and ``end`` of each secret.

    Offsets are zero-based code points, end-exclusive. An assignment's span covers only its value,
    unless ``whole_assignments`` is set, in which case it starts at the credential name.
    Spans are sorted by start, then by :data:`KINDS` order. Different kinds may overlap, but a token
    whose exact span is matched by a regex is not also reported as random. Null and empty texts have
    no spans. All rows and other columns are preserved.
    """
    spans = _build_spans_column(documents_df, false_discovery_rate, whole_assignments)
    return documents_df.withColumn("spans", prevent_pushdown(spans))


def redact_secrets(
    documents_df: DataFrame,
    marker: str = "[REDACTED]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, using one marker for overlapping secrets.

    Null texts and texts without secrets are unchanged. All rows and other columns are preserved.
    """

    def replace_spans(
        spans: Column, running_max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            char_slice = transform(sequence(start, end - 1), lambda i: characters[i])
            return when(end > start, array_join(char_slice, ""))

        def build_fragment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            fragment = concat_ws("", slice_text(prev_end, span["start"]), lit(marker))
            return when(span["start"] >= prev_end, fragment)

        suffix = slice_text(element_at(running_max_ends, -1), size(characters))
        return concat_ws("", transform(spans, build_fragment), suffix)

    def redact_text(spans: Column) -> Column:
        redacted_text = let(
            prefix_scan(spans["end"], greatest),
            lambda running_max_ends: let(
                split("text", ""),
                lambda characters: replace_spans(spans, running_max_ends, characters),
            ),
        )
        return when(size(spans) > 0, redacted_text).otherwise(col("text"))

    return documents_df.withColumn(
        "text",
        let(_build_spans_column(documents_df, false_discovery_rate), redact_text),
    )
