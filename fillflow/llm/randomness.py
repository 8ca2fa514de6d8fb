"""Token randomness tests as Spark expressions, with false discovery rate (FDR) control."""

import math
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    octet_length,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from fillflow.llm.expressions import let

MIN_P_VALUE = 0.001

# Alphabets used to encode random bytes, smallest first: single-case hex, base32 and base36,
# then base62, base64 and URL-safe base64.
_SINGLE_CASE_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    "234567" + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase,
)
_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
ALPHABETS = (
    *_SINGLE_CASE_ALPHABETS,
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
)

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
_LENGTH_BANDS = 32
_PERCENT = 100


def detect_alphabet(token: Column) -> Column:
    """Return the index of the smallest alphabet that matches the token, or null if none does.

    Single-case alphabets only match tokens with both a digit and a letter. Plain words and numbers
    therefore fall through to base62, where they fail the randomness tests.
    """
    has_digit_and_letter = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    candidates = []
    for index, alphabet in enumerate(ALPHABETS):
        is_match = token.rlike(f"^[{re.escape(alphabet)}]++$")
        candidates.append(
            when(
                (
                    has_digit_and_letter & is_match
                    if alphabet in _SINGLE_CASE_ALPHABETS
                    else is_match
                ),
                index,
            )
        )
    return coalesce(*candidates)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _uniformity_z_score(
    token: Column, alphabet: Column, count_fn, bins: Column
) -> Column:
    """Compute Pearson's chi-square over ``bins`` as a z-score (Wilson-Hilferty approximation)."""

    def compute_z_score(valid_bins: Column) -> Column:
        terms = transform(
            valid_bins,
            lambda bin_: count_fn(token, bin_) ** 2 / count_fn(alphabet, bin_),
        )
        statistic = _array_sum(terms) * length(alphabet) / length(token) - length(token)
        variance = 2 / (9.0 * (size(valid_bins) - 1))
        return (cbrt(statistic / (size(valid_bins) - 1)) - 1 + variance) / sqrt(
            variance
        )

    return let(
        F.filter(bins, lambda bin_: count_fn(alphabet, bin_) > 0), compute_z_score
    )


def _count_occurrences(text: Column, symbol: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, symbol))


def _dependence_z_score(token: Column, alphabet: Column) -> Column:
    """Return the larger absolute z-score of the runs test and the serial correlation test."""

    def compute_z_score(centred: Column) -> Column:
        n_pairs = size(centred) - 1
        products = transform(
            F.slice(centred, 2, n_pairs), lambda value, i: value * centred[i]
        )
        sign_changes = size(F.filter(products, lambda product: product < 0))
        variance = (length(alphabet) ** 2 - 1) / 12
        runs_stat = 2 * sign_changes - n_pairs
        serial_stat = _array_sum(products) / variance
        return greatest(F.abs(runs_stat), F.abs(serial_stat)) / sqrt(n_pairs)

    midpoint = (length(alphabet) + 1) / 2
    return let(
        transform(split(token, ""), lambda s: position(s, alphabet) - midpoint),
        compute_z_score,
    )


def _p_value(z_score: Column) -> Column:
    """Return the p-value for the maximum z-score of two one-sided and two two-sided tests."""
    # Normal tail approximation from Abramowitz and Stegun, 26.2.16.
    t = 1 / (1 + 0.33267 * z_score)
    density = exp(-z_score * z_score / 2) / math.sqrt(2 * math.pi)
    tail = density * t * (0.4361836 - t * (0.1201676 - t * 0.9372980))
    return let(tail, lambda q: 1 - ((1 - q) * (1 - 2 * q)) ** 2)


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``p_value`` under the null hypothesis of randomness, and its ``stratum``.

    Combines chi-square uniformity tests over character classes and symbols, a runs test around the
    alphabet midpoint, and a serial correlation test. The stratum identifies the token's encoding
    and log2 length bucket. Both fields are null if the encoding is not recognised.
    """

    def compute_p_value(alphabet: Column) -> Column:
        def combine_tests(class_z: Column) -> Column:
            symbol_z = _uniformity_z_score(
                token, alphabet, _count_occurrences, split(alphabet, "")
            )
            max_z = greatest(class_z, symbol_z, _dependence_z_score(token, alphabet))
            # Words fail the character class test by a wide margin, so skip the more expensive tests.
            return let(when(class_z > 4, class_z).otherwise(max_z), _p_value)

        return let(
            _uniformity_z_score(
                token, alphabet, regexp_count, lit([*_CHARACTER_CLASSES])
            ),
            combine_tests,
        )

    def build_result(alphabet_index: Column) -> Column:
        stratum = alphabet_index * _LENGTH_BANDS + log2(length(token)).cast("int")
        p_value = when(
            alphabet_index.isNotNull(),
            let(lit([*ALPHABETS])[alphabet_index], compute_p_value),
        )
        return struct(p_value.alias("p_value"), stratum.alias("stratum"))

    return let(detect_alphabet(token), build_result)


def fdr_threshold(
    p_value_histogram: dict[int, int], false_discovery_rate: float
) -> float:
    """Return the lowest p-value threshold that meets the target false discovery rate.

    Random tokens have uniform p-values and non-random tokens have small ones, so the count above
    0.5 gives an estimate of the number of random tokens (Storey, 2002). Its upper confidence bound
    is used, and any excess over the expected count at a threshold is treated as false discoveries.
    """

    def count_at_or_above(percent: int) -> int:
        return sum(
            count for bucket, count in p_value_histogram.items() if bucket >= percent
        )

    max_random_count = 2 * (math.sqrt(count_at_or_above(_PERCENT // 2) + 1) + 1) ** 2
    return next(
        max(percent / _PERCENT, MIN_P_VALUE)
        for percent in range(_PERCENT // 2 + 1)
        if count_at_or_above(percent) * (1 - false_discovery_rate)
        <= max_random_count * (1 - percent / _PERCENT)
    )


def fdr_thresholds_by_stratum(
    tokens_df: DataFrame, false_discovery_rate: float
) -> dict[int, float]:
    """Compute each stratum's minimum p-value for reporting a ``token``, calibrated on all tokens.

    Short tokens are more likely to pass by chance, so they get higher thresholds. Only a histogram
    is collected to the driver: at most 8 encodings x 32 length buckets x 101 p-value buckets.
    """
    results_df = tokens_df.select(inline(array(run_randomness_tests(col("token")))))
    bucket = floor(col("p_value") * _PERCENT)
    histogram_df = (
        results_df.filter(col("p_value") >= MIN_P_VALUE)
        .groupBy("stratum", bucket)
        .count()
    )
    strata: defaultdict[int, dict[int, int]] = defaultdict(dict)
    for stratum, percent, count in histogram_df.collect():
        strata[stratum][percent] = count
    return {
        key: fdr_threshold(counts, false_discovery_rate)
        for key, counts in strata.items()
    }
