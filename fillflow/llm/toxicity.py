"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that scores are
probabilities. Feature values grow with n-gram density, so the occasional toxic word found in any
long text does not dominate its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    xxhash64,
)

from fillflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    run_offsets,
    mix_hash,
    run_start_mask,
)
from fillflow.llm.batches import Batches, map_batches, configure_workers
from fillflow.llm.documents import select_id_and_text, text_or_empty, training_sample
from fillflow.llm.optimize import minimize
from fillflow.sources.scratch import materialize, scratch_scope

NGRAM_LENGTHS = range(4, 9)
THRESHOLD = 0.3
MAX_EXAMPLES = 30_000
MAX_FEATURES = 2048

# Critical value of the G-test for independence of n-gram and label, at p = 0.005.
_MIN_CHI_SQUARE = 7.88
# Density is occurrences per this many characters; lengths are padded to smooth short texts.
_DENSITY_CHARACTERS, _PADDING = 2000, 500
# Base feature value of any n-gram that is present, regardless of text length.
_PRESENCE = 0.15
_ROW_BITS, _FILTER_BITS = 16, 20
_TEXT_BYTES_AT_ONCE = 1 << 19
_CHARACTERS_AT_ONCE = 1 << 15
_SPACE = ord(" ")
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of bounded byte size whose row indices fit in ``_ROW_BITS``."""
    min_weight = _TEXT_BYTES_AT_ONCE >> _ROW_BITS
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + min_weight, _TEXT_BYTES_AT_ONCE
    )


def _hash_ngrams(
    texts: pa.Array, prefix_filter: np.ndarray | None = None
) -> np.ndarray:
    """Return the sorted hashes of the lowercase n-grams within each space-padded word.

    The low bits of each hash hold its text's row index. ``prefix_filter`` filters by leading bits.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    normalized = (
        ("".join(padded) + " " * NGRAM_LENGTHS.stop)
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
    )
    code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), np.uint32)
    row_ids = np.arange(len(texts), dtype=np.uint16).repeat(list(map(len, padded)))
    packed_hashes = []
    for start in range(0, len(row_ids), _CHARACTERS_AT_ONCE):
        size = min(_CHARACTERS_AT_ONCE, len(row_ids) - start)
        characters = code_points[start : start + size + NGRAM_LENGTHS.stop].astype(
            np.uint64
        )
        in_word = characters != _SPACE
        hashes = mix_hash(characters[:size])
        is_valid = True
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = mix_hash(hashes + characters[length - 1 :][:size])
            if length in NGRAM_LENGTHS:
                mask = (
                    is_valid
                    if prefix_filter is None
                    else is_valid & prefix_filter.take(_leading_bits(hashes))
                )
                positions = np.flatnonzero(mask)
                packed_hashes.append(
                    hashes[positions] >> _ROW_BITS << _ROW_BITS
                    | row_ids[start + positions]
                )
            is_valid = is_valid & in_word[length - 1 :][:size]
    return np.sort(np.concatenate(packed_hashes))


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _FILTER_BITS).view(np.int64)


def _split_hash_and_row(packed_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (packed_hashes >> _ROW_BITS).view(np.int64), packed_hashes.astype(
        np.uint16
    ).astype(np.int64)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Features:
    """The sorted hashes of the selected n-grams, and their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row."""
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[_leading_bits(self.grams.view(np.uint64) << _ROW_BITS)] = True
        packed_hashes = _hash_ngrams(texts, prefix_filter)
        runs = run_offsets(packed_hashes)
        ngrams, rows = _split_hash_and_row(packed_hashes[runs[:-1]])
        columns = np.searchsorted(self.grams, ngrams)
        matched = np.flatnonzero(np.append(self.grams, -1)[columns] == ngrams)
        matched = matched[np.argsort(rows[matched], kind="stable")]
        rows = rows[matched]
        columns = columns[matched]
        counts = np.diff(runs)[matched]
        density = (
            counts
            * _DENSITY_CHARACTERS
            / (pc.utf8_length(texts).to_numpy()[rows] + _PADDING)
        )
        return rows, columns, self.ratios[columns] * (_PRESENCE + np.log1p(density))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over :class:`Features`."""

    features: Features
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        margins = np.full(len(texts), self.bias)
        for chunk in _slice_texts(texts):
            rows, columns, values = self.features.of(texts[chunk])
            np.add.at(margins[chunk], rows, values * self.weights[columns])
        return pa.array(_logistic(margins))


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in _slice_texts(batch["text"]):
            packed_hashes = _hash_ngrams(batch["text"][chunk])
            ngrams, rows = _split_hash_and_row(
                packed_hashes[run_start_mask(packed_hashes)]
            )
            runs = run_offsets(ngrams)
            toxic = np.diff(
                lengths_to_offsets(batch["toxic"][chunk].to_numpy()[rows])[runs]
            )
            counts = {
                "gram": ngrams[runs[:-1]],
                "toxic": toxic,
                "clean": np.diff(runs) - toxic,
            }
            yield pa.record_batch(counts)


def _select_features(examples: DataFrame, max_features: int) -> Features:
    """Select the n-grams whose counts differ most significantly between classes, by G-test."""
    counts = (
        map_batches(
            examples, _count_document_frequencies, "gram long, toxic long, clean long"
        )
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    counts, toxic, clean = materialize(counts), col("toxic"), col("clean")
    total_toxic, total_clean = (
        n or 1 for n in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )
    toxic_share = total_toxic / (total_toxic + total_clean)

    def g_test_term(count: Column, expected_share: float) -> Column:
        return (
            2 * count * log(greatest(count, lit(1)) / (toxic + clean) / expected_share)
        )

    g_statistic = g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    # Smooth with one pseudo-count, split between the classes in proportion to their total counts.
    ratio = log1p(toxic / toxic_share) - log1p(clean / (1 - toxic_share))
    ranked = counts.filter(g_statistic > _MIN_CHI_SQUARE).orderBy(
        g_statistic.desc(), "gram"
    )
    selected = (
        ranked.limit(max_features).select("gram", ratio).toArrow().sort_by("gram")
    )
    return Features(*(column.to_numpy() for column in selected.columns))


def _fit_weights(
    examples: DataFrame, features: Features, penalty: float
) -> ToxicityModel:
    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in _slice_texts(batch["text"]):
                rows, columns, values = features.of(batch["text"][chunk])
                offsets = np.searchsorted(rows, np.arange(chunk.stop - chunk.start + 1))
                lists = {
                    "columns": to_list_array(offsets, columns),
                    "values": to_list_array(offsets, values),
                }
                labels = {name: batch[name][chunk] for name in ("doc_id", "toxic")}
                yield pa.record_batch(labels | lists)

    schema = "doc_id long, toxic long, columns array<long>, values array<double>"
    matrix = map_batches(examples, featurize, schema).toArrow().sort_by("doc_id")
    labels = matrix["toxic"].to_numpy()
    num_features = len(features.grams)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(
            features, np.zeros(num_features), np.inf if labels.any() else -np.inf
        )
    rows = np.arange(len(labels)).repeat(
        pc.list_value_length(matrix["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(matrix[name]).to_numpy() for name in ("columns", "values")
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = np.bincount(rows, values * weights[columns], len(labels)) + params[-1]
        errors = _logistic(margins) - labels
        loss = (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalty / 2 * weights @ weights
        gradient = (
            np.bincount(columns, values * errors[rows], num_features)
            + penalty * weights
        )
        return loss, np.append(gradient, errors.sum())

    params = minimize(objective, num_features + 1)
    return ToxicityModel(features, params[:-1], float(params[-1]))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has columns ``doc_id`` and ``toxic``. N-grams are counted on the executors; only the
    sparse matrix of up to ``max_features`` features is collected to the driver. Null ids and labels
    are ignored. Duplicate ids are reduced to their lexicographically greatest text, and are toxic
    if any of their labels is. Every text scores 0 if no example is toxic, and 1 if all are.
    """
    texts = select_id_and_text(documents)
    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("long"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    with scratch_scope(documents.sparkSession):
        sample = training_sample(valid_labels, xxhash64("doc_id"), max_examples)
        labelled = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
        examples = materialize(
            labelled.agg(make_valid_utf8(F.max("text")).alias("text"))
        )
        return _fit_weights(examples, _select_features(examples, max_features), penalty)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    configure_workers(documents.sparkSession)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return model.probabilities(texts)

    return toxicity(make_valid_utf8(text_or_empty()))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column: the probability that the full ``text`` is toxic.

    The score depends only on the text. Null and empty texts have no features and are scored from
    the bias alone. Rows and other columns pass through unchanged.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(_score(documents, model) < threshold)
