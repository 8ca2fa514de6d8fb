"""Best-fit packing of whole documents into as few fixed-length token sequences as possible."""

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from fillflow.llm import bin_completion
from fillflow.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from fillflow.llm.batches import (
    Batches,
    rebatch_by_text_size,
    group_round_robin,
    map_batches,
    configure_workers,
)
from fillflow.llm.documents import select_id_and_text
from fillflow.llm.words import WordEncoder, split_words
from fillflow.sources.scratch import materialize

PIECES_PER_GROUP = 16_384

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 512
_WHITESPACE_TEST_TEXT = " One  two,\tthree's\n4 "


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> tuple[WordEncoder, bool]:
    """Return an encoder and whether the tokenizer ignores whitespace, so can encode per word."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    full_text_ids, *ids_per_word = encode(
        [_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split()]
    )
    return WordEncoder(encode), full_text_ids == [
        token for ids in ids_per_word for token in ids
    ]


def _tokenize(tokenizer_json: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encode, can_encode_per_word = _load_encoder(tokenizer_json)
    if not can_encode_per_word:
        return encode(texts)
    words, doc_offsets = split_words(texts)
    ids, word_offsets = encode(words)
    return ids, word_offsets[doc_offsets]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty text produces
    only ``end_id``. Every input row is tokenized regardless of its id. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = _tokenize(tokenizer_broadcast.value, batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                capacity, doc_lengths[doc_indices] - piece_indices * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        lengths_to_offsets(lengths) * 4, ids.astype("<i4")
                    ),
                }
            )

    texts = select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))
    return map_batches(texts, tokenize_and_split, _PIECE_SCHEMA)


def _assign_bins(lengths: list, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin index and its offset within that bin."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"A piece has {length} tokens; 1 to {capacity} are allowed"
            )
        rows_by_length[length].append(row)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_index, sizes in enumerate(bin_completion.pack(lengths, capacity)):
        rows = [rows_by_length[size].pop() for size in sizes]
        bins[rows], offsets[rows] = bin_index, lengths_to_offsets(sizes)[:-1]
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding ``sequence_id`` and ``offset`` columns.

    Pieces are randomly partitioned into groups of about ``pieces_per_group``, which preserves the
    corpus's length distribution in each group and avoids key skew. Each group is packed by bin
    completion. If the groups reach their lower bounds, partitioning costs less than one extra
    sequence per group.

    ``length`` must be between 1 and ``capacity``. Duplicate rows are each packed once. All columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty
    input returns no rows.
    """
    configure_workers(pieces.sparkSession)
    piece = struct("*").alias("piece")
    # Materialize the shuffle key so that retried tasks assign pieces to the same groups.
    shuffle_key = xxhash64(monotonically_increasing_id()).alias("lot")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(piece, shuffle_key)
    )
    n_groups = max(1, -(-keyed_pieces.count() // pieces_per_group))

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.sort_by("lot")["piece"].combine_chunks()
        bins, offsets = _assign_bins(rows.field("length").to_pylist(), capacity)
        sequence_ids = bins * n_groups + key[0].as_py()
        return pa.table({"piece": rows, "sequence_id": sequence_ids, "offset": offsets})

    output_schema = StructType([keyed_pieces.schema["piece"]])
    output_schema.add("sequence_id", LongType()).add("offset", LongType())
    return (
        group_round_robin(
            keyed_pieces.withColumn("group", pmod("lot", lit(n_groups))), "group"
        )
        .applyInArrow(pack_group, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_pieces` output into ``length``, ``ids`` and ``pieces`` per sequence."""
    piece_metadata = struct("offset", "doc_id", "piece", "length")
    token_chunks = array_sort(collect_list(struct("offset", "ids")))["ids"]
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(token_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk)).alias(
            "ids"
        ),
        array_sort(collect_list(piece_metadata)).alias("pieces"),
    )
