"""SentencePiece encoding and decoding for DataFrames, with source offset tracking."""

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StringType, StructType

from fillflow.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from fillflow.llm.batches import Batches, rebatch_by_text_size, map_batches
from fillflow.llm.documents import select_id_and_text
from fillflow.llm.piece_model import SPACE_MARK, PieceModel
from fillflow.llm.words import WordEncoder

_ENCODED_SCHEMA = "doc_id long, ids array<int>, offsets array<int>"


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    model_bytes = Path(model_path).read_bytes()
    _load_model(model_bytes)
    return df.sparkSession.sparkContext.broadcast(model_bytes)


@lru_cache(maxsize=1)
def _load_model(model_bytes: bytes) -> tuple[PieceModel, WordEncoder]:
    model = PieceModel(model_bytes)
    return model, WordEncoder(lambda words: map(model.merge, words))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries in normalised bytes: the start of each text or run of space markers."""
    first, second, third = SPACE_MARK.encode()
    marker_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + 3] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode(model_bytes: bytes, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    model, encode_words = _load_model(model_bytes)
    normalized_texts, source_offsets = zip(
        *map(model.normalize, texts.cast(pa.binary()).to_pylist())
    )
    data = np.frombuffer(b"".join(normalized_texts), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in normalized_texts])
    word_offsets = _word_offsets(data, text_offsets)
    ids, word_id_offsets = encode_words(to_binary_array(word_offsets, data))
    id_offsets = word_id_offsets[np.searchsorted(word_offsets, text_offsets)]

    # Account for end offsets: each text has n_pieces + 1 boundaries and n_bytes + 1 source offsets.
    boundaries = np.insert(
        lengths_to_offsets(model.widths[ids])[:-1], id_offsets[1:], text_offsets[1:]
    )
    boundaries += np.repeat(np.arange(len(texts)), np.diff(id_offsets) + 1)
    offsets = to_list_array(
        id_offsets + np.arange(len(texts) + 1),
        np.concatenate(source_offsets)[boundaries],
    )
    return to_list_array(id_offsets, ids), offsets


def encode_pieces(documents_df: DataFrame, model_path: str) -> DataFrame:
    """Encode documents to the same token ids as the SentencePiece library, with source offsets.

    Returns ``doc_id``, ``ids`` and ``offsets`` for every input row, regardless of its id. Offsets
    are tracked through normalisation, so piece ``i`` maps to the UTF-8 byte range
    ``[offsets[i], offsets[i + 1])`` of the source text. When several pieces come from one source
    character, the last piece covers it and the others have empty ranges.

    Null and empty texts produce no ids, empty input produces no rows, and other columns are
    ignored. Raises ``ValueError`` for models that :class:`PieceModel` cannot reproduce exactly.
    """
    model_broadcast = _broadcast_model(documents_df, model_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = _encode(model_broadcast.value, batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "offsets": offsets}
            )

    texts_df = select_id_and_text(documents_df).withColumn(
        "text", make_valid_utf8("text")
    )
    return map_batches(texts_df, encode_batches, _ENCODED_SCHEMA)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, replacing any existing one.

    A null array decodes to an empty string, and null ids are skipped.
    """
    model_broadcast = _broadcast_model(encoded_df, model_path)
    encoded_df = encoded_df.drop("decoded")

    def decode_batches(batches: Batches) -> Batches:
        decode_ids = _load_model(model_broadcast.value)[0].decode
        for batch in batches:
            ids = batch["ids"].flatten()
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            )
            if ids.null_count:
                offsets = lengths_to_offsets(
                    ids.is_valid().to_numpy(zero_copy_only=False)
                )[offsets]
            ids = ids.drop_null().to_numpy()
            texts = [
                decode_ids(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return map_batches(
        encoded_df,
        decode_batches,
        StructType([*encoded_df.schema]).add("decoded", StringType()),
    )
