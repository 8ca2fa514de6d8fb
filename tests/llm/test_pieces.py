import hashlib
import random
from collections import Counter
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fillflow.llm import queries
from fillflow.llm.piece_model import PieceModel
from fillflow.llm.pieces import decode_pieces, encode_pieces
from fillflow.llm.words import tokenizer_file
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
)

FRAGMENTS = [
    *"ab e \t\n▁é\u0301\u200b\u3000ﬁＡ½´㌀ｶﾞ한하🫠\x00\x7f",
    "  ",
    "the",
    "ing",
]


def encode_protobuf_field(field_number, payload):
    size = len(payload)
    prefix = [field_number << 3 | 2]
    while size > 127:
        prefix.append(size & 127 | 128)
        size >>= 7
    return bytes([*prefix, size]) + payload


@pytest.fixture(params=[None, ("nmt_nfkc", 1), ("nfkc_cf", 0)], ids=str)
def model_path(request, tmp_path):
    """Return the path to the base model, or to a copy that uses a real normalization character map."""
    base_path = tokenizer_file(queries.PIECE_MODEL)
    if request.param is None:
        return base_path
    rule_name, remove_extra_whitespace = request.param
    charsmap = (
        files("sentencepiece") / "package_data" / f"{rule_name}.bin"
    ).read_bytes()
    normalizer_spec = encode_protobuf_field(2, charsmap) + bytes(
        [4 << 3, remove_extra_whitespace]
    )
    path = tmp_path / "mapped.model"
    path.write_bytes(
        Path(base_path).read_bytes() + encode_protobuf_field(3, normalizer_spec)
    )
    return str(path)


def test_ids_spans_and_decoded_texts_match_sentencepiece(spark, model_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "a" * 50_000, " " * 999 + "x"], 1000),
    ]
    reference = SentencePieceProcessor(model_file=model_path)
    expected = Counter()
    for doc_id, text in rows:
        text = text or ""
        encoding = reference.encode_as_offset_mapping(text)
        byte_offsets = np.cumsum([0, *(len(char.encode()) for char in text)])
        spans = tuple(
            (byte_offsets[start], byte_offsets[end])
            for start, end in encoding["offsets"]
        )
        expected[
            doc_id,
            tuple(reference.encode(text)),
            spans,
            reference.decode(encoding["ids"]),
        ] += 1

    results = decode_pieces(
        encode_pieces(create_documents_df(spark, rows), model_path), model_path
    ).collect()
    actual = [
        (r.doc_id, tuple(r.ids), tuple(pairwise(r.offsets)), r.decoded) for r in results
    ]
    assert Counter(actual) == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(model_path):
    rng = random.Random(1)
    model = PieceModel(Path(model_path).read_bytes())
    reference = SentencePieceProcessor(model_file=model_path)
    id_pool = [0, 1, 2, *range(3, 259, 5), *reference.encode("  the é 🫠 ▁ of a") * 4]
    for _ in range(3000):
        ids = rng.choices(id_pool, k=rng.randint(1, 6))
        assert model.decode(np.array(ids)) == reference.decode(ids), ids
    with pytest.raises(ValueError, match="outside the vocabulary"):
        model.decode(np.array([-1]))


def test_handles_null_ids_and_empty_input(spark):
    model_file = tokenizer_file(queries.PIECE_MODEL)
    rows = [(None, "old"), ([], "old"), ([264, None, 264], "old")]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "ids array<int>, decoded string"), model_file
    )
    assert collect_row_counts(decoded_df, "decoded") == Counter(
        [("",), ("",), ("a a",)]
    )
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model_file), model_file
        ).count()
        == 0
    )


def test_rejects_unsupported_model():
    with pytest.raises(ValueError, match="byte-pair merges, byte fallback"):
        PieceModel(encode_protobuf_field(1, encode_protobuf_field(1, b"a")))


def test_query_digests_match_sentencepiece(spark, small_tables):
    reference = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    expected = Counter()
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        ids = reference.encode(text)
        hash_inputs = ",".join(map(str, ids)), reference.decode(ids)
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs),
        ] += 1
    assert (
        collect_row_counts(queries.sentencepiece_round_trip(spark, small_tables))
        == expected
    )
