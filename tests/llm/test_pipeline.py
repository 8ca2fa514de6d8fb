import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from fillflow.llm import queries
from fillflow.llm.words import tokenizer_file
from fillflow.sources.scratch import materialize
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def write_input_tables(spark, tables_dir, rows, labels):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(tables_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(str(tables_dir / "labels.parquet"))
    return str(tables_dir)


@pytest.fixture
def planted(spark, tmp_path):
    # The toxic term and the password are synthetic test data.
    clean_rows = [(1000 + n, generate_text(1000 + n, 150)) for n in range(120)]
    toxic_rows = [
        (2000 + n, generate_text(2000 + n, 100) + " grumblewort" * 2) for n in range(30)
    ]
    rows = [
        *make_edge_case_rows(),
        *clean_rows,
        *toxic_rows,
        (3000, clean_rows[0][1].upper()),
        (3001, replace_random_words(clean_rows[1][1], 0, 1)),
        (3002, "the password = 'correct-horse-battery' opens it"),
    ]
    labels = [
        (doc_id, int(doc_id >= 2000)) for doc_id, _ in clean_rows + toxic_rows[:25]
    ]
    return write_input_tables(spark, tmp_path, rows, labels)


def test_each_stage_affects_only_expected_rows(spark, planted):
    docs_df, affected_ids = queries.read_corpus_table(spark, planted), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == input_df.dtypes
        affected_ids[name] = sorted(
            row[0]
            for row in (
                collect_row_counts(input_df) - collect_row_counts(docs_df)
            ).elements()
        )
    assert affected_ids == {
        "toxicity": list(range(2000, 2030)),
        "exact_dedup": [1, 100, 3000],
        "near_dedup": [3001],
        "secret_scan": [3002],
    }
    redacted = "the password = '[REDACTED]' opens it"
    assert (3002, redacted, len(redacted)) in collect_row_counts(
        docs_df, "doc_id", "text", "n_chars"
    )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, planted)
    assert collect_row_counts(
        pieces_df.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    ids = np.frombuffer(pieces_df.filter("doc_id = 3002").first().ids, "<u4")
    assert ids.tolist() == [
        *tokenizer.encode(redacted, add_special_tokens=False).ids,
        1,
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])).count()
        == 0
    )
