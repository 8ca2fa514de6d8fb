import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from fillflow.llm import queries, toxicity
from fillflow.llm.optimize import minimize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Synthetic toxic word used only in tests.
TOXIC_WORD = "grumblewort"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (1000 + n, f"{generate_text(n + 50, 30)} {TOXIC_WORD}") for n in range(30)
    ]
    non_toxic_rows = [(2000 + n, generate_text(n + 100, 30)) for n in range(120)]
    labels = [(doc_id, int(doc_id < 2000)) for doc_id, _ in toxic_rows + non_toxic_rows]
    labels += [(1000, 0), (0, 0), (1, 0), (2, None), (None, 1), (77_777, 1), (100, 0)]
    corpus_df = create_documents_df(
        spark, [*make_edge_case_rows(), *toxic_rows, *non_toxic_rows]
    )
    return toxicity.fit_toxicity(
        corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_features_are_ngram_densities_scaled_by_ratio(model):
    text = f"Très {TOXIC_WORD.upper()}, {TOXIC_WORD}!"
    _, columns, values = model.features.of(pa.array([text]))
    assert len(columns) == sum(
        len(TOXIC_WORD) + 2 - n + 1 for n in toxicity.NGRAM_LENGTHS
    )
    assert (model.features.ratios[columns] > 2).all()
    density = 2 * 2000 / (len(text) + 500)
    assert values == pytest.approx(
        model.features.ratios[columns] * (0.15 + math.log1p(density))
    )


def test_all_edge_case_rows_are_scored_without_truncation(spark, model):
    toxic_rows = [
        (300, TOXIC_WORD),
        (301, generate_text(9, 20_000) + f" {TOXIC_WORD}" * 150),
    ]
    corpus_df = create_documents_df(spark, [*make_edge_case_rows(), *toxic_rows])
    scores = (
        toxicity.with_toxicity(corpus_df, model).select("doc_id", "score").collect()
    )
    assert len(scores) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= toxicity.THRESHOLD} == {
        300,
        301,
    }
    assert dict(scores)[0] == dict(scores)[1]
    filtered_df = toxicity.drop_toxic(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns and filtered_df.count() == len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1)], 1)])
def test_single_class_model_returns_constant_score(spark, labels, score):
    corpus_df = create_documents_df(spark, [(1, "some words")])
    constant_model = toxicity.fit_toxicity(
        corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert toxicity.with_toxicity(corpus_df, constant_model).first().score == score
    assert (
        toxicity.with_toxicity(create_documents_df(spark, []), constant_model).count()
        == 0
    )


def test_minimize_warns_when_not_converged():
    scales = np.logspace(0, 4, 30)

    def quadratic_objective(point):
        return 1 + scales @ (point - 1) ** 2, 2 * scales * (point - 1)

    assert minimize(quadratic_objective, 30, tolerance=1e-12) == pytest.approx(
        1, abs=1e-4
    )
    with pytest.warns(RuntimeWarning, match="not converged"):
        minimize(quadratic_objective, 30, most_steps=2)


def test_held_out_precision_and_recall_without_label_leakage(
    spark, large_tables, tmp_path
):
    labels_df = queries.read_corpus_table(spark, large_tables, "labels")
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")

    true_labels = dict(read_table_rows(large_tables, "labels", "doc_id", "toxic"))
    scored_rows = (
        queries.toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    )
    predicted, actual = np.array(
        [(r.predicted, true_labels[r[0]]) for r in scored_rows if r[0] in true_labels]
    ).T
    assert predicted @ actual / predicted.sum() >= 0.93
    assert predicted @ actual / actual.sum() >= 0.85
