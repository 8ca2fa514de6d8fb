"""Pipeline that transforms raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns. See each stage's operator for how it handles
nulls, empty strings, duplicate rows and empty tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fillflow.llm.exact_dedup import drop_exact_duplicates
from fillflow.llm.near_dedup import drop_near_duplicates
from fillflow.llm.packing import pack_pieces
from fillflow.llm.queries import (
    SEQUENCE_LENGTH,
    document_pieces,
    read_corpus_table,
    toxicity_model,
)
from fillflow.llm.secret_scan import redact_secrets
from fillflow.llm.toxicity import drop_toxic
from fillflow.session import build_session
from fillflow.sources.scratch import materialize_and_clean_up, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    return redacted_df.withColumns(
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, packed sequence and offset."""
    return pack_pieces(document_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    A stage's other intermediate data is cleaned up when the stage finishes.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        [docs] = materialize_and_clean_up(spark, lambda: [stage(spark, docs, sf_dir)])
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a text corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    with scratch_scope(spark := build_session()):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
