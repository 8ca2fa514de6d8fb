"""Queries that run each operator on a full table with production settings and summarise results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from fillflow.llm import html_extraction, toxicity
from fillflow.llm.exact_dedup import find_exact_duplicates
from fillflow.llm.license_scan import scan_licenses
from fillflow.llm.near_dedup import find_near_duplicates
from fillflow.llm.neighbours import nearest_neighbours
from fillflow.llm.packing import pack_pieces, tokenize_into_pieces
from fillflow.llm.pieces import decode_pieces, encode_pieces
from fillflow.llm.secret_scan import PATTERN_KINDS, with_secrets
from fillflow.llm.substring_dedup import remove_duplicate_substrings
from fillflow.llm.words import tokenizer_file
from fillflow.sources.tables import table_path

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(tables_dir, name))


def document_pieces(documents_df: DataFrame) -> DataFrame:
    """Tokenise documents and split the ids into chunks that fit in a training sequence."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    return tokenize_into_pieces(
        documents_df, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )


def is_held_out() -> Column:
    """Return a predicate on ``doc_id`` that selects the 25% holdout set used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the stored labels, excluding the holdout set."""
    train_labels_df = read_corpus_table(spark, tables_dir, "labels").filter(
        ~is_held_out()
    )
    return toxicity.fit_toxicity(read_corpus_table(spark, tables_dir), train_labels_df)


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its ids."""
    chunks_df = document_pieces(read_corpus_table(spark, tables_dir))
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents_df = read_corpus_table(spark, tables_dir)
    return toxicity.with_toxicity(
        documents_df, toxicity_model(spark, tables_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact duplicates and mark the largest ``doc_id`` in each group as kept."""
    groups_df = find_exact_duplicates(
        read_corpus_table(spark, tables_dir), keep="largest"
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and output hashes."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, tables_dir), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's full-text licence match, if any, and all licences it declares."""
    licenses_df = scan_licenses(read_corpus_table(spark, tables_dir))
    return licenses_df.withColumns(
        {
            "n_licenses": size("licenses").cast("long"),
            "licenses": array_join("licenses", ","),
        }
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_corpus_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 100 == 0), k=10
    )


def main_text_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic and self-labelled pages."""
    pages_df = read_corpus_table(spark, tables_dir, "pages")
    train_df = html_extraction.generate_layout_pages(spark).union(
        html_extraction.self_labelled_pages(pages_df)
    )
    extracted_df = html_extraction.with_main_text(
        pages_df, html_extraction.fit_content_model(train_df)
    )
    n_chars = length("text").cast("long")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    model_path = tokenizer_file(PIECE_MODEL)
    encoded_df = encode_pieces(read_corpus_table(spark, tables_dir), model_path)
    return decode_pieces(encoded_df.select("doc_id", "ids"), model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    groups_df = find_near_duplicates(
        read_corpus_table(spark, tables_dir), shingle_words=4, percent=80
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a hash of the regex-detected ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return with_secrets(
        read_corpus_table(spark, tables_dir), whole_assignments=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
