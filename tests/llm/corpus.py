"""Synthetic corpora and shared test helpers."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.builders import session_settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Plain words, twice.  Plain   words, twice.\n",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 ﬁn Ａ ½",
    "no\u00a0break\u2003wide\u0085next\u2028line\x1cunit",
    "nul\x00inside and \ufffd and \ufeff",
    "日本語のテキスト 🫠😀 𝔘𝔫𝔦",
    "▁marks ▁▁ of▁their own▁",
    "<|endoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "it's 1234 we'll",
]
CONFLICTING_COLUMNS = (
    "row_key row content head kept keep_id group_size score ids length start offset piece spans "
    "key block component component_id license digest _key_hash"
).split()


def generate_text(seed, num_words):
    """Generate a text of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]))
    duplicate = (100, generate_text(1, 40))
    return [
        *rows,
        duplicate,
        duplicate,
        (100, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (None, generate_text(4, 40)),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a (doc_id, text) DataFrame with extra columns that collide with those operators add."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    df = spark.createDataFrame(table).repartition(num_partitions)
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def collect_row_counts(df, *columns):
    """Collect the given columns (default: all) into a Counter for order-independent comparison."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def read_table_rows(tables_dir, table_name, *columns):
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_reference_sql(tables_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables_dir}/documents.parquet").create_view("documents")
    result = connection.sql(query)
    return result.columns, Counter(result.fetchall())


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing so small shuffle partitions stay separate, as they would at scale."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
