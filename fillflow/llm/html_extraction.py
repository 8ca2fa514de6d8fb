"""Main-text extraction with a graphical model over each page's DOM tree.

Every node is labelled as boilerplate, content, or a wrapper around the content. Parent-child
potentials propagate evidence both ways: a container's label informs its short text blocks, and the
text it contains informs the container's label.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64

from fillflow.llm import dom, dom_features
from fillflow.llm.arrays import lengths_to_offsets
from fillflow.llm.batches import (
    Batches,
    rebatch_by_text_size,
    map_batches,
    configure_workers,
)
from fillflow.llm.documents import text_or_empty, training_sample
from fillflow.llm.page_layouts import layout_page
from fillflow.llm.tree_crf import Forest, TreeModel, fit_tree_model

STATES = BOILERPLATE, CONTENT, WRAPPER = range(3)
BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2000

_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "main_text": pa.string()})
_LABELLED_DDL = "html string, main_text string"


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html")).alias("html")


def _build_forest(pages: Sequence[Sequence[Sequence[int]]]) -> Forest:
    """Combine the node observations of multiple pages into a single forest."""
    observations = np.array([row for page in pages for row in page], np.int64)
    node_counts = list(map(len, pages))
    parents = observations[:, 0] + lengths_to_offsets(node_counts)[:-1].repeat(
        node_counts
    )
    features = np.asfortranarray(dom_features.feature_indices(observations))
    return Forest(parents, observations[:, 1], features)


def _label_nodes(nodes: list[dom.Node], main_text: str) -> list[int]:
    """Label the leaves that match ``main_text``, then propagate labels to their ancestors."""
    unmatched_blocks = main_text.split(BLOCK_SEPARATOR)[::-1]
    match_counts = [0] * len(nodes)
    for index, node in enumerate(nodes):
        if unmatched_blocks and node.text and node.text == unmatched_blocks[-1]:
            match_counts[index] = 1
            unmatched_blocks.pop()
    total_matches = sum(match_counts)
    states = [BOILERPLATE] * len(nodes)
    for index in reversed(range(len(nodes))):
        if match_counts[index] and states[index] != WRAPPER:
            states[index] = CONTENT
        if match_counts[index] and index:
            match_counts[nodes[index].parent] += match_counts[index]
            if (
                match_counts[index] == total_matches
                and nodes[index].tag in dom_features.CONTAINER_TAGS
            ):
                states[nodes[index].parent] = WRAPPER
    return states


def generate_layout_pages(spark: SparkSession, num_pages: int = 400) -> DataFrame:
    """Generate labelled pages (``html`` and ``main_text``) from the built-in layouts."""

    def generate_pages(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield pa.record_batch(
                [*zip(*map(layout_page, batch["id"].to_pylist()))], _LABELLED_SCHEMA
            )

    return map_batches(
        spark.range(num_pages, numPartitions=2), generate_pages, _LABELLED_DDL
    )


def _declared_main_text(nodes: list[dom.Node]) -> str | None:
    article_indices = [
        index for index, node in enumerate(nodes) if node.tag == "article"
    ]
    content_indices = set(article_indices)
    for index, node in enumerate(nodes):
        is_boilerplate = (
            dom_features.cue_of(node.tag, node.names) == dom_features.CLUTTER_CUE
        )
        if node.parent in content_indices and not is_boilerplate:
            content_indices.add(index)
    if len(article_indices) != 1 or not any(
        nodes[index].tag == "h1" for index in content_indices
    ):
        return None
    return BLOCK_SEPARATOR.join(
        filter(None, (nodes[index].text for index in sorted(content_indices)))
    )


def self_labelled_pages(pages_df: DataFrame, sample_size: int = 200) -> DataFrame:
    """Label up to ``sample_size`` sampled pages using their own semantic markup.

    Returns ``html`` and ``main_text`` for pages whose only ``article`` element contains an ``h1``.
    """

    def label_pages(batches: Batches) -> Batches:
        for batch in batches:
            texts = [
                _declared_main_text(dom.parse(html))
                for html in batch["html"].to_pylist()
            ]
            yield pa.record_batch([batch["html"], texts], _LABELLED_SCHEMA)

    sample_df = training_sample(
        pages_df.select(_valid_utf8_html()), xxhash64("html"), sample_size
    )
    return map_batches(sample_df, label_pages, _LABELLED_DDL).dropna()


def fit_content_model(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Train on at most ``max_pages`` distinct rows of ``html`` and ``main_text``, sampled by hash.

    Executors parse and label the pages; only integer features and labels are collected to the
    driver. Rows containing a null are ignored. Raises ``ValueError`` if all sampled pages are empty.
    """

    def featurize_pages(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            trees = list(map(dom.parse, batch["html"].to_pylist()))
            states = map(_label_nodes, trees, batch["main_text"].to_pylist())
            observations = [
                np.array(dom_features.observe(nodes), int).tolist() for nodes in trees
            ]
            yield pa.record_batch({"observed": observations, "states": list(states)})

    valid_df = labelled_df.select("html", "main_text").dropna().distinct()
    sample_df = training_sample(valid_df, xxhash64("html"), max_pages)
    schema = "observed array<array<long>>, states array<long>"
    pages = sorted(map_batches(sample_df, featurize_pages, schema).collect())
    if all(len(page.states) == 1 for page in pages):
        raise ValueError("There are no labelled pages to learn from")
    labels = np.concatenate([page.states for page in pages])
    forest = _build_forest([page.observed for page in pages])
    return fit_tree_model(forest, labels, len(STATES), dom_features.FEATURE_COUNT)


def extract_main_texts(model: TreeModel, pages: Sequence[str]) -> list[str]:
    """Return each page's main text, made up of the blocks with a content probability above 0.5."""
    trees = list(map(dom.parse, pages))
    marginals, _, _ = model.infer(_build_forest(list(map(dom_features.observe, trees))))
    is_content = iter((marginals[CONTENT] > 0.5).tolist())
    content_blocks = (
        [node.text for node in nodes if next(is_content) and node.text]
        for nodes in trees
    )
    return list(map(BLOCK_SEPARATOR.join, content_blocks))


def with_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add or replace the ``text`` column with the main content extracted from the full ``html``.

    Blocks keep their order and are separated by a blank line. A null or empty page, or one without
    content, produces an empty string. Malformed markup is parsed on a best-effort basis. All rows
    and other columns are preserved.
    """
    configure_workers(pages_df.sparkSession)

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"html": html})], "html")
        texts = [
            text
            for batch in batches
            for text in extract_main_texts(model, batch["html"].to_pylist())
        ]
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", main_text(_valid_utf8_html()))
