"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Documents with identical shingle sets form one node. Nodes that share a band hash form a bucket,
whose *probe* nodes are compared with all other members. Each bucket is partitioned into tiles.
A *cell* is a pair of tiles and is the largest unit of work that a task holds in memory.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fillflow.joins import skew_join
from fillflow.llm import sketches
from fillflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from fillflow.llm.batches import (
    Batches,
    rebatch_by_text_size,
    map_batches,
    rebatch_by_group,
)
from fillflow.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from fillflow.operators.graph import connected_components
from fillflow.sources.scratch import materialize

SMALL_BUCKET_THRESHOLD = 32
NODES_PER_TILE = 256

_CELL_KEYS = ("bucket", "low_tile", "high_tile")
_TEXT_BYTES_AT_ONCE = 1 << 20
_PAIRS_AT_ONCE = 1 << 15
_ROW_KEY_DDL = f"{ROW_KEY} struct<doc_id: long, hash: long>"
_SKETCH_SCHEMA = f"{_ROW_KEY_DDL}, n_shingles long, digest binary, bands array<long>, sketch array<long>"
_CANDIDATE_SCHEMA = (
    f"bucket long, low_tile long, high_tile long, {_ROW_KEY_DDL}, node long, label long, "
    "partners array<long>"
)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _list_array_to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)


def _find_root(parents: dict[int, int], label: int) -> int:
    while label in parents:
        parents[label] = parents.get(parents[label], parents[label])
        label = parents[label]
    return label


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Sketching, candidate filtering and verification stages that run on Arrow batches."""

    width: int
    percent: int
    screening: sketches.Screening

    def sketch(self, batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, limit=_TEXT_BYTES_AT_ONCE):
            shingles = sketches.shingle_sets(batch["text"], self.width)
            signatures = sketches.minhash_signatures(shingles)
            yield pa.record_batch(
                {
                    ROW_KEY: batch[ROW_KEY],
                    "n_shingles": list(map(len, shingles)),
                    "digest": list(map(xxh3_128_digest, shingles)),
                    "bands": _matrix_to_list_array(self.screening.bands(signatures)),
                    "sketch": _matrix_to_list_array(
                        sketches.odd_sketches(signatures).view(np.int64)
                    ),
                }
            )

    def screen(self, batches: Batches) -> Batches:
        """Yield each cell's nodes with similar sketches, listing each pair on only one node."""
        for batch in rebatch_by_group(batches, _CELL_KEYS):
            left, right = map(np.concatenate, zip(*self._close_pairs(batch)))
            pair_counts = np.bincount(left, minlength=len(batch))
            partners = to_list_array(
                lengths_to_offsets(pair_counts), batch["node"].take(right)
            )
            nodes = batch.select([*_CELL_KEYS, ROW_KEY, "node", "label"])
            is_candidate = pair_counts + np.bincount(right, minlength=len(batch)) > 0
            yield nodes.append_column("partners", partners).filter(is_candidate)

    def _close_pairs(self, batch: pa.RecordBatch):
        columns = (*_CELL_KEYS, "tile", "band", "label", "n_shingles")
        bucket, low, high, tile, band, label, size = (
            batch[name].to_numpy() for name in columns
        )
        bands = _list_array_to_matrix(batch["bands"])
        sketch = _list_array_to_matrix(batch["sketch"])
        rows = np.arange(len(batch))
        cell_offsets = run_offsets(bucket, low, high)
        tile_offsets = run_offsets(bucket, low, high, tile)
        partner_starts = np.where(
            low == high, rows + 1, tile_offsets[1:].repeat(np.diff(tile_offsets))
        )
        counts = cell_offsets[1:].repeat(np.diff(cell_offsets)) - partner_starts
        for chunk in slice_by_weight(counts, _PAIRS_AT_ONCE):
            a = rows[chunk].repeat(counts[chunk])
            b = concat_ranges(partner_starts[chunk], counts[chunk])
            min_size = np.minimum(size[a], size[b])
            max_size = np.maximum(size[a], size[b])
            is_candidate = (label[a] != label[b]) & (
                100 * min_size >= self.percent * max_size
            )
            a, b = a[is_candidate], b[is_candidate]
            estimates = sketches.estimated_similarity(
                sketches.hamming_distance(sketch[a], sketch[b])
            )
            is_similar = estimates >= self.screening.least_estimate
            a, b = a[is_similar], b[is_similar]
            # Deduplicate across bands: emit each pair only for its first matching band.
            is_first_shared_band = (bands[a] == bands[b]).argmax(axis=1) == band[a]
            yield a[is_first_shared_band], b[is_first_shared_band]

    def confirm(self, batches: Batches) -> Batches:
        """Verify unconnected candidate pairs on full shingle sets and emit node-to-root edges."""
        for batch in rebatch_by_group(
            rebatch_by_text_size(batches, limit=_TEXT_BYTES_AT_ONCE), _CELL_KEYS
        ):
            shingles = sketches.shingle_sets(batch["text"], self.width)
            nodes, labels = (
                batch[name].to_numpy().tolist() for name in ("node", "label")
            )
            partners = batch["partners"].to_numpy(zero_copy_only=False)
            parents: dict[int, int] = {}
            for start, end in pairwise(
                run_offsets(*(batch[key].to_numpy() for key in _CELL_KEYS))
            ):
                row_by_node = dict(zip(nodes[start:end], range(start, end)))
                for row in range(start, end):
                    for other_row in map(row_by_node.get, partners[row].tolist()):
                        a = _find_root(parents, labels[row])
                        b = _find_root(parents, labels[other_row])
                        if a != b and sketches.are_similar(
                            shingles[row], shingles[other_row], self.percent
                        ):
                            parents[max(a, b)] = min(a, b)
            if parents:
                roots = [_find_root(parents, label) for label in parents]
                yield pa.record_batch({"node": list(parents), "linked": roots})


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets, keeping the lowest band among identical buckets."""
    members = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = (
        members.groupBy("bucket", "band")
        .agg(
            count("*").alias("size"),
            F.min("node").alias("pivot"),
            bit_xor(xxhash64("node")).alias("membership"),
        )
        .filter(col("size") > 1)
        .groupBy("size", "pivot", "membership")
        .agg(F.min("band").alias("band"), min_by("bucket", "band").alias("bucket"))
    )
    return materialize(
        skew_join(members, buckets.drop("membership"), ["bucket", "band"])
    )


def _mark_pivot_probes(members: DataFrame, small_bucket: int) -> DataFrame:
    """Mark every node in a small bucket as a probe, but only the pivot in a large bucket."""
    is_small = col("size") <= small_bucket
    return members.withColumns(
        {
            "label": col("node"),
            "is_probe": is_small | (col("node") == col("pivot")),
            "probes": when(is_small, col("size")).otherwise(1),
        }
    )


def _mark_unlinked_probes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Mark nodes as probes, except for each bucket's largest already-connected cluster."""
    min_neighbours = edges.groupBy("node").agg(F.min("linked").alias("linked"))
    labelled = members.join(min_neighbours, "node", "left").withColumn(
        "label", coalesce("linked", "node")
    )
    largest_clusters = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "label")).alias("largest"))
    )
    return (
        skew_join(labelled, largest_clusters, ["bucket"])
        .withColumn("is_probe", col("label") != col("largest.label"))
        .withColumn("probes", col("size") - col("largest.count"))
        .filter(col("probes") > 0)
    )


def _assign_cells(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Hash probes and non-probes into separate tiles and replicate each tile to its cells."""
    n_probe_tiles = ceil(col("probes") / tile_nodes)
    n_other_tiles = ceil((col("size") - col("probes")) / tile_nodes)
    node_hash = xxhash64("node")
    tile = when(col("is_probe"), pmod(node_hash, n_probe_tiles)).otherwise(
        n_probe_tiles + pmod(node_hash, greatest(n_other_tiles, lit(1)))
    )
    n_paired_tiles = n_probe_tiles + when(col("is_probe"), n_other_tiles).otherwise(0)
    return (
        members.withColumn("tile", tile)
        .withColumn("met", explode(sequence(lit(0).cast("long"), n_paired_tiles - 1)))
        .withColumns(
            {"low_tile": least("tile", "met"), "high_tile": greatest("tile", "met")}
        )
        .select(
            *_CELL_KEYS,
            "tile",
            "band",
            "node",
            "label",
            ROW_KEY,
            "n_shingles",
            "bands",
            "sketch",
        )
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "tile", "node")
    )


def _verify_candidate_pairs(
    cells: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    candidates = materialize(map_batches(cells, matcher.screen, _CANDIDATE_SCHEMA))
    if candidates.isEmpty():
        return candidates.select("node", col("node").alias("linked"))
    candidate_texts = join_on_row_key(texts, candidates.select(ROW_KEY), "semi")
    with_texts = skew_join(
        candidates, candidate_texts.dropDuplicates([ROW_KEY]), [ROW_KEY]
    )
    by_cell = with_texts.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, "node"
    )
    return materialize(map_batches(by_cell, matcher.confirm, "node long, linked long"))


def _row_sort_key() -> Column:
    """Return a key that sorts by document id, nulls last, breaking ties by input order."""
    doc_id = col(f"{ROW_KEY}.doc_id")
    return struct(doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), "node")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    small_bucket: int = SMALL_BUCKET_THRESHOLD,
    tile_nodes: int = NODES_PER_TILE,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. Every edge is verified on the full
    shingle sets. LSH banding and sketch filtering each have a false-negative rate below 1 in
    100,000 at the threshold, and a much lower rate for more similar pairs.

    Bucket size is not capped. In buckets with more than ``small_bucket`` nodes, the first pass
    compares nodes only with the pivot (the first node), which connects a large cluster of near
    duplicates in linear time. A second pass compares each node outside the largest cluster with
    all other nodes in the bucket.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's
    smallest id), ``kept`` and ``row_key``. Exactly one row per cluster is kept, even among
    duplicate rows. A row with a null id is kept only if its cluster has no non-null id. Null texts
    and texts without words never match. Other columns are ignored. Empty input returns no rows.
    """
    matcher = _SimilarityMatcher(
        shingle_words, percent, sketches.Screening.for_similarity(percent)
    )
    texts = documents.select(row_key(), text_or_empty())
    sketched = map_batches(texts, matcher.sketch, _SKETCH_SCHEMA)
    doc_sketches = materialize(
        sketched.withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(
        doc_sketches.filter(col("n_shingles") > 0)
        .groupBy(col("digest").alias("set"))
        .agg(min_by(struct("*"), _row_sort_key()).alias("first"))
        .select("first.*")
    )

    def find_edges(marked_members: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(
            _assign_cells(marked_members.join(nodes, "node"), tile_nodes),
            texts,
            matcher,
        )

    members = _find_candidate_buckets(nodes)
    edges = find_edges(_mark_pivot_probes(members, small_bucket))
    large_bucket_members = members.filter(col("size") > small_bucket)
    if not large_bucket_members.isEmpty():
        edges = edges.union(
            find_edges(_mark_unlinked_probes(large_bucket_members, edges))
        )

    components = connected_components(edges, "node", "linked").join(
        nodes.select("node", "digest", ROW_KEY), "node"
    )
    canonical_by_component = components.groupBy("component").agg(
        F.min(_row_sort_key()).alias("leader")
    )
    canonical_by_digest = (
        skew_join(components, canonical_by_component, ["component"])
        .select("digest", "leader")
        .union(nodes.select("digest", _row_sort_key()))
        .groupBy("digest")
        .agg(F.min("leader").alias("leader"))
    )
    canonical_key = coalesce("leader", _row_sort_key())
    return skew_join(doc_sketches, canonical_by_digest, ["digest"], "left").select(
        f"{ROW_KEY}.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key["node"] == col("node")).alias("kept"),
        ROW_KEY,
    )


def drop_near_duplicates(documents: DataFrame, **settings: int) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, preserving all input columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, **settings))
