"""Near-duplicate detection with SimHash (Charikar, 2002), using a self-join on a binary trie.

Fingerprints are deduplicated first, so exact duplicates share one leaf. Spark then partitions the trie
into subtries that each fit in a task. Two fingerprints within Hamming distance d match exactly on at
least one of any d + 1 disjoint bit groups, so an oversized node is replicated d + 1 times, and each
replica is partitioned by exact match on a different group. This repeats until no oversized nodes
remain. Each task traverses the node pairs of its subtries (see ``hamming_trie``) and emits a spanning
forest of the matches rather than all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from legwork.llm.blocks import map_blocks, map_partitions, run_start_mask
from legwork.llm.corpus import filter_by_keep_flags, select_id_and_text, text_key
from legwork.llm.hamming_trie import (
    BITS,
    find_pairs_within_distance,
    label_connected_components,
)
from legwork.operators.graphs import symmetrize_edges, connected_components
from legwork.operators.joins import broadcast_if_small, skew_join
from legwork.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SUBTRIE_LEAVES = 2048
SHINGLES_PER_BATCH = 65_535


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (doc_id, text_key, fingerprint) for every row. The 64-bit fingerprint is stored as a signed long."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        packed = b"".join(
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        )
        return [batch["doc_id"], batch["text_key"], np.frombuffer(packed, np.int64)]

    texts = select_id_and_text(docs).select(
        "doc_id", text_key().alias("text_key"), F.col("text").cast("binary")
    )
    return map_blocks(texts, hash_batch, "doc_id long, text_key long, fingerprint long")


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash: the bits set in over half of the text's XXH64 shingle hashes, including repeats.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as one shingle, and a text with no words has an all-zero fingerprint.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def flag_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_leaves: int = SUBTRIE_LEAVES,
) -> DataFrame:
    """Return (doc_id, text_key, fingerprint, component_id, kept) for every row of ``docs``.

    Rows are connected when their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest doc_id in the connected component. Exactly one row with that id is flagged ``kept``,
    even if the row is duplicated. Null text is treated as empty, and its fingerprint 0 is matched like
    any other. ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    # Materialize so that row numbers stay stable across task retries.
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    clusters = cluster_fingerprints(fingerprints, max_distance, max_subtrie_leaves)
    labelled = skew_join(fingerprints, clusters, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    labelled = materialize(labelled)

    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "row_no")
    representatives = labelled.groupBy("label").agg(F.min(sort_key).alias("keeper"))
    return skew_join(labelled, representatives, "label").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper.row_no") == F.col("row_no")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_near_duplicates`` marks as kept, preserving all columns."""
    return filter_by_keep_flags(
        docs, flag_near_duplicates(docs, shingle_words, max_distance)
    )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_leaves: int = SUBTRIE_LEAVES,
) -> DataFrame:
    """Return (fingerprint, label) for each fingerprint that matches another, with one label per connected component."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    subtries = _partition_into_subtries(
        df.select("fingerprint").distinct(), max_distance, max_subtrie_leaves
    )
    sorted_subtries = subtries.repartition("read", "path").sortWithinPartitions(
        "read", "path"
    )
    spanning_edges = map_partitions(
        sorted_subtries,
        lambda batches: _find_spanning_edges(batches, max_distance),
        "leaf long, root long",
    )
    edges = symmetrize_edges(spanning_edges.distinct().withColumn("weight", F.lit(1)))
    return connected_components(edges).select(
        F.col("node").alias("fingerprint"), "label"
    )


def _partition_into_subtries(
    leaves: DataFrame, max_distance: int, max_subtrie_leaves: int
) -> DataFrame:
    """Assign fingerprints to subtries, returning (read, path, fingerprint).

    A subtrie is keyed by ``read``, the mask of the bits consumed above it, and ``path``, the values of those bits.
    """

    def split_nodes(batch: pa.RecordBatch) -> list:
        masks, mask_indices = np.unique(batch["agreed"].to_numpy(), return_inverse=True)
        child_masks = np.array(
            [_extend_masks(mask, max_distance + 1) for mask in masks.view(np.uint64)]
        )[mask_indices]
        return [
            child_masks.ravel().view(np.int64),
            np.repeat(batch["fingerprint"].to_numpy(), max_distance + 1),
        ]

    path = F.col("fingerprint").bitwiseAND(F.col("read"))
    # Bits that are identical across a node's leaves cannot split it, so treat them as consumed.
    constant_bits = F.bitwise_not(
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    ).alias("agreed")
    # If at most max_distance bits vary, all leaves of a node match each other and it can't be split further.
    needs_split = (F.col("n_leaves") > max_subtrie_leaves) & (
        BITS - F.bit_count("agreed") > max_distance
    )
    level = leaves.withColumn("read", F.lit(0).cast("long"))
    completed_levels = []
    while True:
        level = level.withColumn("path", path)
        nodes = level.groupBy("read", "path").agg(
            F.count("*").alias("n_leaves"), constant_bits
        )
        oversized = materialize(nodes.filter(needs_split))
        n_oversized = oversized.count()
        if not n_oversized:
            return reduce(DataFrame.unionByName, completed_levels, level)
        oversized = broadcast_if_small(oversized, n_oversized)
        completed_levels.append(
            skew_join(level, oversized, ["read", "path"], "left_anti")
        )
        children = map_blocks(
            skew_join(level, oversized, ["read", "path"]),
            split_nodes,
            "read long, fingerprint long",
        )
        # Deduplicate, since different oversized nodes can produce the same child.
        level = materialize(children if n_oversized == 1 else children.distinct())


def _extend_masks(mask: np.uint64, n_groups: int) -> list[np.uint64]:
    """Split the unset bits of ``mask`` into ``n_groups`` disjoint groups and return ``mask`` ORed with each."""
    bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    return [
        mask | group.sum() for group in np.array_split(bits[bits & mask == 0], n_groups)
    ]


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[list]:
    """Yield edges from each leaf to the first leaf of its connected component within the subtrie."""
    for masks, paths, leaves in _rebatch_by_subtrie(batches):
        is_subtrie_start = run_start_mask(masks, paths)
        leaves = leaves[np.lexsort((leaves.view(np.uint64), is_subtrie_start.cumsum()))]
        # A subtrie reached at several depths contains duplicate leaves.
        is_first_occurrence = is_subtrie_start | run_start_mask(leaves)
        leaves = leaves[is_first_occurrence]
        subtrie_offsets = np.flatnonzero(
            np.append(is_subtrie_start[is_first_occurrence], True)
        )
        component_roots = leaves[
            label_connected_components(
                len(leaves),
                find_pairs_within_distance(
                    leaves.view(np.uint64), subtrie_offsets, max_distance
                ),
            )
        ]
        yield [
            leaves[leaves != component_roots],
            component_roots[leaves != component_roots],
        ]


def _rebatch_by_subtrie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows as (read, path, fingerprint) arrays, carrying each batch's last subtrie into the next."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in ("read", "path", "fingerprint")],
            ]
        )
        last_start = np.flatnonzero(run_start_mask(rows[0], rows[1]))[-1]
        carryover = rows[:, last_start:]
        yield rows[:, :last_start]
    yield carryover
