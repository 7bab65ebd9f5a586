"""Hamming distance self-join on a binary trie, for the subtries assigned to one task.

The trie is implicit: a node is a range of sorted fingerprints that share a bit prefix, and its
children are the subranges whose next bit is 0 and 1.
"""

from collections.abc import Iterator

import numpy as np

from legwork.llm.blocks import lengths_to_offsets

BITS = 64
# Node pairs are expanded depth-first in batches of at most this size to bound memory on dense tries.
PAIRS_PER_BATCH = 50_000


def find_pairs_within_distance(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of all pairs in the same subtrie within Hamming distance ``max_distance``, as (2, n) arrays.

    Subtrie i is ``fingerprints[offsets[i]:offsets[i + 1]]``, sorted and deduplicated. Node pairs are
    traversed level by level, accumulating their prefix distance, and pruned once it exceeds the limit.
    """
    zeros_before = [
        lengths_to_offsets((fingerprints >> np.uint64(bit)) & 1 == 0).astype(np.int32)
        for bit in range(BITS)
    ]
    low, high = offsets[:-1], offsets[1:]
    stack = [
        (
            BITS - 1,
            np.stack([low, high, low, high, np.zeros_like(low)]).astype(np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_BATCH:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        pairs = _expand_child_pairs(pairs, zeros_before[bit], max_distance)
        # When both nodes contain a single fingerprint, compare them directly instead of descending further.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = leaf_pairs = pairs[[0, 2]][:, is_leaf_pair]
        distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        yield leaf_pairs[:, (left != right) & (distance <= max_distance)]
        if not is_leaf_pair.all():
            stack.append((bit - 1, pairs[:, ~is_leaf_pair]))


def label_connected_components(
    n_nodes: int, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Label each of the ``n_nodes`` nodes with the smallest node index in its connected component."""
    parent = np.arange(n_nodes)
    for edges in edge_batches:
        while (edges := parent[edges[:, parent[edges[0]] != parent[edges[1]]]]).size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
    return parent


def _expand_child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand node pairs by one level. Each column holds both nodes' (low, high) ranges and their prefix distance."""
    low_a, high_a, low_b, high_b, distance = pairs
    middle_a = low_a + zeros_before[high_a] - zeros_before[low_a]
    middle_b = low_b + zeros_before[high_b] - zeros_before[low_b]
    children = np.hstack(
        [
            (low_a, middle_a, low_b, middle_b, distance),
            (middle_a, high_a, middle_b, high_b, distance),
            (low_a, middle_a, middle_b, high_b, distance + 1),
            (middle_a, high_a, low_b, middle_b, distance + 1),
        ]
    )
    low_a, high_a, low_b, high_b, distance = children
    # A node paired with itself produces its children in both orders; keep only one.
    return children[
        :,
        (distance <= max_distance)
        & (low_a < high_a)
        & (low_b < high_b)
        & (low_a <= low_b),
    ]
