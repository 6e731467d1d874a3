"""Hamming distance self-join of 64-bit fingerprints using binary tries.

A sorted array forms an implicit trie: each node is a range of values with a common prefix, split into children
where the next bit changes from 0 to 1. Node pairs are traversed one level at a time. Taking different branches
adds one to a pair's distance, and the pair is pruned with its subtrees once it exceeds the maximum distance.
"""

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np

from bandfunnel.llm import arrays

# Traverse depth-first in batches of this many pairs to bound memory usage.
_PAIRS_PER_STEP = 1 << 14


def find_close_pairs(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for values in the same group that differ in at most ``max_distance`` bits.

    Args:
        values: Unsigned 64-bit values, sorted and distinct within each group.
        offsets: Start offset of each group, followed by the end offset of the last group.
    """

    @cache
    def cumulative_zeros(bit: int) -> np.ndarray:
        return arrays.lengths_to_offsets(~values >> bit & 1).astype(np.int32)

    def split_nodes(
        start: np.ndarray, end: np.ndarray, bit: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = start + cumulative_zeros(bit)[end] - cumulative_zeros(bit)[start]
        return [(start, split), (split, end)]

    roots = [offsets[:-1], offsets[1:]]
    stack = [(63, np.array([*roots, *roots, np.zeros_like(offsets[1:])], np.int32))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack.append((bit, pairs[:, _PAIRS_PER_STEP:]))
            pairs = pairs[:, :_PAIRS_PER_STEP]

        # When both nodes hold a single value, compute the Hamming distance directly instead of descending further.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_idx = pairs[0, is_leaf_pair]
        right_idx = pairs[2, is_leaf_pair]
        is_close = (left_idx < right_idx) & (
            np.bitwise_count(values[left_idx] ^ values[right_idx]) <= max_distance
        )
        yield left_idx[is_close], right_idx[is_close]
        if is_leaf_pair.all():
            continue

        *bounds, distance = pairs[:, ~is_leaf_pair]
        left, right = split_nodes(*bounds[:2], bit), split_nodes(*bounds[2:], bit)
        children = np.hstack(
            [
                [*left[a], *right[b], distance + (a != b)]
                for a, b in product((0, 1), repeat=2)
            ]
        )
        keep = (
            (children[4] <= max_distance)
            & (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
        )
        stack.append((bit - 1, children[:, keep]))


def find_component_roots(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Map each index to the lowest one in its connected component, streaming edges from :func:`find_close_pairs`."""
    roots = np.arange(len(values))
    for left_idx, right_idx in find_close_pairs(values, offsets, max_distance):
        while (unmerged := roots[left_idx] != roots[right_idx]).any():
            left_idx = roots[left_idx[unmerged]]
            right_idx = roots[right_idx[unmerged]]
            np.minimum.at(
                roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
            )
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
