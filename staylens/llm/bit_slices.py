"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are stored transposed: plane ``b`` of a block is one word that holds bit ``b`` of 64
fingerprints. One XOR then compares a query with 64 candidates, and their distances accumulate in bitwise
carry-save counters. A block is pruned once all of its candidates are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LANES = 64
_ONE = np.uint64(1)
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(_LANES + 1)], np.uint64)
_COMPARISON_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def find_component_roots(
    fingerprints: np.ndarray, cells: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, linking those within ``radius`` bits.

    ``cells`` must be sorted, and only fingerprints in the same cell are compared. Edges are merged as they
    are found, so a densely connected cell takes no more memory than a sparse one.
    """
    roots = np.arange(len(fingerprints))
    planes = _to_bit_planes(fingerprints)
    for queries, blocks, lane_masks in _iter_comparison_batches(cells):
        matched_indices, lane_masks = _filter_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        match_rows, match_lanes = _unpack_bits(lane_masks).nonzero()
        _merge(
            roots,
            queries[matched_indices][match_rows],
            blocks[matched_indices][match_rows] * _LANES + match_lanes,
        )
    return roots


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into an array of 64-bit words indexed by ``[bit, block]``."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    ).reshape(-1, _LANES, 64)
    packed = np.packbits(blocks.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def _iter_comparison_batches(
    cells: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, with the blocks and lane masks covering the later members of their cells."""
    starts = np.arange(1, len(cells) + 1)
    ends = cells.searchsorted(cells, "right")
    block_counts = np.where(
        ends > starts, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    offsets = block_counts.cumsum() - block_counts
    for batch in np.split(
        np.arange(len(cells)),
        np.diff(offsets // _COMPARISON_BATCH_SIZE).nonzero()[0] + 1,
    ):
        queries = batch.repeat(block_counts[batch])
        blocks = (
            starts[queries] // _LANES
            + np.arange(len(queries))
            - (offsets[queries] - offsets[batch[0]])
        )
        low, high = (
            (bound[queries] - blocks * _LANES).clip(0, _LANES)
            for bound in (starts, ends)
        )
        yield queries, blocks, _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with a candidate within ``radius``, and the masks of their matching lanes."""
    # Bias the counters so that the top digit overflows as soon as the distance exceeds the radius.
    num_digits = max(radius.bit_length(), 1)
    bias = (1 << num_digits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _LOW_LANE_MASKS[_LANES * (bias >> digit & 1)])
        for digit in range(num_digits)
    ]
    indices = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[pos][blocks] ^ -(queries >> np.uint64(pos) & _ONE)
            for pos in (bit, bit + 1)
        )
        partial_sum = counters[0] ^ first_diff
        counters[0], carry = partial_sum ^ second_diff, (counters[0] & first_diff) | (
            partial_sum & second_diff
        )
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = lane_masks.nonzero()[0]
            indices, queries, blocks, lane_masks, *counters = (
                values[active]
                for values in (indices, queries, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    return indices, lane_masks


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``(left, right)`` edge in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
