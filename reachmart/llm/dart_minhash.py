"""DartMinHash signatures for sparse weighted sets (Christiani, 2020).

Each element has a weight-rank plane of pseudorandom points ("darts"), drawn from a hash-seeded Poisson
process with unit density. A dart hits a set if it lies below the weight of its element. Each dart is also
hashed to one signature coordinate, which keeps the lowest-ranked hit. Two sets then match in a coordinate
with probability equal to their weighted Jaccard similarity, independently of the other coordinates.

For k coordinates, only the first k log k darts are generated, so the cost is O(k log k + set size)
rather than the product of the two.
"""

import math
from collections.abc import Iterator

import numpy as np

from reachmart.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slices_by_weight,
)

# CDF of the number of darts per unit area (Poisson with mean 1), scaled to the uint64 range.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(count) for count in range(15)]) * 2**64
).astype(np.uint64)
_DARTS_PER_BATCH = 2**18


def dart_minhash(
    sizes: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of 64-bit dart fingerprints per set, with all zeros for an empty set.

    The sets are concatenated: set ``i`` has ``sizes[i]`` distinct 64-bit ``elements`` with positive ``weights``.
    """
    num_darts = math.ceil(num_hashes * (math.log(num_hashes) + 2))
    offsets = lengths_to_offsets(sizes)
    signatures = np.zeros((len(sizes), num_hashes), np.uint64)
    for batch in slices_by_weight(sizes + num_darts, _DARTS_PER_BATCH):
        element_slice = slice(offsets[batch.start], offsets[batch.stop])
        _fill_signatures(
            signatures[batch],
            lengths_to_segment_ids(sizes[batch]),
            mix64(elements[element_slice]),
            weights[element_slice],
            num_darts,
        )
    return signatures


def _fill_signatures(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_darts: int,
) -> None:
    """Fill signatures in place from about ``num_darts`` darts per set, doubling it for sets with empty coordinates."""
    num_hashes = signatures.shape[1]
    total_weights = np.bincount(set_ids, weights)
    while len(set_ids):
        element_ids, ranks, fingerprints = map(
            np.concatenate,
            zip(
                *_generate_darts(elements, weights, num_darts / total_weights[set_ids])
            ),
        )
        buckets = set_ids[element_ids] * num_hashes + (
            (fingerprints >> 32) * num_hashes >> 32
        ).view(np.int64)
        min_ranks = np.full(signatures.size, np.inf)
        np.minimum.at(min_ranks, buckets, ranks)
        is_min_rank = ranks == min_ranks[buckets]
        signatures.put(buckets[is_min_rank], fingerprints[is_min_rank])
        needs_retry = np.isinf(min_ranks).reshape(signatures.shape).any(axis=1)[set_ids]
        set_ids = set_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        num_darts = 2 * num_darts


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element indices, ranks and fingerprints of the darts within each element's weight and maximum rank.

    Both axes are split at 1, 3, 7, 15, ... into regions. Each region is divided into unit-area cells, shaped so
    that few cells are needed for both large and small weights.
    """
    for width, weight_indices in _dyadic_intervals(weights):
        for height, rank_indices in _dyadic_intervals(max_ranks[weight_indices]):
            active = weight_indices[rank_indices]
            aspect_ratio = width / height
            x_limits = np.minimum(
                (weights[active] - (width - 1)) / aspect_ratio, height
            )
            y_limits = np.minimum(
                (max_ranks[active] - (height - 1)) * aspect_ratio, width
            )

            column_counts = np.ceil(x_limits).astype(np.int64)
            active_ids = lengths_to_segment_ids(column_counts)
            columns = expand_ranges(0, column_counts)
            row_counts = np.ceil(y_limits).astype(np.int64)[active_ids]
            active_ids = np.repeat(active_ids, row_counts)
            columns = np.repeat(columns, row_counts)
            rows = expand_ranges(0, row_counts)
            cell_keys = (
                (rows * height + columns) << 12
                | width.bit_length() << 6
                | height.bit_length()
            )
            cell_hashes = mix64(
                elements[active][active_ids] + cell_keys.view(np.uint64) * GOLDEN_GAMMA
            )

            dart_counts = np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_hashes)
            cell_ids = lengths_to_segment_ids(dart_counts)
            dart_hashes = mix64(
                cell_hashes[cell_ids] + expand_ranges(0, dart_counts).view(np.uint64)
            )
            active_ids = active_ids[cell_ids]
            x = columns[cell_ids] + (dart_hashes >> 32) / 2**32
            y = rows[cell_ids] + (dart_hashes & 0xFFFFFFFF) / 2**32
            hits = np.flatnonzero(
                (x < x_limits[active_ids]) & (y < y_limits[active_ids])
            )
            yield active[active_ids[hits]], height - 1 + y[hits] / aspect_ratio, mix64(
                dart_hashes[hits]
            )


def _dyadic_intervals(upper_bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the size of each interval [0, 1), [1, 3), [3, 7), ... and the indices of the bounds that extend into it."""
    size, indices = 1, np.arange(len(upper_bounds))
    while len(indices):
        yield size, indices
        size *= 2
        indices = indices[upper_bounds[indices] > size - 1]
