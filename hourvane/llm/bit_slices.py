"""Bit-sliced Hamming search within buckets of 64-bit fingerprints, 64 comparisons per word.

Fingerprints are transposed into bit planes: word `w` of plane `p` holds bit `p` of the 64
fingerprints in block `w`, one per lane. A probe is compared with a whole block using one XOR per
plane, and the 64 distances are accumulated in parallel in carry-save counters.
"""

from collections.abc import Iterator

import numpy as np

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_COMPARISONS_PER_BATCH = 1 << 15
# Fingerprints in a bucket share runs of adjacent bits, so each sweep strides across the planes.
_SWEEPS = [range(offset, 64, 8) for offset in range(8)]


def find_spanning_edges(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the pairs within `radius`, at most one edge per fingerprint.

    `fingerprints` holds the concatenated buckets, and `bucket_sizes` holds their lengths.
    """
    roots = np.arange(len(fingerprints))
    for probes, matches in find_pairs_within_radius(
        fingerprints.view(np.uint64), bucket_sizes, radius
    ):
        _union_pairs(roots, probes, matches)
    has_edge = fingerprints != fingerprints[roots]
    return fingerprints[has_edge], fingerprints[roots[has_edge]]


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket index pairs i < j with Hamming distance at most `radius`."""
    planes = _to_bit_planes(fingerprints)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    batch_size = max(
        1, _COMPARISONS_PER_BATCH // (int(bucket_sizes.max(initial=0)) // LANES + 2)
    )
    for start in range(0, len(fingerprints), batch_size):
        positions = np.arange(start, min(start + batch_size, len(fingerprints)))
        probes, blocks, lane_masks = _get_candidate_lanes(positions, bucket_ends)
        probes, blocks, lane_masks = _filter_lanes_by_radius(
            planes, fingerprints, probes, blocks, lane_masks, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(lane_masks))
        yield probes[match_idx], blocks[match_idx] * LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _get_candidate_lanes(
    positions: np.ndarray, bucket_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each position with the blocks and lane masks covering later entries in its bucket."""
    positions = positions[positions + 1 < bucket_ends[positions]]
    first_block = (positions + 1) // LANES
    counts = (bucket_ends[positions] - 1) // LANES - first_block + 1
    probes = np.repeat(positions, counts)
    blocks = np.arange(len(probes)) + np.repeat(
        first_block - np.cumsum(counts) + counts, counts
    )
    skip_low = np.maximum(probes + 1 - blocks * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * LANES - bucket_ends[probes], 0).astype(
        np.uint64
    )
    return (
        probes,
        blocks,
        (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high),
    )


def _filter_lanes_by_radius(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, ...]:
    """Mask out lanes whose distance exceeds `radius`, pruning blocks with no active lanes early."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    num_bits = max(1, radius.bit_length())
    bias = (1 << num_bits) - 1 - radius
    counter = [
        np.full_like(lane_masks, _ALL_LANES_MASK if bias >> bit & 1 else 0)
        for bit in range(num_bits)
    ]
    for sweep in _SWEEPS:
        values = fingerprints[probes]
        diffs = [
            planes[plane, blocks] ^ ((values >> plane & 1) * _ALL_LANES_MASK)
            for plane in sweep
        ]
        for a, b in zip(diffs[::2], diffs[1::2]):
            partial_sum = a ^ b
            carry = (a & b) | (partial_sum & counter[0])
            counter[0] ^= partial_sum
            for bit in range(1, num_bits):
                counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        probes, blocks, lane_masks = probes[active], blocks[active], lane_masks[active]
        counter = [counter_plane[active] for counter_plane in counter]
    return probes, blocks, lane_masks


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
