"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64
fingerprints in block ``b``, one per *lane*. Comparing a probe with a block takes a few bitwise
operations per plane, which update 64 counters in parallel.
"""

from collections.abc import Iterator

import numpy as np

from starloom.llm.arrays import batch_by_size, expand_ranges

_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 1 << 14


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all pairs ``i < j < stops[i]`` within the Hamming ``radius``."""
    planes = _to_bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(len(fingerprints)) + 1 < stops)
    first_blocks = (probes + 1) // _LANES
    block_counts = (stops[probes] - 1) // _LANES + 1 - first_blocks
    for batch in batch_by_size(block_counts, _COMPARISONS_PER_BATCH):
        range_indices, blocks = expand_ranges(first_blocks[batch], block_counts[batch])
        rows = probes[batch][range_indices]
        offsets = blocks * _LANES
        lanes = _lane_mask_from(rows + 1 - offsets) & ~_lane_mask_from(
            stops[rows] - offsets
        )
        matches, lanes = _filter_within_radius(
            planes, fingerprints[rows], blocks, lanes, radius
        )
        hits, lane = np.nonzero(to_bit_matrix(lanes))
        yield rows[matches[hits]], offsets[matches[hits]] + lane


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack 64-bit words into a bit matrix with one row per word, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = to_bit_matrix(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES_MASK << first_lane.clip(0, _LANES - 1).astype(np.uint64)
    return np.where(first_lane < _LANES, shifted, np.uint64(0))


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes; return match indices and lane masks.

    The counters are initialized to overflow at distance ``radius + 1``, which masks out the
    lane. A comparison exits early once it has no active lanes.
    """
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counter_bits = [
        np.full_like(lanes, _ALL_LANES_MASK * (initial_count >> bit & 1))
        for bit in range(width)
    ]
    candidates = np.arange(len(lanes))

    def xor_plane(plane: int) -> np.ndarray:
        return planes[plane][blocks] ^ -((probes >> np.uint64(plane)) & np.uint64(1))

    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            counter_bits[0], carry = _carry_save_add(
                counter_bits[0], xor_plane(plane), xor_plane(plane + 1)
            )
            for bit in range(1, width):
                counter_bits[bit], carry = (
                    counter_bits[bit] ^ carry,
                    counter_bits[bit] & carry,
                )
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        candidates, probes, blocks, lanes, *counter_bits = (
            column[active]
            for column in (candidates, probes, blocks, lanes, *counter_bits)
        )
    return candidates, lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add three bits in each lane, returning the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
