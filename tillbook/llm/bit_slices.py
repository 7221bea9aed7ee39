"""Bit-sliced Hamming distance search, comparing a 64-bit fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into bit planes: plane ``p`` is one word holding bit
``p`` of every fingerprint. The 64 Hamming distances accumulate in parallel in a few words of
carry-save counters, and a block is pruned as soon as all of them exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from tillbook.llm import arrays

LANES = 64
_COUNTER_BITS = 3
MAX_RADIUS = 2**_COUNTER_BITS - 1

_PLANES_PER_STEP = 2**_COUNTER_BITS
_BLOCKS_PER_BATCH = 1 << 14
_ALL_LANES_MASK = ~np.uint64(0)
_LOW_LANE_MASKS = np.array(
    [(1 << num_lanes) - 1 for num_lanes in range(LANES + 1)], np.uint64
)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into a zero-padded array of words indexed by plane and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = _unpack_bits(padded).reshape(-1, LANES, 64).transpose(2, 0, 1)
    packed = np.packbits(np.ascontiguousarray(transposed), axis=2, bitorder="little")
    return packed.view("<u8")[:, :, 0]


def iter_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all matching pairs within each segment, in batches of bounded size.

    A pair matches if it differs in at most ``radius`` bits. Each fingerprint is compared with the
    blocks covering the rest of its segment, so many short segments are processed in one pass.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    segment_ends = np.repeat(offsets[1:], np.diff(offsets))
    first_blocks = (indices + 1) // LANES
    block_counts = np.where(
        indices + 1 < segment_ends, (segment_ends - 1) // LANES - first_blocks + 1, 0
    )
    for batch in arrays.iter_weighted_slices(block_counts, _BLOCKS_PER_BATCH):
        probe_indices = np.repeat(indices[batch], block_counts[batch])
        blocks = arrays.concat_ranges(first_blocks[batch], block_counts[batch])
        skip_mask, end_mask = (
            _LOW_LANE_MASKS[np.clip(end - blocks * LANES, 0, LANES)]
            for end in (probe_indices + 1, segment_ends[probe_indices])
        )
        rows, match_masks = _filter_within_radius(
            planes, fingerprints[probe_indices], blocks, end_mask & ~skip_mask, radius
        )
        hits, lanes = np.nonzero(_unpack_bits(match_masks))
        yield probe_indices[rows[hits]], blocks[rows[hits]] * LANES + lanes


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block comparisons that have a match.

    Only lanes set in ``lane_masks`` are considered. The counters start at ``MAX_RADIUS - radius``,
    so an overflow means the distance exceeds the radius.
    """
    rows = np.arange(len(probes))
    bias = MAX_RADIUS - radius
    counters = [
        np.full_like(lane_masks, _ALL_LANES_MASK if bias >> bit & 1 else 0)
        for bit in range(_COUNTER_BITS)
    ]
    for first_plane in range(0, 64, _PLANES_PER_STEP):
        carries = [
            planes[plane][blocks]
            ^ (probes >> np.uint64(plane) & np.uint64(1)) * _ALL_LANES_MASK
            for plane in range(first_plane, first_plane + _PLANES_PER_STEP)
        ]
        for bit in range(_COUNTER_BITS):
            addends, carries = carries, []
            for left, right in zip(addends[::2], addends[1::2]):
                half_sum = left ^ right
                carries.append(left & right | half_sum & counters[bit])
                counters[bit] = counters[bit] ^ half_sum
        lane_masks = lane_masks & ~carries[0]
        active = np.flatnonzero(lane_masks)
        rows, probes, blocks, lane_masks = (
            rows[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = [counter[active] for counter in counters]
    return rows, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
