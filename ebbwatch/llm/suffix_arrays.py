"""NumPy routines for substring deduplication: text segmentation and per-task suffix sorting.

A *window* is a string of exactly ``min_length`` bytes. Its *anchor* is its minimizer, the shorter
substring with the smallest hash, so equal windows have equal anchors at equal offsets (Roberts et
al., 2004). A *segment* is a run of consecutive windows that share one anchor.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The golden ratio as a 32-bit multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POSITION_BITS = 31


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start, end and anchor position of each segment.

    Each window belongs to exactly one segment. Texts must be at least one window long, and
    ``anchor_length`` must be a power of two.
    """
    hashes = _mix_bits(data.astype(np.uint32) + 1)
    for level in range(anchor_length.bit_length() - 1):
        hashes = _mix_bits(
            hashes[: -(1 << level)] * _HASH_MULTIPLIER + hashes[1 << level :]
        )

    minimizers = hashes.astype(np.int64)
    minimizers <<= _POSITION_BITS
    minimizers |= np.arange(len(minimizers))
    width = 1
    candidate_count = min_length - anchor_length + 1
    while width < candidate_count:
        step = min(width, candidate_count - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_start_limits = offsets[1:] - min_length + 1
    anchor_changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    boundaries = np.sort(
        np.concatenate([anchor_changes, offsets[:-1], window_start_limits])
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_segment = (starts < stops) & (stops <= window_start_limits[text_indices])
    starts = starts[is_segment]
    ends = stops[is_segment] + min_length - 1
    return (
        text_indices[is_segment],
        starts,
        ends,
        minimizers[starts] & ((1 << _POSITION_BITS) - 1),
    )


def find_duplicate_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    min_length: int,
    keep_first: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of windows seen in an earlier segment.

    Segments must be in corpus order, with ``anchors`` relative to their starts. Unless
    ``keep_first`` is set, the earlier windows are reported too.
    """
    is_duplicate = np.zeros((anchors.max() + 1, len(anchors)), bool)
    for shift, suffix_array, lcp in _build_suffix_arrays(
        data, offsets, anchors, min_length
    ):
        matches_previous = lcp >= min_length
        has_match = matches_previous | np.roll(matches_previous, -1)
        if has_match.any():
            positions = suffix_array[has_match]
            lengths, sources = longest_previous_factors(
                positions, lcp[has_match], min_length
            )
            is_duplicate[shift, positions[lengths > 0]] = True
            if not keep_first:
                is_duplicate[shift, positions[sources[lengths > 0]]] = True
    segment_indices, shifts = np.nonzero(
        np.diff(is_duplicate.T, prepend=False, append=False)
    )
    segment_indices = segment_indices[::2]
    run_anchors = anchors[segment_indices]
    return (
        segment_indices,
        run_anchors - shifts[1::2] + 1,
        run_anchors - shifts[::2] + min_length,
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and suffix array index of each suffix's longest earlier match.

    ``lcp`` holds each entry's longest common prefix length with the previous entry, and 0 for the
    first. The match is with the previous or next smaller position in suffix order (Crochemore and
    Ilie, 2008). Lengths below ``min_length``, which must be positive, are returned as 0.
    """
    left_lengths, left = _previous_smaller(positions, lcp, min_length)
    right_lengths, right = _previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    right_lengths = right_lengths[::-1]
    right = len(positions) - 1 - right[::-1]
    sources = np.where(left_lengths >= right_lengths, left, right)
    return np.maximum(left_lengths, right_lengths), sources


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match length and index of each entry's previous smaller position.

    Uses vectorised binary lifting to skip blocks that contain no smaller position.
    """
    levels, min_position, min_lcp = [], positions, lcp
    while (min_lcp >= min_length).any():
        size = 1 << len(levels)
        levels.append(
            (size, np.where(min_lcp >= min_length, min_position, -1), min_lcp)
        )
        min_position = np.minimum(min_position, np.roll(min_position, size))
        min_lcp = np.minimum(min_lcp, np.roll(min_lcp, size))

    cursors = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    for size, min_position, min_lcp in reversed(levels):
        active = np.flatnonzero(min_position[cursors] > positions)
        match_lengths[active] = np.minimum(
            match_lengths[active], min_lcp[cursors[active]]
        )
        cursors[active] -= size
    return (
        np.where(
            (positions[cursors] < positions) & (match_lengths >= min_length),
            match_lengths,
            0,
        ),
        cursors,
    )


def _build_suffix_arrays(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, min_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(shift, suffix_array, lcp)`` for suffixes starting ``shift`` bytes before anchors.

    Only suffixes with the same shift can share a window. Shift 0 uses a comparison sort; each
    subsequent order is induced from the previous one by a stable sort on the preceding byte.
    """
    starts = offsets[:-1] + anchors
    lengths = offsets[1:] - starts
    padded = np.concatenate([data, np.zeros(min_length, np.uint8)])
    suffixes = sliding_window_view(padded, min_length + 1)[starts]
    suffixes[np.arange(min_length + 1) >= lengths[:, None]] = 0
    order = np.lexsort((lengths, suffixes.view(f"S{min_length + 1}").ravel()))
    mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
    mismatches[
        np.arange(len(mismatches)), np.minimum(lengths[order[1:]], lengths[order[:-1]])
    ] = True
    lcp_with_next = np.append(mismatches.argmax(axis=1), 0).astype(np.int32)

    for shift in range(anchors.max() + 1):
        yield shift, order, np.roll(lcp_with_next, 1)
        active = np.flatnonzero(anchors[order] > shift)
        preceding_bytes = data[starts[order[active]] - shift - 1]
        sort_indices = preceding_bytes.argsort(kind="stable")
        ranks = active[sort_indices]
        same_byte = np.diff(preceding_bytes[sort_indices], append=-1) == 0
        lcp_with_next = (np.minimum.reduceat(lcp_with_next, ranks) + 1) * same_byte
        order = order[ranks]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> 15
    return values
