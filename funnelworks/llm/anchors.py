"""Anchors (minimizers): fingerprints always shared by identical byte windows, and usually by adjacent ones.

A window's anchor is the minimum hash of its fixed-length substrings, as in winnowing (Schleimer,
Wilkerson and Aiken, 2003).
"""

import numpy as np
import pyarrow as pa

from funnelworks.llm.arrays import Ragged, mix64, make_struct_array, is_run_start

RUNS_SCHEMA = "array<struct<start: int, stop: int, anchor: bigint, n_places: int>>"

# Periodic text has the same anchor throughout, so runs are split after roughly this many windows.
MAX_RUN_LENGTH = 256

# Number of windows hashed per block, chosen so the arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)
_MULTIPLIERS = mix64(np.arange(1, 65)) | np.uint64(1)


def compute_anchor_runs(texts: Ragged, width: int, anchor_bytes: int) -> pa.Array:
    """Group each text's consecutive ``width``-byte windows with the same anchor into runs (``RUNS_SCHEMA``).

    A run contains the windows starting in ``[start, stop)``. ``n_places`` is the number of anchor
    positions in the run, so a run can contain identical windows only if ``n_places`` exceeds 1.
    """
    change_points, anchors = _find_anchor_changes(texts.values, width, anchor_bytes)
    row_starts = texts.offsets[:-1]
    row_stops = texts.offsets[1:] - width + 1
    starts = np.sort(np.append(change_points, row_starts[row_starts < row_stops]))
    starts = starts[is_run_start(starts)]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    starts, rows = (column[starts < row_stops[rows]] for column in (starts, rows))
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    run_offsets = np.flatnonzero(
        is_run_start(rows, anchors, (starts - row_starts[rows]) // MAX_RUN_LENGTH)
    )
    n_positions, starts, rows = (
        np.diff(run_offsets, append=len(starts)),
        starts[run_offsets],
        rows[run_offsets],
    )
    stops = np.minimum(np.append(starts[1:], len(texts.values)), row_stops[rows])
    runs = make_struct_array(
        start=(starts - row_starts[rows]).astype(np.int32),
        stop=(stops - row_starts[rows]).astype(np.int32),
        anchor=anchors[run_offsets].view(np.int64),
        n_places=n_positions.astype(np.int32),
    )
    return Ragged.from_rows(starts, rows, len(texts)).to_list(runs)


def _find_anchor_changes(
    data: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor position differs from the previous window's."""
    block_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for block_start in range(0, len(data) - width + 1, _BLOCK_SIZE):
        hashes = _hash_substrings(
            data[block_start : block_start + _BLOCK_SIZE + width - 1], anchor_bytes
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(width - anchor_bytes + 1):
            packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        window_starts = np.flatnonzero(is_run_start(packed_keys))
        positions = (packed_keys[window_starts] & _POSITION_MASK).astype(np.int64)
        block_results.append(
            (block_start + window_starts, block_start + positions, hashes[positions])
        )
    window_starts, positions, anchors = map(np.concatenate, zip(*block_results))
    position_changed = is_run_start(positions)
    return window_starts[position_changed], anchors[position_changed]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step, multiplier in zip(_doubling_steps(length), _MULTIPLIERS):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes * _MULTIPLIERS[-1]


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts for combining an array with itself until each element spans ``length`` inputs."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]
