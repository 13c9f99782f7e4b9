"""Depth-limited suffix array construction using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from funnelworks.llm.arrays import is_run_start, concat_ranges

_KEY_BYTES = 8


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They are placed at
    the end of the bucket for their first byte. Each remaining (L-type) suffix sorts after its
    successor, so a single ascending scan over the buckets induces all of their positions.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _is_s_type(data)
    bucket_sizes, s_type_counts = (
        np.bincount(values, minlength=256) for values in (data, data[is_s_type])
    )
    bucket_ends = np.cumsum(bucket_sizes)
    suffixes = np.empty(len(data), np.int64)
    bucket_heads = bucket_ends - bucket_sizes
    suffixes[concat_ranges(bucket_ends - s_type_counts, s_type_counts)] = (
        _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)
    )
    prev_is_l_type = np.append(False, ~is_s_type)

    def induce_from(sorted_starts: np.ndarray) -> None:
        induced = sorted_starts[prev_is_l_type[sorted_starts]] - 1
        buckets = data[induced]
        induced_counts = np.bincount(buckets, minlength=256)
        suffixes[concat_ranges(bucket_heads, induced_counts)] = induced[
            np.argsort(buckets, kind="stable")
        ]
        bucket_heads[:] += induced_counts

    induce_from(np.array([len(data)]))
    for bucket in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[bucket] - bucket_sizes[bucket]
        # A run of identical bytes appends to the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[bucket]):
            induce_from(suffixes[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffixes[scan_start : bucket_ends[bucket]])
    return suffixes


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in ``suffixes``, capped at ``depth``."""
    prefixes = _prefix_view(data, depth)[suffixes]
    mismatches = np.ones((max(len(suffixes) - 1, 0), depth + 1), bool)
    np.not_equal(prefixes[:-1], prefixes[1:], out=mismatches[:, :depth])
    return np.minimum(
        mismatches.argmax(axis=1), len(data) - np.maximum(suffixes[:-1], suffixes[1:])
    )


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose row ``i`` is the first ``depth`` bytes of suffix ``i``, zero-padded."""
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of identical bytes, the next different byte determines the type."""
    run_starts = np.flatnonzero(is_run_start(data))
    is_ascending = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_ascending, np.diff(run_starts, append=len(data)))


def _sort_by_prefix(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes packed into an integer, comparing full prefixes only to break ties."""
    keys = _prefix_view(data, _KEY_BYTES).view(">u8")[starts, 0].astype(np.uint64)
    key_order = np.argsort(keys)
    starts = starts[key_order]
    is_first = is_run_start(keys[key_order])
    is_tied = ~(is_first & np.roll(is_first, -1))
    prefixes = _prefix_view(data, max(depth, _KEY_BYTES))[starts[is_tied]]
    starts[is_tied] = starts[is_tied][
        np.argsort(prefixes.view(f"S{prefixes.shape[1]}").ravel(), kind="stable")
    ]
    return starts
