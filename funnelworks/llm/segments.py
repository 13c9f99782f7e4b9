"""Pigeonhole signatures for set similarity joins (Deng, Li, Wen and Feng, 2015).

Similar sets differ by a bounded number of tokens. If tokens are hash-partitioned into more segments
than that bound, two similar sets must match exactly on at least one segment. More generally, probing
a segment costs one unit for exact matches, or two to include matches that differ by one token. Any
allocation whose total exceeds the bound finds all similar sets.

The segment count depends on set size, so sizes are grouped into bands. A pair is compared in the band
of its larger set, so each set is also replicated to the higher bands that could contain a match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from funnelworks.llm.arrays import Ragged, mix64, make_struct_array

# Maximum set size per band. Bounds grow by a factor of 1.5, and the last exceeds any text Spark can hold.
_BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(56)).astype(np.int64)

BAND_SIGNATURES_SCHEMA = (
    "array<struct<band: bigint, max_distance: bigint, signatures: array<bigint>>>"
)
INDEX_ENTRY_SCHEMA = "node bigint, signature bigint, segment int, deletion boolean, blank boolean, spare_units int"


@dataclass(frozen=True)
class _Subsets:
    """Sets partitioned into segments. A subset's signature is its token sum plus a salt for its band and segment."""

    signatures: Ragged
    sizes: np.ndarray
    subset_of_token: np.ndarray


@dataclass(frozen=True)
class Partitioning:
    """Band and segment partitioning for a Jaccard similarity of at least ``percent``."""

    percent: int

    def visits(self, sets: Ragged) -> pa.Array:
        """Return each set's maximum distance and non-empty subset signatures per band (``BAND_SIGNATURES_SCHEMA``)."""
        max_match_size = np.minimum(
            sets.lengths * 100 // self.percent, _BAND_UPPER_BOUNDS[-1]
        )
        first_band = _get_band_index(sets.lengths)
        n_bands = np.where(
            sets.lengths > 0, _get_band_index(max_match_size) - first_band + 1, 0
        )
        assignments = Ragged.from_lengths(np.repeat(first_band, n_bands), n_bands)
        bands = assignments.values + assignments.places()
        replicated_sets = sets.take(assignments.rows)
        subsets = self._subsets(replicated_sets, bands)
        non_empty = subsets.signatures.where(subsets.sizes > 0)
        max_distance = self._max_distance(
            replicated_sets.lengths,
            np.minimum(max_match_size[assignments.rows], _BAND_UPPER_BOUNDS[bands]),
        )
        signatures = non_empty.holding(non_empty.values.view(np.int64)).to_list()
        return assignments.to_list(
            make_struct_array(
                band=bands, max_distance=max_distance, signatures=signatures
            )
        )

    def entries(
        self, nodes: np.ndarray, sets: Ragged, bands: np.ndarray
    ) -> pa.RecordBatch:
        """Build ``INDEX_ENTRY_SCHEMA`` rows for sets in the given bands: each subset and its one-token deletions.

        ``blank`` marks the signature of an empty subset. A set probes only its own band, for matches no
        larger than itself. ``spare_units`` is how much of its budget of two units per segment it can
        leave unused in that band, and is null in other bands.
        """
        subsets = self._subsets(sets, bands)
        signatures = subsets.signatures
        subset_of_token = subsets.subset_of_token
        subset_ids = np.append(np.arange(len(signatures.values)), subset_of_token)
        is_deletion = np.arange(len(subset_ids)) >= len(signatures.values)
        set_indices = signatures.rows[subset_ids]
        spare_units = (
            2 * signatures.lengths - self._max_distance(sets.lengths, sets.lengths) - 1
        )
        columns = {
            "node": nodes[set_indices],
            "signature": np.append(
                signatures.values, signatures.values[subset_of_token] - sets.values
            ).view(np.int64),
            "segment": signatures.places()[subset_ids].astype(np.int32),
            "deletion": is_deletion,
            "blank": subsets.sizes[subset_ids] - is_deletion == 0,
            "spare_units": pa.array(
                spare_units[set_indices].astype(np.int32),
                mask=(bands != _get_band_index(sets.lengths))[set_indices],
            ),
        }
        return pa.record_batch(columns)

    def _max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum number of tokens by which similar sets of these sizes can differ."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def _subsets(self, sets: Ragged, bands: np.ndarray) -> _Subsets:
        max_distance = self._max_distance(
            _BAND_UPPER_BOUNDS[bands], _BAND_UPPER_BOUNDS[bands]
        )
        # Add a few extra segments so that a set can skip its empty and high-frequency ones.
        n_segments = max_distance + 1 + max_distance // 16
        segments = Ragged.from_lengths(np.repeat(bands, n_segments), n_segments)
        segment_of_token = (sets.values >> np.uint64(32)) * np.repeat(
            n_segments.astype(np.uint64), sets.lengths
        ) >> np.uint64(32)
        subset_of_token = np.repeat(
            segments.offsets[:-1], sets.lengths
        ) + segment_of_token.view(np.int64)
        signatures = mix64((segments.values + 1) << 40 | segments.places())
        np.add.at(signatures, subset_of_token, sets.values)
        return _Subsets(
            segments.holding(signatures),
            np.bincount(subset_of_token, minlength=len(signatures)),
            subset_of_token,
        )


def _get_band_index(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
