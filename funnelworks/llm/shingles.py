"""Word shingle sets, as hashes for candidate generation and exact ids for verification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import Ragged, is_run_start, factorize_columns
from funnelworks.llm.words import split_words, hash_windows

# Shingles per batch when counting intersections. This bounds the size of the incidence matrices.
_COLUMN_BATCH_SIZE = 2048


def _pad_short_texts(words: Ragged, width: int, pad_value: int) -> Ragged:
    """Pad non-empty texts with fewer than ``width`` words so that they yield exactly one shingle."""
    return words.padded(
        0,
        np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0),
        pad_value,
    )


def _deduplicate_shingles(shingles: Ragged) -> Ragged:
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.heads] = True
    return shingles.where(is_first)


def hash_shingles(text: pa.Array, width: int) -> Ragged:
    """Return each text's shingle set as 64-bit hashes that are stable across batches."""
    words = split_words(Ragged.from_text(pc.ascii_lower(text)))
    return _deduplicate_shingles(
        hash_windows(_pad_short_texts(words.hashes(), width, 0), width)
    )


def assign_shingle_ids(text: pa.Array, width: int) -> Ragged:
    """Return each text's shingle set as collision-free ids, comparable only within this batch."""
    words = split_words(Ragged.from_text(pc.ascii_lower(text)))
    ids = _pad_short_texts(words.ids, width, len(words.spellings))
    starts = ids.window_starts(width)
    return _deduplicate_shingles(
        starts.holding(
            factorize_columns(
                *(ids.values[starts.values + offset] for offset in range(width))
            )
        )
    )


def consensus_overlap(
    text: pa.Array, reference_texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's exact intersection and union sizes with the majority shingles of ``reference_texts``."""
    sets = assign_shingle_ids(pa.concat_arrays([reference_texts, text]), width)
    shingles, doc_counts = np.unique(
        sets.values[: sets.offsets[len(reference_texts)]], return_counts=True
    )
    consensus = shingles[2 * doc_counts > len(reference_texts)]
    overlap = sets.holding(np.isin(sets.values, consensus)).sums()
    return (
        overlap[len(reference_texts) :],
        (sets.lengths + len(consensus) - overlap)[len(reference_texts) :],
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    distinct_ids, column_indices = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    sides = []
    for sets, columns in zip(
        (left, right), np.split(column_indices, [len(left.values)])
    ):
        order = np.argsort(columns)
        sides.append((len(sets), sets.rows[order], columns[order]))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for batch_start in range(0, len(distinct_ids), _COLUMN_BATCH_SIZE):
        matrices = []
        for n_sets, rows, columns in sides:
            batch = slice(
                *np.searchsorted(
                    columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE]
                )
            )
            matrices.append(
                np.zeros(
                    (n_sets, min(_COLUMN_BATCH_SIZE, len(distinct_ids) - batch_start)),
                    np.float32,
                )
            )
            matrices[-1][rows[batch], columns[batch] - batch_start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
