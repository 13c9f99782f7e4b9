"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np

from funnelworks.llm.arrays import Ragged, mix64

# Odd multiplier for polynomial hashes modulo 2**64, derived from the fractional part of the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words per text: ``ids`` index ``spellings``; ``starts`` are byte offsets in the batch."""

    ids: Ragged
    spellings: Ragged
    starts: np.ndarray

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        indexed_bytes = (self.spellings.places() + 1) << 8 | self.spellings.values
        return mix64(self.spellings.holding(mix64(indexed_bytes)).sums(np.uint64))

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return self.ids.holding(self.spelling_hashes()[self.ids.values])


def split_words(texts: Ragged, word_mask: np.ndarray | None = None) -> Words:
    """Split texts into maximal runs of bytes selected by ``word_mask``; by default, split on ASCII whitespace."""
    if word_mask is None:
        word_mask = (texts.values != 32) & (texts.values - np.uint8(9) > 4)
    is_start = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    is_start[texts.heads] = word_mask[texts.heads]
    starts = np.flatnonzero(is_start)
    word_bytes = texts.values[word_mask]
    encoded = (
        Ragged(
            word_bytes, np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
        )
        .to_binary()
        .dictionary_encode()
    )
    ids = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets))
    return Words(ids, Ragged.from_text(encoded.dictionary), starts)


def hash_windows(hashes: Ragged, width: int) -> Ragged:
    """Hash every sliding window (n-gram) of ``width`` words in each text."""
    starts = hashes.window_starts(width)
    n_windows = max(len(hashes.values) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_BASE
        window_hashes += hashes.values[offset : offset + n_windows]
    return starts.holding(mix64(window_hashes[starts.values]))
