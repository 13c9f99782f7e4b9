"""A byte-level BPE vocabulary that encodes pre-tokenized pieces into token ids and decodes them."""

import base64
import heapq
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd

from funnelworks.llm.arrays import Ragged
from funnelworks.llm.pretokenizer import find_piece_starts

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The vocabulary is broadcast, so its size is capped. The largest public vocabularies are a quarter of this.
MAX_TOKENS = 1 << 20

# Maximum number of encoded pieces cached per worker, in addition to the vocabulary's own tokens.
CACHED_PIECES = 300_000

# Pieces up to this many bytes get a vectorized merge and are cached; longer ones are merged individually with a heap.
_SHORT_PIECE_BYTES = 48

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens in rank order. Adjacent parts merge if their concatenation is a token, lowest rank first."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if not len(ranks) == len(tokens) <= MAX_TOKENS or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary needs all 256 bytes, no token twice and at most {MAX_TOKENS} tokens"
            )
        self.tokens = Ragged.from_lengths(
            np.frombuffer(b"".join(tokens), np.uint8), np.array(list(map(len, tokens)))
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * len(tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file of ``<base64 token> <rank>`` lines. Defaults to the one in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANK_FILE
        )
        lines = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError(f"the ranks in {file} do not count up from 0")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text into token ids."""
        starts = find_piece_starts(texts)
        ids = self.encode_pieces(texts, starts)
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)])

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids into bytes."""
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self.tokens
        ):
            raise ValueError(f"token ids must lie between 0 and {len(self.tokens) - 1}")
        token_bytes = self.tokens.take(ids.values)
        return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])

    def encode_pieces(self, texts: Ragged, starts: np.ndarray) -> Ragged:
        """Encode each piece into token ids. Only distinct pieces missing from this worker's cache are merged."""
        encoded = (
            Ragged(texts.values, np.append(starts, len(texts.values)))
            .to_binary()
            .dictionary_encode()
        )
        pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = list(map(self._cache.get, pieces))
        cache_misses = np.array(
            [i for i, ids in enumerate(packed) if ids is None], np.int64
        )
        piece_bytes = Ragged.from_text(encoded.dictionary)
        is_short = piece_bytes.lengths[cache_misses] <= _SHORT_PIECE_BYTES
        for i in cache_misses[~is_short]:
            packed[i] = self._merge_long(piece_bytes[i]).tobytes()
        short_indices = cache_misses[is_short]
        merged = self._merge_short(piece_bytes.take(short_indices))
        for i, ids in zip(short_indices.tolist(), merged):
            packed[i] = ids
        free_slots = max(len(self.tokens) + CACHED_PIECES - len(self._cache), 0)
        self._cache.update(zip(pieces[short_indices[:free_slots]], merged))
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return Ragged.from_lengths(
            np.frombuffer(b"".join(packed), np.int32), lengths
        ).take(encoded.indices.to_numpy())

    @cached_property
    def _cache(self) -> dict[bytes, bytes]:
        """Packed token ids by piece. A piece in the vocabulary maps to its own id, even if no merges produce it."""
        token_bytes = self.tokens.to_binary().to_numpy(zero_copy_only=False)
        return dict(
            zip(
                token_bytes,
                np.arange(len(token_bytes), dtype=np.int32).view("V4").tolist(),
            )
        )

    @cached_property
    def _merge_table(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self.tokens) + right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_short(self, pieces: Ragged) -> np.ndarray:
        """Return each piece's packed token ids, vectorizing merges across pieces with the same number of parts."""
        packed = np.empty(len(pieces), object)
        max_length = int(pieces.lengths.max(initial=0))
        indices = np.zeros(0, np.int64)
        parts, ranks = (np.zeros((0, max_length), np.int32) for _ in range(2))
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(pieces.lengths == width)
            new_parts = self._byte_ranks[pieces.take(new_indices).values].reshape(
                -1, width
            )
            new_ranks = np.full(new_parts.shape, _NO_MERGE, np.int32)
            new_ranks[:, :-1] = self._ranks(new_parts[:, :-1], new_parts[:, 1:])
            indices, parts, ranks = map(
                np.concatenate,
                ((indices, new_indices), (parts, new_parts), (ranks, new_ranks)),
            )
            best_pair = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best_pair)), best_pair] != _NO_MERGE
            packed[indices[~can_merge]] = (
                parts[~can_merge].view(f"V{4 * width}").ravel().astype(object)
            )
            indices = indices[can_merge]
            parts, ranks = self._merge_at(
                parts[can_merge], ranks[can_merge], best_pair[can_merge]
            )
        return packed

    def _merge_at(
        self, parts: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's part at ``positions`` with the next, and recompute the ranks of the two adjacent pairs."""
        n_rows, width = len(parts), parts.shape[1] - 1
        rows = np.arange(n_rows)
        parts[rows, positions] = ranks[rows, positions]
        keep_mask = np.ones(parts.shape, bool)
        keep_mask[rows, positions + 1] = False
        parts = parts[keep_mask].reshape(n_rows, width)
        ranks = ranks[keep_mask].reshape(n_rows, width)
        ranks[rows, positions] = _NO_MERGE
        for left in (positions - 1, positions):
            paired = np.flatnonzero((left >= 0) & (left < width - 1))
            ranks[paired, left[paired]] = self._ranks(
                parts[paired, left[paired]], parts[paired, left[paired] + 1]
            )
        return parts, ranks

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Encode one piece of any length in O(n log n), using a heap and a linked list of its parts."""
        parts = self._byte_ranks[piece].tolist()
        size = len(piece)
        table = self._merge_table
        base = len(self.tokens)
        next_index = list(range(1, size + 1))
        prev_index = list(range(-1, size))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or parts[left] is None or next_index[left] == size:
                return None
            return table.get(parts[left] * base + parts[next_index[left]])

        heap = [
            (rank, left)
            for left in range(size)
            if (rank := get_pair_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_index[left]
            parts[left], parts[right] = rank, None
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for pair_start in (prev_index[left], left):
                if (rank := get_pair_rank(pair_start)) is not None:
                    heapq.heappush(heap, (rank, pair_start))
        return np.array([part for part in parts if part is not None], np.int32)
