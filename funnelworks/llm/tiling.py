"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

# Base and modulus (a Mersenne prime) of the polynomial rolling hash.
_BASE, _MODULUS = 1_000_003, 2**61 - 1

# Token ids. None never matches, and represents a gap in the text or a token already marked by a tile.
Tokens = list[int | None]


class Tile(NamedTuple):
    """A run of tokens common to the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to ``min_length``.

    Tiles never overlap on either side and may appear in any order, so a reordered passage is covered
    like an intact one. Ties are broken by earliest position in the pattern, then in the text. The
    search length is halved on each pass.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = len(pattern)
    while True:
        search_length = max(search_length // 2, min_length)
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            unmarked_runs = list(_find_unmarked_runs(pattern, text, match))
            if unmarked_runs == [match]:
                tiles.append(match)
                for offset in range(match.length):
                    pattern[match.pattern_start + offset] = text[
                        match.text_start + offset
                    ] = None
                continue
            for run in unmarked_runs:
                if run.length >= search_length:
                    heapq.heappush(queue, (-run.length, run))
        if (
            search_length == min_length
            or len(pattern) - pattern.count(None) < min_length
        ):
            return tiles


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of ``width`` unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[index - width] * outgoing_weight if run_length > width else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= width:
            yield index - width + 1, window_hash


def _find_maximal_matches(pattern: Tokens, text: Tokens, width: int) -> Iterator[Tile]:
    """Yield common runs of at least ``width`` unmarked tokens that cannot be extended in either direction."""

    def tokens_match(pattern_index: int, text_index: int) -> bool:
        in_bounds = 0 <= pattern_index < len(pattern) and 0 <= text_index < len(text)
        return (
            in_bounds
            and text[text_index] is not None
            and pattern[pattern_index] == text[text_index]
        )

    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, width):
        starts_by_hash[window_hash].append(start)
    for text_start, window_hash in _rolling_hashes(text, width):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if tokens_match(pattern_start - 1, text_start - 1):
                continue
            length = 0
            while tokens_match(pattern_start + length, text_start + length):
                length += 1
            if length >= width:
                yield Tile(pattern_start, text_start, length)


def _find_unmarked_runs(pattern: Tokens, text: Tokens, match: Tile) -> Iterator[Tile]:
    def is_unmarked(offset: int) -> bool:
        return (
            pattern[match.pattern_start + offset] is not None
            and text[match.text_start + offset] is not None
        )

    for unmarked, run in groupby(range(match.length), is_unmarked):
        if unmarked:
            first, *rest = run
            yield Tile(
                match.pattern_start + first, match.text_start + first, 1 + len(rest)
            )
