r"""Pre-tokenize text into the pieces that byte-level BPE encodes independently, without a regular expression.

The pieces are the matches of the pattern that the rank files were built for::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Once the pattern's lookahead is encoded in each byte's class, a small finite automaton finds the
boundaries. Each byte then represents a state transition function. Function composition is
associative, so the states of a whole batch can be computed with a parallel prefix scan.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from funnelworks.llm.arrays import Ragged
from funnelworks.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    is_char_start,
    classify_characters,
)

# Context-dependent byte classes: the last whitespace before non-whitespace (a plain space, or any other
# whitespace); the apostrophe of a one- or two-letter contraction; a UTF-8 continuation byte.
_LAST_BLANK, _LAST_SPACE, _SHORT_CONTRACTION, _LONG_CONTRACTION, _INSIDE = range(
    SPACE + 1, SPACE + 6
)
_N_CLASSES = _INSIDE + 1

# The four character classes double as states meaning "in a run of this class". These are the remaining states.
_CLOSED, _AFTER_BLANK, _ONE_LETTER_DUE, _TWO_LETTERS_DUE = range(SPACE + 1, SPACE + 5)
_N_STATES = _TWO_LETTERS_DUE + 1

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _transition(state: int, byte_class: int) -> tuple[int, bool]:
    """Return the next state for a byte of this class, and whether the byte starts a piece."""
    if byte_class == _INSIDE:
        return state, False
    if byte_class in (_LAST_BLANK, _LAST_SPACE):
        return _AFTER_BLANK if byte_class == _LAST_BLANK else _CLOSED, True
    if byte_class in (_SHORT_CONTRACTION, _LONG_CONTRACTION):
        if state in (OTHER, _AFTER_BLANK):
            return OTHER, False
        return (
            _ONE_LETTER_DUE if byte_class == _SHORT_CONTRACTION else _TWO_LETTERS_DUE
        ), True
    if byte_class == LETTER and state in (_ONE_LETTER_DUE, _TWO_LETTERS_DUE):
        return _CLOSED if state == _ONE_LETTER_DUE else _ONE_LETTER_DUE, False
    return byte_class, state not in (byte_class, _AFTER_BLANK)


@dataclass(frozen=True)
class _Automaton:
    """Lookup tables for transition functions. An id below ``_N_STATES`` is the constant function to that state."""

    of_class: np.ndarray
    composed: np.ndarray
    begins_piece: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    states = range(_N_STATES)
    byte_classes = range(_N_CLASSES)
    transitions = [
        tuple(_transition(state, byte_class)[0] for state in states)
        for byte_class in byte_classes
    ]
    functions = list(
        dict.fromkeys([*((state,) * _N_STATES for state in states), *transitions])
    )
    composed = np.zeros((256, 256), np.uint8)
    for first in functions:
        compositions = dict.fromkeys(
            tuple(second[state] for state in first) for second in transitions
        )
        functions += [
            function for function in compositions if function not in functions
        ]
    for row, first in enumerate(functions):
        for column, second in enumerate(functions):
            composed[row, column] = functions.index(
                tuple(second[state] for state in first)
            )
    begins_piece = np.array(
        [
            [_transition(state, byte_class)[1] for byte_class in byte_classes]
            for state in states
        ]
    )
    return _Automaton(
        np.array(list(map(functions.index, transitions)), np.uint8),
        composed.ravel(),
        begins_piece.ravel(),
    )


def _apply_lookahead(texts: Ragged, char_classes: np.ndarray) -> np.ndarray:
    """Refine character classes into byte classes by looking ahead within the same text."""
    data = texts.values
    byte_classes = char_classes.copy()
    is_run_end = np.append(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE), False
    )
    is_run_end[texts.heads - 1] = False
    last_spaces = np.flatnonzero(is_run_end)
    while (is_continuation := ~is_char_start(data[last_spaces])).any():
        last_spaces -= is_continuation
    byte_classes[last_spaces] = np.where(
        data[last_spaces] == ord(" "), _LAST_BLANK, _LAST_SPACE
    )

    apostrophes = np.flatnonzero(data == ord("'"))
    remaining_bytes = (
        texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == letter]
        byte_classes[matches] = (
            _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
        )
    byte_classes[~is_char_start(data)] = _INSIDE
    return byte_classes


def find_piece_starts(texts: Ragged) -> np.ndarray:
    """Return the start offset of each piece in ``texts.values``. Every non-empty text starts a new piece."""
    if not len(texts.values):
        return np.zeros(0, np.int64)
    automaton = _build_automaton()
    text_starts = texts.heads
    byte_classes = _apply_lookahead(texts, classify_characters(texts.values))
    function_ids = automaton.of_class.take(byte_classes)
    function_ids[text_starts] = automaton.composed[
        _CLOSED << 8 | function_ids[text_starts].astype(np.uint16)
    ]
    # Each step doubles the span that an entry covers. A few characters determine the state, so the scan ends early.
    stride = 1
    while len(unresolved := np.flatnonzero(function_ids >= _N_STATES)):
        pairs = (
            function_ids[unresolved - stride].astype(np.uint16) << 8
            | function_ids[unresolved]
        )
        function_ids[unresolved] = automaton.composed.take(pairs)
        stride *= 2
    previous_states = np.roll(function_ids, 1)
    previous_states[text_starts] = _CLOSED
    return np.flatnonzero(
        automaton.begins_piece.take(
            previous_states * np.uint8(_N_CLASSES) + byte_classes
        )
    )


def is_stable_boundary(texts: Ragged, starts: np.ndarray) -> np.ndarray:
    """Return, for each piece start, whether the text on either side is split independently of the other side.

    This holds at the end of a run of letters or numbers and at the start of whitespace, as long as
    the two characters adjacent to the boundary are unchanged.
    """
    char_classes = classify_characters(texts.values)
    before = char_classes[starts - 1]
    after = char_classes[starts]
    return (before != after) & (
        (before == LETTER) | (before == NUMBER) | (after == SPACE)
    )
