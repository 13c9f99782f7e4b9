"""Unicode character classification for UTF-8 byte arrays."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import Ragged

OTHER, LETTER, NUMBER, SPACE = range(4)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the first byte of each UTF-8 character."""
    return data & 0xC0 != 0x80


@cache
def _build_class_table() -> np.ndarray:
    """Build a code point to class lookup table from Arrow's Unicode data, which is newer than Python's."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(is_char_start(data)), len(data))
    characters = Ragged(data, offsets).to_binary().view(pa.string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        LETTER
    )
    table[_WHITE_SPACE] = SPACE
    return table


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. The input must be valid UTF-8."""
    table = _build_class_table()
    classes = table.take(data)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = data[starts].astype(np.int32) & 0x7F >> width
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        for offset in range(width):
            classes[starts + offset] = table[code_points]
    return classes
