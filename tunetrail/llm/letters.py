"""Letters of text columns as arrays of lower-case code points, cut into words."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

#: First and last code point of the letters of each script; all others count as one script, 0.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}


@cache
def lower_letters() -> np.ndarray:
    """The lower-case form of each letter by code point, and 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x32400):
        if (char := chr(point)).isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


@cache
def scripts() -> np.ndarray:
    """The number of the script by code point."""
    table = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = number
    return table


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts end to end, and where each text starts (one more entry: the end)."""
    texts = ["" if t is None else t for t in column.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
