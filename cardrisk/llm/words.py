"""Words of UTF-8 texts as 64-bit hashes, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

# Folds A-Z and turns ASCII marks, blanks and control characters into word boundaries.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_held: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd number modulo 2**64, kept for the next text."""
    held = _held.get(base)
    if held is None or len(held) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        held = _held[base] = np.cumprod(factors)
    return held[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit of the input changes about half of the output."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word; words are runs of letters, digits and non-ASCII bytes, A-Z folded."""
    data = np.frombuffer(b" " + text.translate(FOLD) + b" ", np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers(BASE, len(data)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; fewer words make one run, none make none."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i:i + len(total)]
    return mixed(total)
