"""Word-shingle sets of texts as sorted 64-bit hashes, computed a batch of texts at a time.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased. Word and
shingle hashes are wrap-around polynomials over scrambled bytes, so a whole batch is hashed
with a few array operations and no per-word Python.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PIECE = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (an invertible xor-shift-multiply finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lower(byte: np.ndarray) -> np.ndarray:
    return np.where((byte >= 65) & (byte <= 90), byte + 32, byte)


_CODES = mix((_lower(np.arange(256)).astype(np.uint64) + np.uint64(1)) * _GOLDEN)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _PIECE + 1), _powers(_BASE_INVERSE, _PIECE + 1)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 64-bit hash of every word in a byte array."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    if len(data) <= _PIECE:
        up, down = _UP, _DOWN
    else:  # one text longer than a usual batch
        up, down = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words has an empty set.
    """
    out: list[np.ndarray] = []
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) + 1 <= _PIECE):
            size += len(texts[last]) + 1
            last += 1
        out += _sets(texts[first:last], width)
        first = last
    return out


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts), np.uint8)
    starts, words = word_hashes(data)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, begins)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = rolled * _GOLDEN + words[i : i + len(rolled)]
    rolled = mix(rolled)
    out = []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= width:
            own = np.sort(rolled[low : high - width + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif high > low:
            short = np.array([high - low], np.uint64)
            for word in words[low:high]:
                short = short * _GOLDEN + word
            out.append(mix(short))
        else:
            out.append(np.empty(0, np.uint64))
    return out
