"""Static approximate-membership filters over 64-bit keys (three-way binary fuse, 16 bits a slot).

A filter never misses a key it was built from and lets through about one other key in 65,536.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roadtier.llm.shingles import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int  # slots in a segment, a power of two
    slots: np.ndarray  # uint16


def _slots(hashed: np.ndarray, segment: int, size: int) -> np.ndarray:
    """The three slots of each key, one in each of three neighbouring segments."""
    starts = np.uint64(size // segment - 2)
    first = ((hashed >> np.uint64(32)) * starts >> np.uint64(32)).astype(np.int64) * segment
    inside = [(hashed >> np.uint64(shift)).astype(np.int64) & (segment - 1) for shift in (0, 14, 28)]
    return np.stack([first + i * segment + x for i, x in enumerate(inside)])


def _prints(hashed: np.ndarray) -> np.ndarray:
    return (mix(hashed) & np.uint64(0xFFFF)).astype(np.uint16)


def build(keys: np.ndarray) -> FuseFilter:
    """Build a filter over distinct uint64 keys."""
    n = max(len(keys), 2)
    segment = 1 << min(14, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    for seed in range(1000):
        size = (int(np.ceil(n * (factor + seed * 0.02) / segment)) + 2) * segment
        hashed = mix(keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
        at = _slots(hashed, segment, size)
        if (layers := _peel(at, size)) is not None:
            slots = np.zeros(size, np.uint16)
            prints = _prints(hashed)
            for key, own in reversed(layers):
                slots[own] = prints[key] ^ slots[at[0, key]] ^ slots[at[1, key]] ^ slots[at[2, key]]
            return FuseFilter(seed, segment, slots)
    raise ValueError("keys are not distinct")


def _peel(at: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Take away, layer by layer, keys that have a slot to themselves; None if some never do."""
    n = at.shape[1]
    count = np.bincount(at.ravel(), minlength=size)
    held = np.zeros(size, np.int64)  # xor of the keys in a slot: the key itself once it is alone
    np.bitwise_xor.at(held, at.ravel(), np.tile(np.arange(n), 3))
    layers, left = [], n
    single = np.flatnonzero(count == 1)
    while len(single):
        keys, first = np.unique(held[single], return_index=True)
        layers.append((keys, single[first]))
        left -= len(keys)
        touched = at[:, keys].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(held, touched, np.tile(keys, 3))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return None if left else layers


def contains(built: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets through."""
    hashed = mix(keys ^ np.uint64(built.seed * 0x9E3779B97F4A7C15 % 2**64))
    at = _slots(hashed, built.segment, len(built.slots))
    return (built.slots[at[0]] ^ built.slots[at[1]] ^ built.slots[at[2]]) == _prints(hashed)
