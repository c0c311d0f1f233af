"""Byte-level byte-pair encoding read from a tokenizer's JSON file."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable

import regex

#: How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("set TOKENIZER_DIR to the folder with the vocabulary files, or pass the path of one")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the file: printable Latin-1 bytes for
    themselves, all others numbered upwards from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def byte_ranks(definition: dict) -> dict[bytes, int]:
    """The ids of all tokens but special ones, by the bytes they stand for."""
    special = {t["content"] for t in definition["added_tokens"]}
    of = {c: b for b, c in enumerate(byte_symbols())}
    return {bytes(of[c] for c in token): i for token, i in definition["model"]["vocab"].items() if token not in special}


class MergeTable:
    """Merge ranks and special strings of one vocabulary file."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.specials = [t["content"] for t in data["added_tokens"]]
        self.symbols = byte_symbols()

    def count(self, word: str) -> int:
        """Tokens of one word: its bytes minus the merges that apply.

        Adjacent symbols form a linked list; a heap yields the lowest-rank pair, leftmost first.
        An entry whose symbols have changed since it was pushed is passed over.
        """
        parts: list[str | None] = [self.symbols[b] for b in word.encode()]
        left = len(parts)
        if left == 1:
            return 1
        ranks, after, before = self.ranks, list(range(1, left + 1)), list(range(-1, left - 1))
        end = left
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, (a, b) = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j == end or parts[j] != b:
                continue
            parts[i], parts[j] = a + b, None
            left -= 1
            after[i] = k = after[j]
            if k != end:
                before[k] = i
                if (pair := (parts[i], parts[k])) in ranks:
                    heapq.heappush(heap, (ranks[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := (parts[h], parts[i])) in ranks:
                heapq.heappush(heap, (ranks[pair], h, pair))
        return left


class Remembered(dict):
    """Results of ``compute`` by argument, forgotten all at once beyond about ``most`` bytes.

    Long arguments are computed each time: they seldom come back, and would fill the memory of texts
    that have few spaces.
    """

    def __init__(self, compute: Callable, most: int = 1 << 28) -> None:
        self.compute, self.most, self.held = compute, most, 0

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= 64:
            if self.held >= self.most:
                self.clear()
                self.held = 0
            self[key] = value
            self.held += 200 + 8 * len(key)  # both objects and the entry
        return value
