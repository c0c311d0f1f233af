"""Packing tokenized documents into sequences of bounded length.

How many pieces of each length there are is all that a packing needs to know. That histogram
has at most as many entries as a sequence has tokens, so it is packed as a whole, thousands of
equal sequences at a time; the pieces then look up their places by their number among those
of the same length.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.bpe import WORDS, Remembered, byte_ranks, vocabulary_path
from roadtier.llm.ranks import cells_for, numbered
from roadtier.llm.storage import documents, stored

#: White space around a space: only there does a token depend on what lies beyond that space.
_LONG_GAP = regex.compile(r"\s \s|\s \Z")


def encoder(definition: str):
    """A function from text to its token ids as little-endian unsigned 32-bit bytes.

    Parts between single spaces are encoded once and remembered, up to a bounded number.
    """
    import tiktoken

    data = json.loads(definition)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS.pattern, mergeable_ranks=byte_ranks(data), special_tokens=special)

    def ids(text: str) -> bytes:
        return array("I", encoding.encode(text, allowed_special="all")).tobytes()

    spaced = Remembered(lambda part: array("I", encoding.encode_ordinary(" " + part)).tobytes())

    def encode(text: str) -> bytes:
        if any(s in text for s in special) or _LONG_GAP.search(text):
            return ids(text)
        first, *rest = text.split(" ")
        return ids(first) + b"".join(map(spaced.__getitem__, rest))

    return encode


def cut(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of n tokens: full ones, after a shorter first one."""
    return [*([n % capacity] if n % capacity else []), *[capacity] * (n // capacity)]


def token_pieces(docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None) -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut those above ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32.
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids, start = encode(text.as_py() or "") + end, 0
                for piece, length in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start += length
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


Bins = list[tuple[int, list[tuple[int, int]]]]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> Bins:
    """Fix sequences that some best packing has, and take their pieces out of ``counts``.

    For the longest piece left: if nothing fits beside it, it stands alone. If the longest piece
    that fits fills the sequence, or if no two pieces fit beside it, that partner dominates all
    other choices, because whatever would take its place is no longer than it is.
    """
    fixed: Bins = []
    present = sorted(length for length, n in counts.items() if n)
    for length in reversed(present[:]):
        while counts.get(length):
            shortest = present[0]
            two = 2 * shortest if counts[shortest] - (shortest == length) > 1 else sum(present[:2])
            at = bisect_left(present, capacity - length + 1) - 1
            partner = present[at] if at >= 0 else 0
            if partner == length and counts[length] == 1:
                partner = present[at - 1] if at else 0
            if not partner:
                fixed.append((counts.pop(length), [(length, 1)]))
                present.remove(length)
                break
            if length + partner < capacity and length + two <= capacity:
                break
            n = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            fixed.append((n, [(length, 2)] if partner == length else [(length, 1), (partner, 1)]))
            for used in (length, partner):
                counts[used] -= n
            for used in {length, partner}:
                if not counts[used]:
                    del counts[used]
                    present.remove(used)
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> Bins:
    """Put pieces, longest first, where they leave the least room; equal sequences go together."""
    room: dict[int, Bins] = defaultdict(list)
    spaces: list[int] = []
    done: Bins = []

    def put(n: int, content: list[tuple[int, int]], space: int) -> None:
        if not space:
            done.append((n, content))
            return
        if not room[space]:
            insort(spaces, space)
        room[space].append((n, content))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                open_bins, content = room[space].pop()
                if not room[space]:
                    spaces.pop(at)
            else:
                space, open_bins, content = capacity, left, []
            each = min(space // length, left)
            n = min(open_bins, left // each)
            if content and open_bins > n:
                put(open_bins - n, content, space)
            put(n, [*content, (length, each)], space - each * length)
            left -= n * each
    return done + [b for space in spaces for b in room[space]]


def places(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: pieces from number ``first`` on fill sequences from
    ``sequence`` on, ``copies`` side by side in each, from ``offset``."""
    counts = dict(counts)
    bins = reduce_by_dominance(counts, capacity)
    bins += best_fit(counts, capacity)
    numbers: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for n, content in bins:
        offset = 0
        for length, copies in content:
            rows.append((length, numbers[length], copies, sequence, offset))
            numbers[length] += n * copies
            offset += length * copies
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs length (1 to ``capacity``) and columns doc_id and piece to number equal
    lengths by; all columns are kept, and sequence_id and offset are added. Rows that tie in
    doc_id, piece and length are interchangeable. Pieces are read three times; pass stored rows.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(histogram, capacity)
    first = {length: rows for length, rows in table.groupby("length")}
    cells = cells_for(sum(histogram.values()))
    ranked = numbered(pieces.withColumn("_cell", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells))), ["length"], ["_cell"], [F.col("doc_id"), F.col("piece")], "_rank").drop("_cell")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, at in batch.groupby("length").indices.items():
                rows, rank = first[length], batch["_rank"].to_numpy()[at]
                i = np.searchsorted(rows["first"].to_numpy(), rank, side="right") - 1
                own = rank - rows["first"].to_numpy()[i]
                copies = rows["copies"].to_numpy()[i]
                sequence[at] = rows["sequence"].to_numpy()[i] + own // copies
                offset[at] = rows["offset"].to_numpy()[i] + own % copies * length
            yield batch.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInPandas(run, f"{fields}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize and pack all texts into as few sequences as possible.

    ``docs`` needs doc_id (long) and text; other columns are ignored. A null or empty text is one
    piece that holds the end token alone. Repeated rows are packed each. A null doc_id is kept.
    """
    pieces = stored(token_pieces(docs, capacity, end_id), "pieces")
    return pack(pieces, capacity)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as places in 1024-token training sequences."""
    return packed_sequences(documents(spark, data_dir))
