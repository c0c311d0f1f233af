"""Which tokens of two tokenizers cover the same bytes of a text.

Cutting a text where tokens of both end gives groups, the smallest stretches that both spell out
in full. A long text is cut into chunks anywhere; each chunk is a fragment with an open start,
closed words, and an open end. Joining neighbours closes what lies between them. The join is
associative, so the fragments of one text are joined as a tree, by many tasks.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.bpe import WORDS, byte_ranks, vocabulary_path
from roadtier.llm.storage import documents, stored

#: A word with the white space before it. Neither tokenizer has a token that reaches across a
#: space or line break which follows another character.
_WORDS = re.compile(r"\s*\S*(?:[^\S \n]\s*\S*)*")

_FAN = 64
_BYTES_PER_BLOCK = 1 << 22
_NUMBERS_KEPT = 1 << 22


class Fragment(NamedTuple):
    """The open ends of a stretch of text. Without a word boundary inside, all of it is ``tail``."""

    cut: bool
    head: str
    tail: str


def join(left: Fragment, right: Fragment) -> tuple[Fragment, str]:
    """Two neighbours as one fragment, and the text between its open ends that this closes."""
    words = _WORDS.findall(left.tail + (right.head if right.cut else right.tail))
    words.pop()  # an empty match at the end
    tail = right.tail if right.cut else words.pop() if words else ""
    cut = left.cut or bool(words)
    head = left.head if left.cut else words.pop(0) if words else ""
    return Fragment(cut or right.cut, head, tail), "".join(words)


def fragment(text: str) -> tuple[Fragment, str]:
    """A stretch of text as a fragment, and the text between its open ends."""
    return join(Fragment(False, "", ""), Fragment(False, "", text))


class Tokenizers:
    """A byte-level and a word-piece vocabulary. Both return ids and how many bytes each covers."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        ranks = byte_ranks(json.loads(byte_level))
        self.first = tiktoken.Encoding("vocabulary", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.covers = {i: len(token) for token, i in ranks.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.width = self.second.get_piece_size()
        names = [self.second.id_to_piece(i) for i in range(self.width)]
        if any("\n" in name or re.search("[^▁]▁", name) for name in names):
            raise ValueError("the word-piece vocabulary has pieces that reach across words")
        self.spelled = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode(self, word: str) -> tuple[list[int], list[int], list[int], list[int]] | None:
        """Ids and sizes by the first and by the second vocabulary; None where the second does
        not spell the word out as it stands."""
        a = self.first.encode_ordinary(word)
        # The second puts a space of its own before a text, unless that is empty.
        b = [self.second.piece_to_id("▁")] if word == " " else self.second.encode(word[1:]) if word[0] == " " else self.second.encode(word)[1:]
        spelled = [self.spelled[i] for i in b]
        if b"".join(spelled) != word.encode():
            return None
        return a, [self.covers[i] for i in a], b, [len(s) for s in spelled]


def aligned(a: list[int], sizes_a: list[int], b: list[int], sizes_b: list[int]) -> tuple[list[tuple[int, int]], str, int]:
    """All pairs of tokens that overlap, the groups as text, and their number."""
    pairs, groups, i, j = [], [], 0, 0
    first_i, first_j, end_a, end_b = 0, 0, sizes_a[0], sizes_b[0]
    while True:
        pairs.append((a[i], b[j]))
        behind = end_b - end_a
        if behind >= 0:
            i += 1
        if behind <= 0:
            j += 1
        if not behind:
            groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
            if i == len(a):
                return pairs, ";".join(groups), len(groups)
            first_i, first_j = i, j
        if behind >= 0:
            end_a += sizes_a[i]
        if behind <= 0:
            end_b += sizes_b[j]


class Alignments:
    """Alignments of words, remembered up to a bounded size.

    A word is known by its number; ``counts`` has four entries for each (tokens by either
    vocabulary, groups, and 1 where it cannot be aligned), ``pairs`` all its pairs of ids.
    """

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[bytes] = []
        self.counts, self.pairs, self.ends = array("q"), array("q"), array("q", [0])
        self.held = 0

    def _learn(self, word: str) -> int:
        found = self.tokenizers.encode(word)
        if found:
            pairs, text, groups = aligned(*found)
            self.pairs.extend(a * self.tokenizers.width + b for a, b in pairs)
            self.counts.extend((len(found[0]), len(found[2]), groups, 0))
            self.texts.append(text.encode())
        else:
            self.counts.extend((0, 0, 0, 1))
            self.texts.append(b"")
        self.ends.append(len(self.pairs))
        self.held += len(word) + len(self.texts[-1]) + 16
        self.numbers[word] = number = len(self.texts) - 1
        return number

    def words(self, text: str) -> list[int]:
        """The numbers of a text's words."""
        known = self.numbers
        return [known[w] if w in known else self._learn(w) for w in _WORDS.findall(text) if w]

    def describe(self, texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``counts`` summed over each text, and its distinct pairs: offsets, pairs, times."""
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        word = np.fromiter(chain.from_iterable(texts), np.int64, len(owner))
        # Equal words of a text count as one from here on.
        known = max(len(self.texts), 1)
        keys, times = np.unique(owner * known + word, return_counts=True)
        owner, word = keys // known, keys % known
        counts = np.zeros((len(texts), 4), np.int64)
        np.add.at(counts, owner, np.array(self.counts).reshape(-1, 4)[word] * times[:, None])
        ends = np.array(self.ends)
        sizes = (ends[1:] - ends[:-1])[word]
        owner, times = np.repeat(owner, sizes), np.repeat(times, sizes)
        pairs = np.array(self.pairs)[np.arange(len(owner)) + np.repeat(ends[word] - np.cumsum(sizes) + sizes, sizes)]
        order = np.lexsort((pairs, owner))
        owner, pairs, times = owner[order], pairs[order], times[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(owner, prepend=-1))
        times = np.add.reduceat(times, first) if len(first) else times
        return counts, np.searchsorted(owner[first], np.arange(len(texts) + 1)), pairs[first], times


@lru_cache(maxsize=1)
def _alignments(byte_level: str, pieces: bytes) -> Alignments:
    """One per worker process: loading the vocabularies takes longer than a small task."""
    return Alignments(Tokenizers(byte_level, pieces))


_ALIGNED = "doc long, doc_id long, place long, block long, n_a long, n_b long, n_groups long, spoilt boolean, groups binary, pairs array<long>, times array<long>"


def _align(shared, whole: bool):
    """Align texts (doc, doc_id, place, text). ``groups`` is the digest of a ``whole`` document's
    groups, else their text. Rows of one ``block`` hold some MB of text and come from one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _alignments(*shared.value)
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(3)), 0), np.int64))
            cuts = np.searchsorted(size, np.arange(_BYTES_PER_BLOCK, size[-1] if len(size) else 0, _BYTES_PER_BLOCK)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if low >= high:
                    continue
                part = batch.slice(low, high - low)
                texts = [known.words(t) if t else [] for t in part.column(3).to_pylist()]
                counts, offsets, pairs, times = known.describe(texts)
                spoilt = counts[:, 3] > 0
                if spoilt.any():
                    texts = [[] if bad else t for t, bad in zip(texts, spoilt, strict=True)]
                    counts, offsets, pairs, times = known.describe(texts)
                groups = (b";".join(map(known.texts.__getitem__, t)) for t in texts)
                groups = [hashlib.sha256(g).hexdigest().encode() if g else g for g in groups] if whole else list(groups)
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x)) for x in (pairs, times)]
                columns = [*part.columns[:3], pa.array(np.full(len(part), block)), *[pa.array(counts[:, i]) for i in range(3)], pa.array(spoilt), pa.array(groups, pa.binary()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _ALIGNED.split(", ")])
                block += 1
                if known.held + 8 * len(known.pairs) > _NUMBERS_KEPT * 8:
                    known.forget()

    return run


_FRAGMENT = "doc long, doc_id long, place long, chunk long, cut boolean, head string, tail string, closed string"


def _as_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(*ends, closed) for ends, closed in map(fragment, batch.pop("text"))]
        yield batch.reset_index(drop=True).join(pd.DataFrame(rows, columns=["cut", "head", "tail", "closed"]))


def _join_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments as one, and a row without ``chunk`` for each text that this closes.

    ``place`` orders the closed texts of a document; a fragment has that of its first chunk.
    """
    rows = rows.sort_values("chunk")
    whole, out = Fragment(False, "", ""), []
    first = rows.iloc[0]
    for row in rows.itertuples():
        whole, closed = join(whole, Fragment(row.cut, row.head, row.tail))
        out.append((row.doc, row.doc_id, row.place - 1, None, False, "", "", closed))
    out.append((first.doc, first.doc_id, first.place, first.chunk // _FAN, *whole, ""))
    return pd.DataFrame(out, columns=list(rows.columns)).astype({"chunk": "Int64", "doc_id": "Int64"})


def _long_texts(docs: DataFrame, shared, chunk: int) -> DataFrame:
    """Alignments of the closed texts of documents that are cut into chunks of so many characters."""
    text = F.concat(F.lit(" "), F.col("text"))
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.length("text") / chunk).cast("int")), lambda i: F.substring(text, i * chunk + 1, F.lit(chunk)))
    cut = docs.withColumn("doc", F.monotonically_increasing_id()).select("doc", "doc_id", F.posexplode(chunks).alias("chunk", "text"))
    cut = stored(cut.select("doc", "doc_id", (2 * F.col("chunk") + 1).cast("long").alias("place"), F.col("chunk").cast("long").alias("chunk"), "text"), "chunks")
    most, tasks = cut.agg(F.coalesce(F.max("chunk") + 1, F.lit(1)), F.ceil(F.count("*") / 4) + 1).first()
    level = stored(cut.repartition(tasks, "doc", "chunk").mapInPandas(_as_fragments, _FRAGMENT), "fragments")
    closed = [level]
    for _ in range(max(1, math.ceil(math.log(most, _FAN)))):
        groups = level.where("chunk is not null").groupBy("doc", F.floor(F.col("chunk") / _FAN))
        level = stored(groups.applyInPandas(_join_neighbours, _FRAGMENT), "fragments")
        closed.append(level)
    # The start and the end of a text are boundaries too.
    ends = level.where("chunk is not null")
    closed += [ends.withColumns({"closed": F.col("head"), "place": F.lit(-1).cast("long")}), ends.withColumns({"closed": F.col("tail"), "place": F.lit(1 << 60)})]
    texts = reduce(DataFrame.unionByName, closed).where("closed <> ''").select("doc", "doc_id", "place", F.col("closed").alias("text"))
    found = texts.repartition(tasks, "doc", "place").mapInArrow(_align(shared, False), _ALIGNED)
    # Numbers below 0 keep these blocks apart from those of whole texts.
    return stored(found.withColumn("block", -1 - F.col("block")), "long-alignments")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the groups of each document; its rows follow each other in order."""
    doc, digest, out = None, None, []
    for batch in batches:
        for now, groups in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if now != doc:
                out += [(doc, digest.hexdigest())] if digest else []
                doc, digest = now, hashlib.sha256()
            else:
                digest.update(b";")
            digest.update(groups.as_buffer())
    out += [(doc, digest.hexdigest())] if digest else []
    yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in out], pa.int64()), pa.array([h for _, h in out], pa.string())], names=["doc", "groups_sha256"])


def _weigh(pieces: pa.Table, known: pa.Table) -> pa.Table:
    """Look up the pairs of one block: how many links are the best of their id, and the sum of counts."""
    known = known.sort_by("pair")
    n, pairs = len(pieces), pieces.column("pairs").combine_chunks()
    times = np.asarray(pieces.column("times").combine_chunks().flatten())
    owner = np.repeat(np.arange(n), np.asarray(pc.fill_null(pc.list_value_length(pairs), 0)))
    at = np.searchsorted(np.asarray(known.column("pair")), np.asarray(pairs.flatten()))
    sums = []
    for name in ("best", "documents"):
        total = np.zeros(n, np.int64)
        np.add.at(total, owner, np.asarray(known.column(name))[at] * times)
        sums.append(pa.array(total))
    keep = pieces.drop_columns(["pairs", "times", "block"])
    return keep.append_column("n_best", sums[0]).append_column("count_sum", sums[1])


def align(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, chunk: int = 1 << 20) -> DataFrame:
    """Align the tokens of a byte-level (A) and a word-piece vocabulary (B) in every text.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Both tokenize a space and the
    text; special strings in it are plain text. Two tokens are linked when they cover a common byte;
    a pair of ids counts the documents that link it. Returns one row per input row: doc_id, n_a and
    n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their A id),
    count_sum (over links) and groups_sha256 (digest of ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that B cannot spell out as they stand, have zeros and no
    digest. Repeated rows count as documents of their own. Texts above ``chunk`` characters are cut
    into chunks; a single word longer than that is still tokenized as a whole.
    """
    spark = docs.sparkSession
    with open(byte_level or vocabulary_path(), encoding="utf-8") as a, open(pieces or vocabulary_path("piece_bpe_32k.model"), "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    width = _alignments(*shared.value).tokenizers.width
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))
    nowhere = F.lit(None).cast("long")
    text = F.when(F.col("text") != "", F.concat(F.lit(" "), F.col("text")))
    short = docs.where(~is_long).select(nowhere.alias("doc"), "doc_id", nowhere.alias("place"), text.alias("text"))
    short = stored(short.mapInArrow(_align(shared, True), _ALIGNED), "alignments")
    long = _long_texts(docs.where(is_long), shared, chunk)
    spoilt = long.groupBy("doc").agg(F.max("spoilt").alias("spoilt"))
    long_good = long.join(spoilt.where("not spoilt").select("doc"), "doc", "left_semi")

    in_blocks = short.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    in_blocks = stored(in_blocks, "pairs-of-blocks")
    in_long = long_good.select("doc", "block", F.explode("pairs").alias("pair"))
    counted = in_blocks.select("pair", "n").unionByName(in_long.select("doc", "pair").distinct().select("pair", F.lit(1).cast("long").alias("n")))
    counted = counted.groupBy("pair").agg(F.sum("n").alias("documents")).withColumn("a", F.floor(F.col("pair") / width))
    highest = counted.groupBy("a").agg(F.max("documents").alias("most"))
    counted = counted.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best"))
    wanted = in_blocks.select("block", "pair").unionByName(in_long.select("block", "pair").distinct()).join(counted, "pair")

    pieces_found = short.unionByName(long_good.select(*short.columns)).drop("spoilt")
    fields = "doc long, doc_id long, place long, n_a long, n_b long, n_groups long, groups binary, n_best long, count_sum long"
    weighed = pieces_found.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(_weigh, fields)
    sums = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]
    weighed = stored(weighed, "weighed-alignments")
    ordered = weighed.where("doc is not null").select("doc", "groups", "place").repartition("doc").sortWithinPartitions("doc", "place").select("doc", "groups")
    totals = weighed.where("doc is not null").groupBy("doc", "doc_id").agg(*[F.sum(c).alias(c) for c in sums])
    totals = totals.join(ordered.mapInArrow(_digests, "doc long, groups_sha256 string"), "doc")
    unknown = long.join(spoilt.where("spoilt"), "doc", "left_semi").groupBy("doc", "doc_id").agg(*[F.lit(0).cast("long").alias(c) for c in sums]).withColumn("groups_sha256", F.lit(""))
    whole = weighed.where("doc is null").withColumn("groups_sha256", F.col("groups").cast("string"))
    everything = reduce(DataFrame.unionByName, [x.select("doc_id", *sums, "groups_sha256") for x in (whole, totals, unknown)])
    links = (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links")
    return everything.select("doc_id", "n_a", "n_b", "n_groups", links, "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, aligned between the byte-level and the word-piece vocabulary."""
    return align(documents(spark, data_dir))
