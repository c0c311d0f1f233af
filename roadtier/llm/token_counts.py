"""Token counts of texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadtier.llm.bpe import WORDS, MergeTable, Remembered, vocabulary_path
from roadtier.llm.storage import documents


def counter(definition: str):
    """A function from text to token count for a byte-level vocabulary (its JSON text).

    Special strings inside a text count as one token each and end the words around them.
    Counts of words seen before are remembered, up to a bounded number.
    """
    table = MergeTable(definition)
    words = Remembered(table.count)
    special = re.compile("|".join(map(re.escape, table.specials))) if table.specials else None

    def count(text: str) -> int:
        if special is None or not special.search(text):
            return sum(map(words.__getitem__, WORDS.findall(text)))
        parts = special.split(text)
        return len(parts) - 1 + sum(words[w] for part in parts for w in WORDS.findall(part))

    return count


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Size of every text in bytes and tokens.

    ``docs`` needs doc_id (long) and text; other columns are ignored. ``vocabulary`` is the path
    of a byte-level JSON vocabulary, by default the one in TOKENIZER_DIR; it is read here and
    sent to the tasks. Returns one row per input row: doc_id, n_bytes, n_tokens, over_limit
    (more than ``limit`` tokens). A null text counts as empty: 0 bytes, 0 tokens.
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            tokens = [count(t) for t in texts]
            columns = [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a 1024-token context."""
    return token_counts(documents(spark, data_dir))
