"""Exact deduplication of a new batch of texts against an immutable snapshot.

The snapshot's distinct digests are held in static filters, one for each hash bucket. A digest
of the new batch that its filter rejects is new for certain; only the others are looked up in
the snapshot, and what is found there is confirmed on the texts themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm import fuse_filter
from roadtier.llm.storage import documents, stored

_KEYS_PER_BUCKET = 100_000
_SLOTS = 1 << 20


def normalised(text: str = "text") -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of every row."""
    return docs.select("doc_id", F.sha2(normalised(), 256).alias("text_sha256"))


def _keys(hexadecimal: pd.Series) -> np.ndarray:
    return np.fromiter((int(x[:16], 16) for x in hexadecimal), np.uint64, len(hexadecimal))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    built = fuse_filter.build(np.unique(_keys(rows.text_sha256)))
    return pd.DataFrame({"bucket": rows.bucket[:1], "seed": built.seed, "segment": built.segment, "slots": [built.slots.tobytes()]})


def _screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if not len(rows) or not len(filters):
        return rows[:0][["text_sha256", "first_id"]]
    seed, segment, slots = filters.loc[0, ["seed", "segment", "slots"]]
    known = fuse_filter.contains(fuse_filter.FuseFilter(int(seed), int(segment), np.frombuffer(slots, np.uint16)), _keys(rows.text_sha256))
    return rows.loc[known, ["text_sha256", "first_id"]]


def _groups(rows: DataFrame, buckets: int) -> DataFrame:
    grouped = rows.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    return grouped.withColumn("bucket", F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)))


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One filter for each bucket of the snapshot's digests: bucket, seed, segment, slots."""
    return groups.select("bucket", "text_sha256").groupBy("bucket").applyInPandas(_build, "bucket long, seed long, segment long, slots binary")


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_SLOTS))


def _confirmed(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs of rows with one digest whose texts are the same byte for byte.

    Only texts whose id falls into a slot of some pair are moved. The list of slots is bounded, so
    it can be sent to every task however many pairs there are.
    """
    ends = found.select("text_sha256", F.explode(F.array("first_id", "kept_id")).alias("doc_id"))
    slots = ends.select(_slot("doc_id").alias("slot")).distinct()
    near = docs.withColumn("slot", _slot("doc_id")).join(F.broadcast(slots), "slot", "left_semi")
    texts = near.select("doc_id", normalised().alias("text")).join(ends.hint("merge"), "doc_id").where(F.sha2("text", 256) == F.col("text_sha256"))
    return texts.groupBy("text_sha256").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low = high").select("text_sha256")


def duplicates(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Find equal texts within ``batch`` and between it and ``snapshot``.

    Both need doc_id (long) and text; other columns are ignored. Texts are equal when identical
    after replacing each run of white space by one space; null counts as empty. Of equal texts a
    row of the snapshot stays, or else one of the batch, each time that with the smallest doc_id.
    Returns one row per input row of both: doc_id, keep_id, group_size, kept, text_sha256. Repeated
    rows (same id and text) count in group_size and share their ``kept``. A row without an id
    stays only if no equal row has one.
    """
    docs = snapshot.select("doc_id", "text", F.lit(False).alias("new")).unionByName(batch.select("doc_id", "text", F.lit(True).alias("new")))
    rows = stored(docs.select("doc_id", "new", F.sha2(normalised(), 256).alias("text_sha256")), "digests")
    buckets = rows.count() // _KEYS_PER_BUCKET + 1
    old = stored(_groups(rows.where("not new"), buckets), "snapshot-digests")
    fresh = stored(_groups(rows.where("new"), buckets), "batch-digests")
    screened = (
        fresh.select("bucket", "text_sha256", "first_id").groupBy("bucket").cogroup(snapshot_filters(old).groupBy("bucket"))
        .applyInPandas(_screen, "text_sha256 string, first_id long")
    )
    found = stored(screened.join(old.select("text_sha256", F.col("first_id").alias("kept_id"), F.col("rows").alias("old_rows")), "text_sha256"), "known-digests")
    known = found.join(_confirmed(found, docs), "text_sha256").select("text_sha256", "kept_id", "old_rows")
    both = fresh.join(known, "text_sha256", "left")
    size = F.col("rows") + F.coalesce("old_rows", F.lit(0))
    of_new = both.select("text_sha256", F.lit(True).alias("new"), F.coalesce("kept_id", "first_id").alias("keep_id"), size.alias("group_size"))
    added = fresh.join(known, "text_sha256").select("text_sha256", F.col("rows").alias("new_rows"))
    of_old = old.join(added, "text_sha256", "left").select(
        "text_sha256", F.lit(False).alias("new"), F.col("first_id").alias("keep_id"), (F.col("rows") + F.coalesce("new_rows", F.lit(0))).alias("group_size")
    )
    groups = stored(of_old.unionByName(of_new), "digest-groups")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(groups, ["text_sha256", "new"]).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def duplicates_by_age(docs: DataFrame) -> DataFrame:
    """``duplicates`` of one table: its older half of ids is the snapshot, the newer half the batch.

    As ids grow with age, the smallest doc_id of equal texts stays. Rows without an id are new.
    """
    middle = docs.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0] or 0
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return duplicates(docs.where(old), docs.where(~old))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return duplicates_by_age(documents(spark, data_dir))
