"""Sharding by a Hilbert curve over several metadata columns.

Neighbours on the curve are alike in every dimension, so a shard cut from it covers a small
range of each, and readers that filter on any of them can skip whole shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtier.llm.ranks import cells_for, numbered
from roadtier.llm.storage import documents, stored

_BITS = 3


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below 2**bits.

    ``levels`` has a row for each dimension. The coordinates are turned into the transposed
    index by undoing, from the top bit down, the reflections and swaps of each curve level.
    """
    x = levels.astype(np.int64).copy()
    dims = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(dims):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | (x[i] >> b) & 1
    return index


def text_level(rows: DataFrame, column: str) -> Column:
    """A number that orders strings, nulls first, by which eighth of the rows they begin in.

    Whole strings are compared, so names with a long common beginning are told apart.
    """
    value = F.coalesce(column, F.lit(""))
    everything = Window.partitionBy(F.lit(0))
    counts = rows.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    ends = counts.select("value", F.sum("n").over(everything.orderBy("value")).alias("end"), F.sum("n").over(everything).alias("total"))
    cuts = ends.agg(*[F.min(F.when(F.col("end") * 2**_BITS >= F.col("total") * i, F.col("value"))) for i in range(1, 2**_BITS)]).first()
    return sum(((value >= F.lit(c)).cast("double") for c in cuts if c is not None), F.lit(0.0))


def curve_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (gapless from 0 in a shard) to every row.

    ``dimensions`` are numeric columns; each is cut into eight levels of about equal row counts,
    nulls first. Rows are taken along the curve and cut into runs whose lengths differ by one at
    most. Rows of equal position are ordered by doc_id, and rows that tie there are
    interchangeable. ``rows`` is read several times; pass stored rows. An empty table stays empty.
    """
    steps = [i / 2**_BITS for i in range(1, 2**_BITS)]
    first = rows.agg(F.count("*").alias("n"), *[F.percentile_approx(c, steps).alias(c) for c in dimensions]).first()
    # Repeated cuts stay: values of a column with few of them then lie apart on the curve.
    total, cuts = first["n"], {c: first[c] or [] for c in dimensions}

    @F.pandas_udf("int")
    def position(point: pd.DataFrame) -> pd.Series:
        levels = np.stack([np.where(point[c].isna(), 0, np.searchsorted(cuts[c], point[c].to_numpy(float), side="right")) for c in dimensions])
        return pd.Series(hilbert_index(levels, _BITS).astype("int32"))

    cells = max(1, cells_for(total) // 16)
    placed = stored(
        rows.withColumn("_curve", position(F.struct(*dimensions))).withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells))).withColumn("_all", F.lit(0)), "curve"
    )
    ranked = numbered(placed, ["_all"], ["_curve", "_cell"], [F.col("doc_id"), *map(F.col, dimensions)], "_rank")
    shard = F.floor((F.col("_rank") * shards + (shards - 1)) / max(total, 1)).cast("int")
    start = F.floor(F.col("shard").cast("long") * F.lit(total) / shards).cast("long")
    cut = ranked.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    return cut.withColumn("slot", F.col("_rank") - start).drop("_all", "_curve", "_cell", "_rank")


def sharded_texts(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard texts by language, source and size.

    ``docs`` needs doc_id (long), text, lang and source. Returns one row per input row: doc_id,
    size (UTF-8 bytes and one for the line end; a null text counts as empty), text_crc32, law
    (``rows``: row counts of shards differ by one at most), shard, slot and grown_shard (null,
    as this law moves rows when shards are added).
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    described = docs.select("doc_id", size.alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), "lang", "source")
    described = stored(described, "sizes")
    levels = {f"_{c}": text_level(described, c) for c in ("lang", "source")}
    cut = curve_shards(described.withColumns(levels).drop("lang", "source"), ["_lang", "_source", "size"], shards)
    return cut.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards that can be pruned by language, source and size."""
    return sharded_texts(documents(spark, data_dir))
