"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is counted in blocks of equally many words. Highest quotients deal the blocks to the
sources, and the words of each source's blocks to its shards; inside a shard, documents stand in a seeded
order and the quota is filled from its start, once round for each whole pass over the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtier.llm.storage import documents, stored

_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)
#: The smallest target is counted in at least so many blocks, unless it has fewer words.
_LEAST_BLOCKS = 64


def apportion(parties: DataFrame, group: list[str], party: list[str], weight: str, seats: str, name: str) -> DataFrame:
    """Sainte-Laguë seats: add column ``name``, which sums to ``seats`` in each ``group``.

    A seat goes to the highest of weight / 1, weight / 3, weight / 5 ...; ties go by ``party``,
    nulls last. The seats that a party of n must get, and those it can get at most, follow from
    its share of seats - n/2 and seats + n/2, so that only about one quotient for each party is
    ranked. Groups whose weights are all 0 get no seats.
    """
    whole = Window.partitionBy(*group)
    share = F.col(weight) / F.sum(weight).over(whole)
    half = F.count("*").over(whole) / 2
    low = F.greatest(F.floor(share * (F.col(seats) - half) + 0.5), F.lit(0)).cast("long")
    high = F.floor(share * (F.col(seats) + half) + 0.5).cast("long") + 1
    bounds = parties.where(F.col(weight) > 0).withColumn("_low", low).withColumn("_high", high)
    bounds = bounds.withColumn("_open", F.col(seats) - F.sum("_low").over(whole))
    tries = bounds.withColumn("_seat", F.explode(F.sequence("_low", "_high")))
    best = Window.partitionBy(*group).orderBy((F.col(weight) / (2 * F.col("_seat") + 1)).desc(), *[F.asc_nulls_last(p) for p in party], "_seat")
    won = tries.withColumn("_won", (F.row_number().over(best) <= F.col("_open")).cast("long"))
    return won.groupBy(*parties.columns).agg((F.first("_low") + F.sum("_won")).alias(name))


def targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add each source's target: its part, by weight, of ``share`` times all words.

    No target exceeds ``most`` times its source; what is above goes to the others by weight,
    until none is. Sources are taken in the order in which they reach that limit, so the common
    level of the others is the highest that any prefix of them leaves.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source_size") * most / F.col("weight"), F.asc_nulls_last("source"))
    all_rows = Window.partitionBy(F.lit(0))
    before = F.sum("source_size").over(order.rowsBetween(*_UP_TO_HERE)) - F.col("source_size")
    weight_left = F.sum("weight").over(all_rows) - F.sum("weight").over(order.rowsBetween(*_UP_TO_HERE)) + F.col("weight")
    level = (F.sum("source_size").over(all_rows) * share - before * most) / weight_left
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(F.col("source_size") * float(most), F.max("_level").over(all_rows) * F.col("weight")))
        .drop("_level")
    )


def mix(docs: DataFrame, weights: list[int], share: float = 1.5, most: int = 2, block: int = 128, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` needs doc_id (long), text and source; other columns are ignored. Sources in code
    point order, null last, have the ``weights`` in turn, repeating. Words are runs of anything
    but white space; a null text has none. Returns one row per input row: doc_id, source, size,
    source_size, target (both of its source) and taken, at most ``most`` times size. A document at
    the end of a quota is taken in part. Repeated rows are each taken on their own. A block has
    ``block`` words, or fewer where a small source needs finer steps.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "word-counts")
    # In step with the square root of the source, so that a small one is not spread over shards of a document each.
    shards = F.greatest(F.floor(F.sqrt(F.count("*")) / 2), F.lit(1)).alias("shards")
    split = stored(sizes.groupBy(F.col("source").alias("s")).agg(shards), "mix-shards")
    sizes = sizes.join(split, F.col("source").eqNullSafe(F.col("s"))).withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards")).drop("s", "shards")
    cells = stored(sizes.groupBy("source", "shard").agg(F.sum("size").alias("cell_size")), "mix-cells")

    sources = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = targets(sources.withColumn("weight", F.get(cycle, (turn % len(weights)).cast("int"))), share, most)
    all_rows = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(all_rows)
    sources = sources.withColumn("block", F.greatest(F.least(F.floor(smallest / _LEAST_BLOCKS), F.lit(block)), F.lit(1)))
    total = F.round(F.sum("target").over(all_rows) / F.col("block")).cast("long")
    quotas = apportion(sources.withColumn("all", F.lit(0)).withColumn("blocks", total), ["all"], ["source"], "target", "blocks", "source_blocks")
    quotas = stored(sources.join(quotas.select(F.col("source").alias("s"), (F.col("source_blocks") * F.col("block")).alias("source_words")), F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "mix-sources")

    by_cell = cells.join(quotas.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    parts = apportion(by_cell.select("source", "shard", "cell_size", "source_words"), ["source"], ["shard"], "cell_size", "source_words", "quota")
    parts = stored(parts.select(F.col("source").alias("s"), F.col("shard").alias("h"), "cell_size", "quota"), "mix-quotas")

    queue = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size").rowsBetween(*_UP_TO_HERE)
    placed = sizes.withColumn("end", F.sum("size").over(queue))
    placed = placed.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")), "left").drop("s", "h")
    passes = F.floor(F.col("quota") / F.col("cell_size"))
    last = F.greatest(F.least("end", F.col("quota") - passes * F.col("cell_size")) - (F.col("end") - F.col("size")), F.lit(0))
    taken = F.coalesce(F.least(F.col("size") * most, F.col("size") * passes + last), F.lit(0)).cast("long")
    known = quotas.select(F.col("source").alias("s"), "source_size", "target")
    return (
        placed.withColumn("taken", taken)
        .join(known, F.col("source").eqNullSafe(F.col("s")))
        .select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "taken")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 3, 1, 2 to one and a half times their words."""
    return mix(documents(spark, data_dir), [3, 1, 2]).drop("source")
