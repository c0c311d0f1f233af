"""Ordered-sequence operators that stay parallel when one key holds many rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task. These operators window over (key, time bucket) instead and carry what a
bucket needs from earlier buckets through a per-bucket summary, which has at most
one row per key and bucket and is cheap to window over whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def gap_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    max_gap_seconds: int,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Number the maximal runs of each key in which every row starts at most
    ``max_gap_seconds`` after the previous one (equal times stay in the run).

    Adds ``run_no`` (1-based, increasing with time within the key). Keys must be
    non-null and ``ts`` non-null.
    """
    keys = list(keys)
    gap_us = int(max_gap_seconds) * 1_000_000
    bucket_us = int(bucket_seconds) * 1_000_000
    t = F.unix_micros(F.col(ts))
    rows = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_bucket))
    rows = rows.withColumn(
        "_inner_new", F.coalesce((F.col("_t") - F.col("_prev")) > gap_us, F.lit(False)).cast("int")
    )
    rows = rows.withColumn(
        "_inner_cum",
        F.sum("_inner_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    buckets = rows.groupBy(*keys, "_b").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.sum("_inner_new").alias("_inner_news"),
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(across)
    buckets = buckets.withColumn(
        "_first_new",
        F.when(prev_last.isNull(), 1).when(F.col("_first") - prev_last > gap_us, 1).otherwise(0),
    )
    buckets = buckets.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_first_new") + F.col("_inner_news")).over(
                across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*keys, "_b", "_first_new", "_offset")

    out = rows.join(buckets, [*keys, "_b"], "inner")
    run_no = (F.col("_offset") + F.col("_first_new") + F.col("_inner_cum")).cast("bigint")
    return out.withColumn("run_no", run_no).drop(
        "_t", "_b", "_prev", "_inner_new", "_inner_cum", "_first_new", "_offset"
    )


def running_max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    bucket: str,
) -> DataFrame:
    """Add ``max_before``: the largest ``value`` over all rows strictly earlier in
    ``order`` (a total order), computed per bucket and carried across buckets.

    ``bucket`` must be non-decreasing along ``order`` (e.g. the day of the first
    order column). Null values are ignored; ``max_before`` is null until one is seen.
    """
    order = list(order)
    within = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_mb_in", F.max(value).over(within))
    per_bucket = df.groupBy(bucket).agg(F.max(value).alias("_mb_bucket"))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_mb_prev", F.max("_mb_bucket").over(earlier)).drop("_mb_bucket")
    out = rows.join(per_bucket, bucket, "inner")
    return out.withColumn("max_before", F.greatest("_mb_in", "_mb_prev")).drop("_mb_in", "_mb_prev")
