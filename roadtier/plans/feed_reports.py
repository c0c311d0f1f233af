"""Reports over the landing feed: resent records and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtier.operators import sequences
from roadtier.sources import feed

WATERMARK_DELAY_MICROS = 3_600 * 1_000_000  # the stream's one-hour event-time watermark


def resent_records(parsed: DataFrame) -> DataFrame:
    """Ids found in two or more landing files, with their first and last file.

    ``parsed`` carries file_path, arrived_at and id. Rows are first reduced to one
    per (id, file), so an id repeated many times costs one row per file afterwards.
    """
    per_file = (
        parsed.where(F.col("id").isNotNull())
        .groupBy("id", "file_path", "arrived_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = F.struct("arrived_at", "file_path")
    return (
        per_file.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min(order).alias("_first"),
            F.max(order).alias("_last"),
        )
        .where(F.col("files") >= 2)
        .select(
            "id", "files", "rows",
            F.col("_first.file_path").alias("first_file"),
            F.col("_last.file_path").alias("last_file"),
        )
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per landing file, rows behind the watermark left by all earlier files.

    Files are taken in (arrived_at, file_path) order. The watermark before file k is
    the latest start_time seen in files 1..k-1 minus one hour. Lines are first reduced
    to counts per file and start time. The running maximum is computed per arrival day
    and carried across days (see ``sequences``), so no task ever holds the whole file list.
    """
    line = feed.without_trailing_cr(F.col("line"))
    is_data = (F.col("line_no") > 1) & (line != "")
    start = feed.typed_field(feed.split_text_fields(line)["start_time"], T.TimestampType())
    times = lines.groupBy(
        "file_path", "arrived_at", F.when(is_data, F.unix_micros(start)).alias("start_us")
    ).agg(F.count(F.when(is_data, 1)).alias("n"))
    files = times.groupBy("file_path", "arrived_at").agg(F.max("start_us").alias("max_start_us"))
    files = files.withColumn("day", F.to_date("arrived_at"))
    files = sequences.running_max_before(files, ["arrived_at", "file_path"], "max_start_us", "day")
    marks = files.select(
        "file_path", "arrived_at", (F.col("max_before") - F.lit(WATERMARK_DELAY_MICROS)).alias("wm_us")
    )
    late = F.when(F.col("start_us") < F.col("wm_us"), F.col("n")).otherwise(0)
    return (
        times.join(marks, ["file_path", "arrived_at"])
        .groupBy("file_path", "arrived_at", "wm_us")
        .agg(F.sum("n").alias("rows"), F.sum(late).alias("late_rows"))
        .select("file_path", "arrived_at", "rows", F.timestamp_micros("wm_us").alias("watermark_before"), "late_rows")
    )
