"""Landing files as a stream into a stream Bronze folder, each file taken exactly once.

The file source takes the oldest files first (by modification time), one file per
micro-batch by default, and records what it took in the checkpoint; the Parquet
sink commits each batch to its ``_spark_metadata`` log, so readers of the folder
see committed files only and a restart neither loses nor repeats a file. Stream
Bronze is kept apart from batch Bronze: the two have different columns, and a
batch overwrite must never delete what a live stream committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadtier import session
from roadtier.operators import incidents
from roadtier.sources import compaction, feed
from roadtier.sources.schema import RECORD_SCHEMA, STREAM_BRONZE_COLUMNS

WATERMARK_DELAY = "1 hour"
TRIGGER_INTERVAL = "30 seconds"
# The file source forgets files older than this, counted from the newest one: beyond any backfill.
MAX_FILE_AGE = "36500d"
# Each micro-batch writes four log files. On a plain file system, Spark's default way to write one starts
# a process to look for links; this one doesn't. Distributed stores keep the default.
LOG_WRITER = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
}


STREAM_BRONZE_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Typed records of new landing files (every name, subfolders included) with lineage.

    Adds ``ingestion_timestamp`` (the micro-batch's time), ``source_file`` (the
    file's URI) and the calendar keys; declares the one-hour event-time watermark.
    Nothing stateful follows, so late rows are kept.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", MAX_FILE_AGE)
    text = feed.landing_text(reader, landing_dir, csv_only=False, read_at=True)
    typed = text.select(
        *feed.typed_record(),
        F.col("read_at").alias("ingestion_timestamp"),
        "source_file",
    )
    bronze = incidents.with_calendar(typed).select(*STREAM_BRONZE_COLUMNS)
    return bronze.withWatermark("start_time", WATERMARK_DELAY)


def log_settings(spark: SparkSession, *folders: str) -> dict[str, str]:
    """How a stream that keeps its logs in these folders writes them; it keeps this from its start on."""
    return LOG_WRITER if all(session.on_local_disk(spark, f) for f in folders) else {}


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    until_drained: bool = False,
    files_per_trigger: int = 1,
    interval: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start appending landing files to stream Bronze, partitioned by year and month.

    With ``until_drained`` the query takes every file present and stops;
    otherwise it runs a micro-batch every ``interval`` (30 seconds) until stopped.
    Returns the running query handle.
    """
    stream = landing_stream(spark, landing_dir, files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("year", "month")
    )
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime=interval)
    with session.settings(spark, log_settings(spark, checkpoint_dir, bronze_dir)):
        return writer.start(bronze_dir)


def read_stream_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Committed rows of a stream Bronze folder, compacted or not, columns in stored order."""
    return compaction.read(spark, bronze_dir, STREAM_BRONZE_SCHEMA).select(*STREAM_BRONZE_COLUMNS)


def file_lineage(stream_bronze: DataFrame, landing_dir: str) -> DataFrame:
    """Per source file: landing path, rows, start-time range and null start times.

    ``source_file`` is the file's URI; the landing path is what follows the landing
    folder in it.
    """
    root = landing_dir.rstrip("/")
    root = root[len("file:"):] if root.startswith("file:") else root
    path = F.regexp_replace(F.col("source_file"), r"^file:(//)?", "")
    landing_path = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    return (
        stream_bronze.withColumn("file_path", landing_path)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.min("start_time").alias("min_start"),
            F.max("start_time").alias("max_start"),
            F.sum(F.col("start_time").isNull().cast("int")).cast("bigint").alias("null_start"),
        )
    )
