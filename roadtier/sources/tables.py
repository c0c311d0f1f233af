"""Parquet readers and tier writers (scans and sinks).

A tier is a Parquet folder that each batch run replaces whole. Bronze and Silver
are partitioned by ``year``/``month`` of the start time; Gold is flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadtier.operators import layout

TIER_PARTITIONS = ["year", "month"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a data folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tier(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a tier, recovering partition columns from folder names.

    An empty partitioned tier has no data files to infer from, so callers that may
    meet one pass the schema.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitioned_tier(
    df: DataFrame, path: str, keys: list[str] | None = None, rows_per_file: int | None = None
) -> None:
    """Replace a tier with Parquet partitioned by ``keys`` (default year, month).

    Rows are first rebalanced on the partition keys so that each task writes few
    files per partition and no single task receives a whole large month; months
    absent from the new data disappear because the write replaces the folder.
    """
    keys = keys or TIER_PARTITIONS
    writer = layout.cluster_by_keys(df, keys).write.mode("overwrite").partitionBy(*keys)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Replace those partitions of a tier that ``df`` has rows of; all others keep their files.

    ``df`` is read from a tier with the same partitions: its tasks hold few of them each, so the rows
    are written as they lie, without another shuffle.
    """
    df.write.mode("overwrite").partitionBy(*(keys or TIER_PARTITIONS)).option("partitionOverwriteMode", "dynamic").parquet(path)


def write_flat_tier(df: DataFrame, path: str, rows_per_file: int | None = None) -> None:
    """Replace a tier with unpartitioned Parquet, files sized by adaptive execution.

    ``rows_per_file`` additionally caps the rows written to any one file.
    """
    writer = layout.size_by_bytes(df).write.mode("overwrite")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
