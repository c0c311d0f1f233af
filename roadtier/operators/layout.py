"""Table layout: change how a table is split into partitions and files, never its rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

BRONZE_ROWS_PER_FILE = 100_000
GOLD_ROWS_PER_FILE = 500_000
ASSUMED_ROW_BYTES = 1024


def cluster_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Co-locate rows with equal ``keys`` before a partitioned write.

    A rebalance hint, unlike ``repartition(n, *keys)``, lets adaptive execution split
    an oversized key (a big month) over several tasks and merge small ones, and it
    needs no row count up front.
    """
    return df.hint("rebalance", *keys)


def size_by_bytes(df: DataFrame) -> DataFrame:
    """Spread rows evenly into partitions of about the advisory shuffle size."""
    return df.hint("rebalance")


def parts_for_rows(row_count: int, rows_per_part: int) -> int:
    """max(1, floor(rows / rows_per_part)) parts, the count-based sizing rule."""
    return max(1, row_count // rows_per_part)


def parts_for_bytes(row_count: int, target_mb: int = 128, row_bytes: int = ASSUMED_ROW_BYTES) -> int:
    """Part count for a target file size, assuming a fixed size per row."""
    return max(1, (row_count * row_bytes) // (target_mb * 1024 * 1024))


def size_by_rows(df: DataFrame, row_count: int, rows_per_part: int, keys: list[str] | None = None) -> DataFrame:
    """Repartition into ``parts_for_rows`` parts when the row count is already known.

    With ``keys`` the parts are hash partitions of those keys, otherwise round robin.
    """
    n = parts_for_rows(row_count, rows_per_part)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Mark a table for reuse by later actions; it is filled lazily on first use."""
    return df.persist(level)


def release(df: DataFrame) -> DataFrame:
    return df.unpersist()
