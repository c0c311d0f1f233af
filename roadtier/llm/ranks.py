"""Gapless numbering of rows without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cells_for(rows: int) -> int:
    """Cells to split one group into: in step with the square root of the table, so that
    neither a cell nor the list of cells outgrows a task."""
    return max(1, int(rows**0.5) // 4)


def numbered(df: DataFrame, group: list[str], cell: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of each ``group`` from 0, by ``cell`` and by ``order`` inside a cell.

    Only the cells' row counts are ordered as a whole; rows are sorted cell by cell.
    """
    before = Window.partitionBy(*group).orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*group, *cell).agg(F.count("*").alias("_rows"))
    starts = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    keys = [*group, *cell]
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return df.withColumn("_inside", inside).join(starts, keys).withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside")
