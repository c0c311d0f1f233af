"""Generic cleaning, validation and deduplication operators.

Each takes column names and thresholds as arguments; columns a table lacks are
skipped by the optional rules (trim, upper-case, fill), so partial tables work.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def present_value(df: DataFrame, name: str) -> Column:
    """True when a column's value is neither null nor (for floating types) NaN."""
    c = F.col(name)
    ok = c.isNotNull()
    if _is_floating(df, name):
        ok = ok & ~F.isnan(c)
    return ok


def trim_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    todo = {c: F.trim(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(todo) if todo else df


def upper_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    todo = {c: F.upper(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(todo) if todo else df


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """One predicate: every listed column is neither null nor NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present_value(df, c)
    return cond


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null or NaN (an empty string stays)."""
    return df.where(all_present(df, columns))


def fill_missing(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace null and NaN by a fixed value in the listed columns that exist."""
    todo = {}
    for c, value in fills.items():
        if c in df.columns:
            todo[c] = F.when(~present_value(df, c), F.lit(value)).otherwise(F.col(c))
    return df.withColumns(todo) if todo else df


def within_ranges(ranges: dict[str, tuple[float, float]]) -> Column:
    """Inclusive range test over several columns; a null value fails."""
    cond = F.lit(True)
    for c, (lo, hi) in ranges.items():
        cond = cond & F.coalesce(F.col(c).between(lo, hi), F.lit(False))
    return cond


def range_filter(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    return df.where(within_ranges(ranges))


def range_flag(df: DataFrame, out: str, column: str, lo: float, hi: float) -> DataFrame:
    """Add a boolean flag for ``lo <= column <= hi``; null gives false; drops nothing."""
    if column not in df.columns:
        return df
    return df.withColumn(out, F.coalesce(F.col(column).between(lo, hi), F.lit(False)))


def ascending_rank(fields: Sequence[Column]) -> Column:
    """Pack ranking fields into one struct whose ascending order is the ranking.

    Struct comparison is field by field with nulls first, so a field list such as
    ``[ts.isNull(), -unix_micros(ts), text.isNull(), text]`` means: latest time
    first, then lowest text with nulls last. Used where a ranking must be an
    aggregate (streaming state, grouped accounting).
    """
    return F.struct(*[f.alias(f"r{i}") for i, f in enumerate(fields)])


def survivor_struct(columns: Sequence[str], rank: Sequence[Column]) -> Column:
    """``struct(rank, row)``: its minimum per key is the first-ranked row."""
    return F.struct(ascending_rank(rank).alias("rank"), F.struct(*columns).alias("row"))


def keep_first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the row that sorts first by ``order`` within each key (null keys form one group).

    Planned as ``row_number() = 1``, which Spark turns into a per-partition group
    limit before the shuffle: every map task forwards at most one row per key, so
    a key that holds a large share of the table stays cheap. The window keeps
    column pruning intact: a later projection reads only the columns it and the
    ranking need. Rows equal on every ``order`` column are interchangeable.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project ``columns`` and drop rows with any null or NaN among them."""
    return df.select(*columns).where(all_present(df.select(*columns), columns))
