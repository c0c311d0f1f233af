"""Lookup joins: enrich a large fact table from a small dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on one shared column; the key appears once, first.

    Unmatched and null keys get null lookup columns; a key repeated in the lookup
    multiplies the fact row. Spark sends the lookup to every task when its size is
    below the session's broadcast threshold, and joins by shuffle otherwise.
    """
    joined = fact.join(dim, key, "left")
    return joined.select(key, *[c for c in joined.columns if c != key])
