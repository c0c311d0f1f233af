"""Merge newly landed records into a stored Silver tier without rebuilding it.

Silver keeps the preferred copy of each id and then drops it if it is out of range. A later merge
has to know those copies too, or an older one would bring the id back. They are kept beside
Silver, in the ``withheld`` folder.

A merge first writes the new content of every month it changes to a folder of its own, and then
replaces these months in Silver. Should it stop while replacing them, the next merge starts by
doing that again from the same folder, so nothing is lost and nothing has to be repaired by hand.
Months without changes keep their files.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier import session
from roadtier.operators import incidents
from roadtier.plans import tiers
from roadtier.sources import tables
from roadtier.sources.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

log = logging.getLogger(__name__)


def _month() -> Column:
    return F.col("year") * 100 + F.col("month")


@dataclass(frozen=True)
class SilverStore:
    """A Silver tier that can be merged into: the tier, and the copies kept out of it."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def withheld(self) -> str:
        return f"{self.root}/withheld"

    def read(self, spark: SparkSession) -> DataFrame:
        return tables.read_tier(spark, self.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS)

    def read_withheld(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BRONZE_SCHEMA).parquet(self.withheld)


def build(bronze: DataFrame, store: SilverStore) -> tiers.TierReport:
    """Build the store anew from Bronze rows; a merge that was left unfinished is dropped."""
    spark = bronze.sparkSession
    for folder in _unfinished(spark, store):
        session.mark(spark, f"{folder}/_DONE")
    report = tiers.refine_to_silver(bronze, store.silver)
    # An id that has copies but is not in Silver has a preferred copy out of range: the first of those that are.
    outside = incidents.clean(bronze.select(*BRONZE_COLUMNS)).where(~incidents.in_valid_range())
    withheld = incidents.deduplicate(outside).join(store.read(spark).select("id"), "id", "left_anti")
    withheld.select(*BRONZE_COLUMNS).write.mode("overwrite").parquet(store.withheld)
    return report


def _preferred(new: str, old: str) -> Column:
    """Whether a new copy comes before the old one: later start time, then lower description.

    Copies that tie in both leave the old one in place.
    """
    later = F.col(f"{new}.start_time") > F.col(f"{old}.start_time")
    same = F.col(f"{new}.start_time") == F.col(f"{old}.start_time")
    text, before = F.col(f"{new}.description"), F.col(f"{old}.description")
    lower = text.isNotNull() & (before.isNull() | (text < before))
    return later | (same & lower)


def _decide(spark: SparkSession, arrivals: DataFrame, store: SilverStore) -> DataFrame:
    """Arrivals that replace the preferred copy of their id, or are its first one.

    Adds where the old copy lies: ``old_start_time`` and ``old_month``, null unless in Silver.
    """
    ranked = ["id", "start_time", "description"]
    stored = tables.read_tier(spark, store.silver, SILVER_SCHEMA).select(*ranked, _month().alias("month_no"))
    withheld = store.read_withheld(spark).select(*ranked, F.lit(None).cast("int").alias("month_no"))
    old = stored.unionByName(withheld).alias("old")
    joined = arrivals.alias("new").join(old, F.col("new.id") == F.col("old.id"), "left")
    won = joined.where(F.col("old.id").isNull() | _preferred("new", "old"))
    in_silver = F.col("old.month_no").isNotNull()
    return won.select("new.*", F.when(in_silver, F.col("old.start_time")).alias("old_start_time"), F.col("old.month_no").alias("old_month"))


def merge(spark: SparkSession, bronze: DataFrame, store: SilverStore) -> DataFrame:
    """Merge Bronze rows into the store; returns one row for each id whose Silver row changed.

    Columns: id, change ('inserted', 'updated' or 'removed'), start_time (of the new Silver row) and
    old_start_time (of the old one). Afterwards, Silver holds what a build from all Bronze rows
    together would give. The changes are read from the shared folder.
    """
    for folder in _unfinished(spark, store):
        log.warning("finishing the merge that %s was left with", folder)
        _replace_months(spark, folder, store)
        session.mark(spark, f"{folder}/_DONE")

    changes = session.run_folder(spark, "silver-changes")
    arrivals = incidents.deduplicate(incidents.clean(bronze.select(*BRONZE_COLUMNS)))
    arrivals = arrivals.withColumn("valid", incidents.in_valid_range())
    _decide(spark, arrivals, store).write.parquet(changes)
    won = spark.read.parquet(changes)
    months = {m for r in won.select(F.when(F.col("valid"), _month()).alias("new"), "old_month").distinct().collect() for m in r if m is not None}
    if won.count():
        folder = f"{store.root}/merge-{uuid.uuid4().hex[:12]}"
        _prepare(spark, won, sorted(months), folder, store)
        _replace_months(spark, folder, store)
        session.remove_own(spark, folder)
    log.info("merged %s: %d months changed", store.silver, len(months))
    change = F.when(~F.col("valid"), "removed").when(F.col("old_month").isNull(), "inserted").otherwise("updated")
    shown = won.where("valid or old_month is not null")
    return shown.select("id", change.alias("change"), F.when(F.col("valid"), F.col("start_time")).alias("start_time"), "old_start_time")


def _prepare(spark: SparkSession, won: DataFrame, months: list[int], folder: str, store: SilverStore) -> None:
    """Write the new content of the changed months and of ``withheld``, then say that it is complete."""
    replaced = won.select("id")
    # Stored on their own, the ids that leave Silver are known to be few, where they are: then Spark sends
    # them to Silver's rows, and need not shuffle these.
    won.where("old_month is not null").select("id").write.parquet(f"{folder}/leaving")
    leaving = spark.read.schema("id string").parquet(f"{folder}/leaving")
    stay = store.read(spark).where(_month().isin(months)).join(leaving, "id", "left_anti")
    new = incidents.validate(won.where("valid").select(*BRONZE_COLUMNS)).withColumn("silver_processed_at", F.current_timestamp())
    tables.write_partitioned_tier(stay.unionByName(new), f"{folder}/silver")
    withheld = store.read_withheld(spark).join(replaced, "id", "left_anti").unionByName(won.where("not valid").select(*BRONZE_COLUMNS))
    withheld.write.parquet(f"{folder}/withheld")
    spark.createDataFrame([(m,) for m in months], "month_no int").coalesce(1).write.parquet(f"{folder}/months")
    session.mark(spark, f"{folder}/_READY")


def _unfinished(spark: SparkSession, store: SilverStore) -> list[str]:
    """Folders of merges that were complete but may not have reached Silver."""
    ready = session.matching_folders(spark, f"{store.root}/merge-*", "_READY")
    return [f for f in ready if not session.exists(spark, f"{f}/_DONE")]


def _replace_months(spark: SparkSession, folder: str, store: SilverStore) -> None:
    """Bring prepared months into Silver. Doing it twice changes nothing more."""
    prepared = tables.read_tier(spark, f"{folder}/silver", SILVER_SCHEMA)
    tables.replace_partitions(prepared, store.silver)
    left = {r[0] for r in prepared.select(_month()).distinct().collect()}
    empty = prepared.drop(*tables.TIER_PARTITIONS).limit(0)
    for (month,) in spark.read.parquet(f"{folder}/months").collect():
        if month not in left:  # all its records have moved or left
            empty.write.mode("overwrite").parquet(f"{store.silver}/year={month // 100}/month={month % 100}")
    spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder}/withheld").write.mode("overwrite").parquet(store.withheld)
