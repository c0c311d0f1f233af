"""Tier jobs: landing files to Bronze, Bronze to Silver, Silver to Gold.

Each job is one write. Row counts are gathered with ``Observation`` during that
write, so accounting costs no extra pass over the data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadtier.operators import incidents, layout
from roadtier.sources import compaction, feed, tables
from roadtier.sources.schema import BRONZE_COLUMNS, GOLD_COLUMNS
from roadtier.streaming import ingest

log = logging.getLogger(__name__)


@dataclass
class TierReport:
    """Counts gathered while a tier was written."""

    tier: str
    path: str
    counts: dict[str, int] = field(default_factory=dict)
    columns: int = 0


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


@contextmanager
def _keeping_counts(spark: SparkSession) -> Iterator[None]:
    """Let ``Observation`` report on writes without rows too.

    Adaptive execution replaces a plan that turns out empty by an empty table, and loses the
    counts observed in it.
    """
    setting, rule = "spark.sql.adaptive.optimizer.excludedRules", "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, f"{before},{rule}" if before else rule)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def write_bronze(
    spark: SparkSession, landing_dir: str, bronze_dir: str, rows_per_file: int | None = None
) -> TierReport:
    """Load the landing ``*.csv`` files into Bronze, replacing the tier.

    Nothing is cleaned or dropped; rows whose start time is null land in the null
    partition. ``rows_per_file`` caps rows per output file.
    """
    records = feed.read_landing_records(spark, landing_dir, csv_only=True)
    obs = Observation("bronze")
    bronze = incidents.as_bronze(records).observe(obs, _count("loaded"))
    with _keeping_counts(spark):
        tables.write_partitioned_tier(bronze, bronze_dir, rows_per_file=rows_per_file)
    report = TierReport("bronze", bronze_dir, dict(obs.get), len(BRONZE_COLUMNS))
    log.info("bronze loaded %s rows into %s", report.counts.get("loaded"), bronze_dir)
    return report


def refine_to_silver(bronze: DataFrame, silver_dir: str) -> TierReport:
    """Apply the six Silver steps to Bronze rows and replace the Silver tier.

    Reports rows read, rows after each step, rows kept and dropped, and the number
    of duplicates removed; a positive duplicate count is logged as a warning.
    """
    o_in, o_req, o_dedup, o_out = (Observation(n) for n in ("read", "required", "dedup", "kept"))
    src = bronze.select(*BRONZE_COLUMNS).observe(o_in, _count("n"))
    cleaned = incidents.clean(src).observe(o_req, _count("n"))
    unique = incidents.deduplicate(cleaned).observe(o_dedup, _count("n"))
    silver = incidents.validate(unique).withColumn("silver_processed_at", F.current_timestamp())
    silver = silver.observe(o_out, _count("n"))
    with _keeping_counts(bronze.sparkSession):
        tables.write_partitioned_tier(silver, silver_dir)
    read, req, dedup, kept = (o.get["n"] for o in (o_in, o_req, o_dedup, o_out))
    counts = {
        "read": read, "required": req, "deduplicated": dedup, "kept": kept,
        "dropped": read - kept, "duplicates_removed": req - dedup,
    }
    log.info("silver read %d rows, kept %d, dropped %d", read, kept, read - kept)
    if counts["duplicates_removed"] > 0:
        log.warning("silver removed %d duplicate rows by id", counts["duplicates_removed"])
    return TierReport("silver", silver_dir, counts, len(silver.columns))


def build_gold(silver: DataFrame, gold_dir: str, rows_per_file: int | None = None) -> TierReport:
    """Derive Gold features from Silver rows and replace the flat Gold tier."""
    obs = Observation("gold")
    gold = incidents.to_gold(silver).observe(obs, _count("rows"))
    with _keeping_counts(silver.sparkSession):
        tables.write_flat_tier(gold, gold_dir, rows_per_file)
    counts = dict(obs.get)
    log.info("gold wrote %s rows, %d columns", counts.get("rows"), len(GOLD_COLUMNS))
    return TierReport("gold", gold_dir, counts, len(GOLD_COLUMNS))


def compact_tiers(spark: SparkSession, stream_bronze_dir: str, gold_dir: str) -> DataFrame:
    """Bring the files of stream Bronze, month by month, and of Gold near their row targets.

    Returns one row per month of stream Bronze and one for Gold: tier, year, month, rows, files_before
    and files_after. Read the tiers through ``compaction.read`` afterwards.
    """
    bronze = compaction.compact(spark, stream_bronze_dir, ingest.STREAM_BRONZE_SCHEMA, layout.BRONZE_ROWS_PER_FILE, tables.TIER_PARTITIONS)
    gold = compaction.compact(spark, gold_dir, spark.read.parquet(gold_dir).schema, layout.GOLD_ROWS_PER_FILE, [], append_only=False)
    rows = [("stream_bronze", *r) for r in bronze] + [("gold", None, None, *r) for r in gold]
    return spark.createDataFrame(rows, "tier string, year int, month int, rows bigint, files_before bigint, files_after bigint")
