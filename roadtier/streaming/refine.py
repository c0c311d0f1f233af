"""Continuous Silver, running counts and scoring over the stream Bronze folder.

Silver's deduplication spans micro-batches: a streaming aggregation keeps, per id,
the best copy seen so far (the same ``min(struct(rank, row))`` Silver uses in
batch) in the checkpointed state store. Each micro-batch emits the ids whose best
copy changed; ``foreachBatch`` writes them to a changelog folder, one partition
per batch id, replaced whole if the batch is re-run, so the changelog is exactly
once. Readers take the latest version of each key and then apply the steps that
must follow deduplication (range checks), so an id whose newest best copy is out
of range disappears, as in batch Silver.

The changelog grows with every batch. Compacting it writes current Silver into a snapshot
beside it, numbered after the last batch it covers. Readers take the newest snapshot and the
batches that came later. The stream itself never reads either: which copy is the best one of
an id, in range or not, it knows from its state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadtier import session
from roadtier.operators import incidents, quality
from roadtier.sources import tables, versions
from roadtier.sources.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from roadtier.streaming.ingest import MAX_FILE_AGE, STREAM_BRONZE_SCHEMA

BATCH_COLUMN = "batch_no"  # folder names starting with "_" are hidden from readers
CHANGE_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("silver_processed_at", T.TimestampType()), T.StructField(BATCH_COLUMN, T.LongType())])

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a stateful query with its state on local disk, leaving the session as it was.

    State grows with the ids, so it is kept in RocksDB, not on the executors' heap. A query
    keeps its store and its ``partitions`` for the life of its checkpoint and runs on its own
    copy of the session, so the settings only need to hold while it starts.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    with session.settings(spark, wanted):
        yield


def bronze_source(spark: SparkSession, bronze_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream Bronze rows as a stream (committed files only, via the sink's log)."""
    reader = spark.readStream.schema(STREAM_BRONZE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(bronze_dir)


def best_copies(bronze_stream: DataFrame) -> DataFrame:
    """Silver steps 1-4 as a streaming aggregation: the best copy of each id so far."""
    cleaned = incidents.clean(bronze_stream.select(*BRONZE_COLUMNS))
    packed = quality.survivor_struct(BRONZE_COLUMNS, incidents.survivor_rank())
    return cleaned.groupBy("id").agg(F.min(packed).alias("best")).select(
        *[F.col(f"best.row.{c}").alias(c) for c in BRONZE_COLUMNS]
    )


def changelog_writer(
    changelog_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch under its own batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{changelog_dir}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_versions(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each key in a changelog (null keys form one group)."""
    cols = [c for c in log.columns if c != BATCH_COLUMN]
    newest = log.groupBy(*keys).agg(
        F.max(F.struct(F.col(BATCH_COLUMN), F.struct(*cols).alias("row"))).alias("v")
    )
    return newest.select(*[F.col(f"v.row.{c}").alias(c) for c in cols])


def start_silver_stream(
    spark: SparkSession,
    bronze_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    until_drained: bool = True,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run Silver's deduplication continuously; each batch's changed ids go to the changelog.

    ``transform`` may turn the changed Silver rows into another shape (such as
    scored Gold rows) before they are stored.
    """

    def stamp(batch: DataFrame) -> DataFrame:
        out = batch.withColumn("silver_processed_at", F.current_timestamp())
        return transform(out) if transform else out

    updates = best_copies(bronze_source(spark, bronze_dir, files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(changelog_dir, stamp))
    )
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime="30 seconds")
    with state_settings(spark, partitions):
        return writer.start()


def read_stream_silver(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current stream Silver: the newest best copy per id, then the range steps."""
    return _current(*_stored_silver(spark, changelog_dir))


class Snapshot(NamedTuple):
    """Current Silver as a compaction left it, and the last batch that it covers."""

    rows: DataFrame | None
    last_batch: int


def _snapshots(changelog_dir: str) -> str:
    return f"{changelog_dir.rstrip('/')}.snapshots"


def _stored_silver(spark: SparkSession, changelog_dir: str) -> tuple[Snapshot, DataFrame | None, int]:
    """The newest snapshot, the changes of later batches, and the last of these batches."""
    newest = versions.current(spark, _snapshots(changelog_dir))
    snapshot = Snapshot(tables.read_tier(spark, newest, SILVER_SCHEMA).select(*SILVER_COLUMNS) if newest else None, versions.number(newest))
    # A batch that is still being written belongs to no one's view yet.
    batches = {int(f.rsplit("=", 1)[1]): f for f in session.completed_folders(spark, f"{changelog_dir}/{BATCH_COLUMN}=*")}
    later = [f for n, f in sorted(batches.items()) if n > snapshot.last_batch]
    if not later:
        return snapshot, None, snapshot.last_batch
    changes = spark.read.schema(CHANGE_SCHEMA).option("basePath", changelog_dir).parquet(*later)
    return snapshot, changes, max(batches)


def _current(snapshot: Snapshot, changes: DataFrame | None, last_batch: int) -> DataFrame:
    """Snapshot rows whose ids have not changed since, and the newest copies of those that have."""
    if changes is None:
        if snapshot.rows is None:
            raise FileNotFoundError("the Silver stream has not finished a batch yet")
        return snapshot.rows
    changed = incidents.validate(latest_versions(changes, ["id"])).select(*SILVER_COLUMNS)
    if snapshot.rows is None:
        return changed
    return snapshot.rows.join(changes.select("id").distinct(), "id", "left_anti").select(*SILVER_COLUMNS).unionByName(changed)


def _versions_by_month(snapshot: Snapshot, changes: DataFrame | None, last_batch: int) -> dict[tuple, int]:
    """How many stored record versions a reader of Silver goes through, by month of their start time."""
    parts = [p.select(*tables.TIER_PARTITIONS) for p in (snapshot.rows, changes) if p is not None]
    counts = reduce(DataFrame.unionByName, parts).groupBy(*tables.TIER_PARTITIONS).count().collect()
    return {(r["year"], r["month"]): r["count"] for r in counts}


def compact_silver(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Store current Silver as a snapshot, so that readers need not go through older changes.

    May run while the stream does. A compaction that stops midway publishes nothing: readers keep the snapshot before it.
    Returns one row per month of Silver: year, month, rows, and the record versions that readers go
    through, versions_before and versions_after. Batches up to the snapshot's stay where they are.
    """
    stored = _stored_silver(spark, changelog_dir)
    before = _versions_by_month(*stored)
    if stored[1] is not None:
        with versions.new_version(spark, _snapshots(changelog_dir), as_number=stored[2]) as folder:
            tables.write_partitioned_tier(_current(*stored), folder)
    left = _stored_silver(spark, changelog_dir)
    after = _versions_by_month(*left)
    rows = _current(*left).groupBy(*tables.TIER_PARTITIONS).count().collect()
    found = [(r["year"], r["month"], r["count"], before.get((r["year"], r["month"]), 0), after[r["year"], r["month"]]) for r in rows]
    return spark.createDataFrame(found, "year int, month int, rows bigint, versions_before bigint, versions_after bigint")


def start_month_counts(
    spark: SparkSession,
    bronze_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    until_drained: bool = True,
    files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running accident counts per (year, month, severity), late rows included."""
    counts = (
        bronze_source(spark, bronze_dir, files_per_trigger)
        .groupBy("year", "month", "severity")
        .agg(F.count(F.lit(1)).cast("bigint").alias("accidents"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(changelog_dir))
    )
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime="30 seconds")
    with state_settings(spark, partitions):
        return writer.start()


def read_month_counts(spark: SparkSession, changelog_dir: str) -> DataFrame:
    return latest_versions(spark.read.parquet(changelog_dir), ["year", "month", "severity"]).select(
        "year", "month", "severity", "accidents"
    )
