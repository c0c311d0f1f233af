"""Session conventions shared by every job.

Incident times are wall-clock values stored as UTC instants, so jobs pin the
session time zone to UTC before building plans. Jobs that write intermediate
tiers or models place them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make hour, day and month extraction read UTC wall-clock time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    When a local session names none, a folder below the SQL warehouse is named as the
    checkpoint folder, so later calls agree on it. On a cluster that folder might lie
    on the driver's own disk, so the setting is required there.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/roadtier-checkpoints")
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/roadtier/{label}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, *parts: str) -> str:
    """A folder that stays the same across runs, e.g. the saved-model store."""
    return "/".join([shared_folder(spark), "roadtier", *parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, path: str, salt: str = "") -> str:
    """A short digest of a table's path and of the name, size and modification time of each of its
    files (plus ``salt``). Spark's tasks gather them; no file is read, and folders' own times, which
    some stores don't keep, play no part."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    found = files.agg(F.count("*"), F.sum(one)).first()
    return hashlib.sha1("|".join(map(str, [salt, path, *found])).encode()).hexdigest()[:16]


def job_folder(spark: SparkSession, data_dir: str, tier: str) -> str:
    """The one place where jobs over ``data_dir`` keep a tier; each run replaces it."""
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return stable_folder(spark, "jobs", name, tier)


def completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose Spark write finished (they hold ``_SUCCESS``)."""
    return matching_folders(spark, pattern, "_SUCCESS")


def matching_folders(spark: SparkSession, pattern: str, marker: str) -> list[str]:
    """Folders matching ``pattern`` that hold a file named ``marker``."""
    hpath, fs = _fs(spark, f"{pattern}/{marker}")
    found = fs.globStatus(hpath) or []
    return sorted(str(st.getPath().getParent().toString()) for st in found)


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Hold these settings for a while, then leave the session as it was."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether a path lies in the plain file system, not in a distributed store."""
    _, fs = _fs(spark, path)
    return fs.getUri().getScheme() == "file"


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing one of that name."""
    hpath, fs = _fs(spark, path)
    fs.create(hpath, True).close()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself during this call."""
    hpath, fs = _fs(spark, folder)
    fs.delete(hpath, True)
