"""A landing stream takes files however old they are."""

from __future__ import annotations

import os
import time

from roadtier.sources.schema import FEED_HEADER, RECORD_COLUMNS
from roadtier.streaming import ingest

DAY = 86_400


def _land(folder, name: str, age_days: float) -> None:
    """A landing file with one made-up record named after it."""
    values = {"id": name, "severity": "2", "start_time": "2022-01-02 03:04:05"}
    path = folder / f"{name}.csv"
    path.write_text(FEED_HEADER + "\n" + ",".join(values.get(c, "") for c in RECORD_COLUMNS) + "\n")
    when = time.time() - age_days * DAY
    os.utime(path, (when, when))


def test_a_month_old_file_is_taken_after_newer_ones(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()

    def drain() -> list[str]:
        folders = (str(landing), str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))
        ingest.start_bronze_stream(spark, *folders, until_drained=True).awaitTermination()
        return sorted(r.id for r in ingest.read_stream_bronze(spark, folders[1]).collect())

    _land(landing, "A-1", 0.1)
    _land(landing, "A-2", 0)
    assert drain() == ["A-1", "A-2"]
    _land(landing, "A-3", 30)
    _land(landing, "A-4", 0)
    assert drain() == ["A-1", "A-2", "A-3", "A-4"]
