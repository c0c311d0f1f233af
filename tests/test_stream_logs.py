"""How the ingestion stream writes its logs."""

from __future__ import annotations

from pathlib import Path

from roadtier import session
from roadtier.sources.schema import FEED_HEADER
from roadtier.streaming import ingest


def test_logs_on_a_plain_file_system_are_written_without_looking_for_links(spark):
    run = session.run_folder(spark, "test-logs")
    landing = Path(session.local_path(run), "in")
    landing.mkdir(parents=True)
    for n in range(2):
        (landing / f"{n}.csv").write_text(f"{FEED_HEADER}\nA-{n},2\n")  # made up for this test
    (key, writer), = ingest.LOG_WRITER.items()
    assert ingest.log_settings(spark, f"{run}/ckpt") == {key: writer}
    before = spark.conf.get(key, None)
    query = ingest.start_bronze_stream(spark, str(landing), f"{run}/bronze", f"{run}/ckpt", until_drained=True)
    assert spark.conf.get(key, None) == before
    query.awaitTermination()
    assert {r.id for r in ingest.read_stream_bronze(spark, f"{run}/bronze").collect()} == {"A-0", "A-1"}
    assert query.lastProgress["batchId"] == 1
