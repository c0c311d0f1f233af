"""Landing files give the same records as their lines do, in batch and as a stream."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from roadtier import session
from roadtier.sources import feed
from roadtier.sources.schema import FEED_HEADER, RECORD_COLUMNS
from roadtier.streaming import ingest


def _record(i):
    values = {"id": f"A-{i}", "severity": "2", "start_time": "2022-01-05 08:00:00", "description": f'"Crash, ""lane"" {i}"'}
    return ",".join(values.get(c, "") for c in RECORD_COLUMNS)


def _write(folder, files):
    root = session.local_path(folder)
    os.makedirs(root, exist_ok=True)
    for name, (lines, end) in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as file:
            file.write(end.join(lines) + (end if name != "unfinished.csv" else ""))


def test_files_and_lines_agree(spark):
    """Made-up files: blank first lines, lines of spaces, CRLF, no newline at the end, no lines at all."""
    rng = random.Random(3)
    odd = ["", " ", "   ", "\t", ",", " ,x"]
    files = {f"f{i}.csv": ([rng.choice(["", " ", FEED_HEADER]), *(rng.choice([*odd, _record(j)]) for j in range(40))], rng.choice(["\n", "\r\n"])) for i in range(12)}
    files |= {"unfinished.csv": ([FEED_HEADER, _record(1)], "\n"), "only-header.csv": ([FEED_HEADER], "\n"), "empty.csv": ([""], "")}
    run = session.run_folder(spark, "test-landing-lines")
    _write(f"{run}/in", files)
    # Lines of the files as a table; a CRLF file's lines keep their carriage return.
    rows = [(name, n + 1, line + end[:-1]) for name, (lines, end) in files.items() for n, line in enumerate(lines)]
    table = feed.parse_lines(spark.createDataFrame(rows, "file_path string, line_no int, line string"))
    want = sorted(map(str, table.select("file_path", *RECORD_COLUMNS).collect()))
    assert len(want) > 300
    name = F.element_at(F.split("source_file", "/"), -1).alias("file_path")

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "500b"):  # whole files, and files cut into several pieces
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            text = feed.landing_text(spark.read, f"{run}/in")
            assert sorted(map(str, text.select(name, *feed.typed_record()).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    ingest.start_bronze_stream(spark, f"{run}/in", f"{run}/bronze", f"{run}/ckpt", until_drained=True, files_per_trigger=4).awaitTermination()
    streamed = ingest.read_stream_bronze(spark, f"{run}/bronze").select(name, *RECORD_COLUMNS)
    assert sorted(map(str, streamed.collect())) == want


def test_time_of_a_micro_batch_is_set_before_the_parser(spark):
    """As a new constant among the parser's columns it would have the parser compiled again for each batch."""
    run = session.run_folder(spark, "test-landing-time")
    _write(f"{run}/in", {"one.csv": ([FEED_HEADER, _record(1)], "\n")})
    plan = ingest.landing_stream(spark, f"{run}/in")._jdf.queryExecution().analyzed().toString()
    parser, _, source = plan.partition("MapInArrow")
    assert "current_timestamp" not in parser
    assert "current_timestamp" in source
