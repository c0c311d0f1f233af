"""Times and severities in looser forms are recovered; what the feed's rules read stays."""

from __future__ import annotations

import datetime as dt

from roadtier.plans import jobs
from roadtier.sources import feed


def _line(severity, start, end, weather=""):
    """A made-up landing line: id, severity, start and end time, weather time; the rest empty."""
    return ",".join(["X-1", severity, start, end, *[""] * 14, weather, *[""] * 26])


def test_recovered_values(spark):
    good = "2021-03-04 05:06:07"
    lines = [
        ("a.csv", 1, "header"),
        ("a.csv", 2, _line("2", good, good)),
        ("a.csv", 3, _line("2.0", "2021-03-04T05:06:07", good, "2021-03-04 05:06:07.123456789")),
        ("a.csv", 4, _line("2.5", "2021-02-30T05:06:07", "2021-03-04 05:06:07.", "soon")),
        ("a.csv", 5, _line("x", good, "2021-03-04T05:06:07.5") + "\r"),
        ("a.csv.tmp", 2, _line("3.0", good, good)),
    ]
    table = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    found = {r.line_no: r for r in feed.recover_values(table).collect()}
    assert sorted(found) == [3, 5]
    at = dt.datetime(2021, 3, 4, 5, 6, 7)
    assert found[3].recovered == ["severity", "start_time", "weather_timestamp"]
    assert (found[3].severity, found[3].start_time, found[3].end_time) == (2, at, at)
    assert found[3].weather_timestamp == at.replace(microsecond=123456)
    assert (found[5].recovered, found[5].severity, found[5].end_time) == (["end_time"], None, at.replace(microsecond=500000))


def test_recovered_records_are_written(spark, sf0001):
    once, twice = (jobs.feed_value_recovery(spark, sf0001).count() for _ in range(2))
    assert once == twice == feed.recover_values(jobs.feed_lines(spark, sf0001)).count() > 0
