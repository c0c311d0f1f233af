"""Landing-feed parsing and feed reports against a plain-Python reading of the rules."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pandas as pd
import pytest

from roadtier.plans import jobs
from roadtier.sources.schema import RECORD_FIELDS

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def typed(text, kind):
    if text is None or text == "":
        return None
    if kind == "string":
        return text
    if kind == "int":
        return int(text) if INT.match(text) and -2**31 <= int(text) < 2**31 else None
    if kind == "double":
        if text == "NaN":
            return float("nan")
        return float(text) if DEC.match(text) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if kind == "timestamp":
        if not TS.match(text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    raise AssertionError(kind)


def fields_of(line):
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))


@pytest.fixture(scope="module")
def lines(sf001):
    df = pd.read_parquet(f"{sf001}/accident_feed_lines.parquet")
    df["text"] = df["line"].str.replace(r"\r$", "", regex=True)
    return df


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_parse_matches_rules(spark, sf001, lines):
    got = {(r.file_path, r.line_no): r for r in jobs.feed_csv_parse(spark, sf001).collect()}
    body = lines[(lines.line_no > 1) & (lines.text != "")]
    assert len(got) == len(body)
    for _, row in body.iterrows():
        parts = fields_of(row.text)
        parsed = got[(row.file_path, row.line_no)]
        for i, (name, _, dtype) in enumerate(RECORD_FIELDS):
            text = parts[i] if i < len(parts) else None
            want = typed(text, dtype.simpleString())
            assert _same(parsed[name], want), (row.file_path, row.line_no, name, text, parsed[name])


def test_malformed_report_matches_rules(spark, sf001, lines):
    got = {r.file_path: tuple(r)[1:] for r in jobs.malformed_line_report(spark, sf001).collect()}
    expected = {}
    for path, grp in lines[lines.line_no > 1].groupby("file_path"):
        empty = short = long_ = bad = 0
        for text in grp.text:
            if text == "":
                empty += 1
                continue
            parts = fields_of(text)
            short += len(parts) < 45
            long_ += len(parts) > 45
            bad += any(
                p != "" and typed(p, t.simpleString()) is None
                for p, (_, _, t) in zip(parts[:45], RECORD_FIELDS)
                if t.simpleString() != "string"
            )
        expected[path] = (len(grp), empty, short, long_, bad)
    assert got == expected


def test_resent_records_match_rules(spark, sf001, lines):
    body = lines[(lines.line_no > 1) & (lines.text != "")].copy()
    body["id"] = [typed(fields_of(t)[0], "string") for t in body.text]
    body = body[body.id.notna()]
    expected = {}
    for key, grp in body.groupby("id"):
        files = grp[["arrived_at", "file_path"]].drop_duplicates().sort_values(["arrived_at", "file_path"])
        if len(files) >= 2:
            expected[key] = (len(files), len(grp), files.file_path.iloc[0], files.file_path.iloc[-1])
    got = {r.id: tuple(r)[1:] for r in jobs.stream_resent_records(spark, sf001).collect()}
    assert got == expected


def test_late_arrivals_match_rules(spark, sf001, lines):
    parsed = jobs.feed_csv_parse(spark, sf001).select("file_path", "start_time").toPandas()
    files = lines[["file_path", "arrived_at"]].drop_duplicates().sort_values(["arrived_at", "file_path"])
    got = {r.file_path: r for r in jobs.late_arrival_report(spark, sf001).collect()}
    seen = None
    for path in files.file_path:
        mine = parsed[parsed.file_path == path].start_time.dropna()
        mark = None if seen is None else seen - pd.Timedelta(hours=1)
        late = 0 if mark is None else int((mine < mark).sum())
        r = got[path]
        assert r.rows == int((parsed.file_path == path).sum())
        assert r.late_rows == late
        assert r.watermark_before == (None if mark is None else mark.to_pydatetime())
        if len(mine):
            seen = mine.max() if seen is None else max(seen, mine.max())


def test_header_mismatch_flags_swapped_names(spark):
    from roadtier.sources import feed
    from roadtier.sources.schema import FEED_HEADER

    # Made-up landing lines: a clean header, a header with two names swapped, one data line.
    swapped = FEED_HEADER.replace("Start_Lat,Start_Lng", "Start_Lng,Start_Lat")
    lines = spark.createDataFrame(
        [("a.csv", 1, FEED_HEADER + "\r"), ("b.csv", 1, swapped), ("b.csv", 2, "x")],
        "file_path string, line_no int, line string",
    )
    assert [(r.file_path, r.header) for r in feed.header_mismatches(lines).collect()] == [("b.csv", swapped)]
