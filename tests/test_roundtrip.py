"""Round trips: records written as landing CSV lines parse back to the same values;
a tier overwrite leaves exactly the new months."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
import random

from pyspark.sql import functions as F

from roadtier.operators import incidents
from roadtier.sources import feed, tables
from roadtier.sources.schema import RECORD_FIELDS

# Everything below is made up for the test: awkward but plausible field values.
TEXTS = ["Main St", "  padded  ", "\tTab", 'say "hi"', "a,b,c", "Zürich Straße", "", None, "ñandú"]


def _value(rng, dtype):
    kind = dtype.simpleString()
    if rng.random() < 0.15:
        return None
    if kind == "string":
        return rng.choice(TEXTS)
    if kind == "int":
        return rng.randint(-5, 5)
    if kind == "double":
        return rng.choice([0.0, -1.25, 40.123456, 1e-4 * 5, float("nan"), 123456.5])
    if kind == "boolean":
        return rng.choice([True, False])
    if kind == "timestamp":
        return dt.datetime(2021, 1, 1) + dt.timedelta(seconds=rng.randint(0, 10**8))
    raise AssertionError(kind)


def _text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v) if "e" not in repr(v) else f"{v:.10f}"
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_lines_round_trip(spark):
    rng = random.Random(11)
    records = [[_value(rng, t) for _, _, t in RECORD_FIELDS] for _ in range(150)]
    rows = [("f.csv", 1, "header is ignored", dt.datetime(2023, 1, 1))]
    for i, rec in enumerate(records):
        text = _line([_text(v) for v in rec])
        rows.append(("f.csv", i + 2, text + ("\r" if i % 7 == 0 else ""), dt.datetime(2023, 1, 1)))
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string, arrived_at timestamp")
    parsed = {r.line_no: r for r in feed.parse_lines(lines).collect()}
    for i, rec in enumerate(records):
        got = parsed.get(i + 2)
        if all(_text(v) == "" for v in rec):
            continue
        for (name, _, _), want in zip(RECORD_FIELDS, rec):
            if want == "":
                want = None
            assert _same(got[name], want), (i, name, want, got[name])


def test_dirty_fields_become_null_and_rows_stay(spark):
    good = ["A-1", "2", "2021-05-11 14:33:07"] + [""] * 42
    cases = {
        2: _line(["A-2", "Moderate", "2021-05-11 14:33:07.5"] + [""] * 42),   # text in int, fractional seconds
        3: _line(["A-3", "2.0", "2021-05-11T14:33:07", "", "N/A", "1e3", "1d"]),  # short line, non-plain numbers
        4: _line(good + ["extra", "fields"]),                                   # long line
        5: "",                                                                # empty line: skipped
        6: _line(["A-6", "+3", "2021-02-30 10:00:00"] + [""] * 10 + ["TRUE"] * 32),
    }
    rows = [("g.csv", 1, "ID,...", dt.datetime(2023, 1, 1))] + [
        ("g.csv", n, text, dt.datetime(2023, 1, 1)) for n, text in cases.items()
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string, arrived_at timestamp")
    got = {r.line_no: r for r in feed.parse_lines(lines).collect()}
    assert sorted(got) == [2, 3, 4, 6]
    assert (got[2].id, got[2].severity, got[2].start_time) == ("A-2", None, None)
    assert (got[3].severity, got[3].start_time, got[3].start_lat, got[3].start_lng, got[3].end_lat) == (
        None, None, None, None, None)
    assert (got[4].id, got[4].severity, got[4].start_time) == ("A-1", 2, dt.datetime(2021, 5, 11, 14, 33, 7))
    assert (got[6].severity, got[6].start_time) == (3, None)
    assert got[6].amenity is True

    report = {r.file_path: r for r in feed.malformed_line_report(lines).collect()}["g.csv"]
    assert (report.data_lines, report.empty_lines, report.short_lines, report.long_lines) == (5, 1, 1, 1)
    assert report.bad_value_lines == 3  # lines 2, 3 and 6


def test_overwrite_replaces_months(spark, tmp_path):
    path = os.path.join(str(tmp_path), "tier")

    def month_rows(months):
        return spark.createDataFrame(
            [(f"A-{m}", dt.datetime(2022, m, 3, 12, 0)) for m in months], "id string, start_time timestamp"
        ).transform(incidents.with_calendar)

    tables.write_partitioned_tier(month_rows([1, 2, 3]), path)
    tables.write_partitioned_tier(month_rows([2, 3]), path)
    back = tables.read_tier(spark, path)
    assert sorted(r.month for r in back.select("month").distinct().collect()) == [2, 3]
    nulls = spark.createDataFrame([("A-x", None)], "id string, start_time timestamp").transform(incidents.with_calendar)
    tables.write_partitioned_tier(nulls, path)
    assert tables.read_tier(spark, path).where(F.col("month").isNull()).count() == 1


def test_empty_tier_reads_back_with_schema(spark, tmp_path):
    from roadtier.sources.schema import BRONZE_SCHEMA

    path = os.path.join(str(tmp_path), "empty")
    tables.write_partitioned_tier(spark.createDataFrame([], BRONZE_SCHEMA), path)
    back = tables.read_tier(spark, path, BRONZE_SCHEMA)
    assert back.count() == 0 and back.schema == BRONZE_SCHEMA
