"""Missing weather is taken from the station's latest earlier report, compared with a plain search."""

from __future__ import annotations

import datetime as dt
import math
import random

from roadtier.operators import weather

NOON = dt.datetime(2021, 5, 4, 12)
SCHEMA = "id string, airport_code string, weather_timestamp timestamp, temperature_f double, humidity_pct double"


def _missing(v):
    return v is None or math.isnan(v)


def _search(rows, row, column):
    reach = [
        r for r in rows
        if row[1] is not None and row[2] is not None and r[1] == row[1] and r[2] is not None
        and dt.timedelta(0) <= row[2] - r[2] <= dt.timedelta(hours=6) and not _missing(r[column])
    ]
    return min(reach, key=lambda r: (row[2] - r[2], r[0]))[column] if reach else None


def test_fill_equals_plain_search(spark):
    rng = random.Random(7)
    rows = [
        (f"A-{i}", rng.choice(["KAAA", "KBBB", "", None]), rng.choice([None, *[NOON + dt.timedelta(minutes=30 * rng.randrange(90))] * 9]),
         rng.choice([None, float("nan"), None, float(i)]), rng.choice([None, float(-i)]))
        for i in range(300)
    ]
    # Exactly six hours apart counts, a microsecond more does not.
    rows += [("B-1", "KCCC", NOON, 5.0, None), ("B-2", "KCCC", NOON + dt.timedelta(hours=6), None, None),
             ("B-3", "KCCC", NOON + dt.timedelta(hours=6, microseconds=1), None, 1.0)]
    found = {r.id: tuple(r)[3:] for r in weather.fill_from_station(spark.createDataFrame(rows, SCHEMA), ["temperature_f", "humidity_pct"]).collect()}
    assert len(found) == len(rows)
    for row in rows:
        wanted = [_search(rows, row, c) if _missing(row[c]) else row[c] for c in (3, 4)]
        filled = sum(_missing(row[c]) and w is not None for c, w in zip((3, 4), wanted))
        assert found[row[0]] == (*wanted, filled)
    assert found["B-2"][0] == 5.0 and found["B-3"][0] is None
