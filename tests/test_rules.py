"""Row-level rules on small hand-built tables, including boundary cases."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from roadtier.functions import features as fx
from roadtier.operators import incidents, lookup, quality, sequences
from roadtier.sources.schema import RECORD_COLUMNS, RECORD_SCHEMA


def test_record_schema():
    assert len(RECORD_SCHEMA.fields) == 45
    types = {f.name: f.dataType.simpleString() for f in RECORD_SCHEMA.fields}
    assert types["id"] == "string"
    assert types["severity"] == "int"
    assert types["start_time"] == "timestamp"


def test_first_row_of_each_key(spark):
    """Random keys and values, null ones too: the lowest value of each key stays, nulls first."""
    rng = random.Random(11)
    rows = [(rng.choice([None, "", "k", "l", "m"]), rng.choice([None, *range(5)])) for _ in range(200)]
    out = quality.keep_first_per_key(spark.createDataFrame(rows, "k string, v int").repartition(4), "k", [F.col("v")])
    lowest = {k: min((v for key, v in rows if key == k), key=lambda v: (v is not None, v)) for k, _ in rows}
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(lowest) and dict(got) == lowest


def test_range_bounds_inclusive(spark):
    rows = [(s, 0.0, 0.0) for s in (0, 1, 4, 5)] + [(2, 90.0, 180.0), (2, -90.0, -180.0), (None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "severity int, start_lat double, start_lng double")
    kept = quality.range_filter(df, incidents.VALID_RANGES).collect()
    assert sorted((r.severity, r.start_lat) for r in kept) == [(1, 0.0), (2, -90.0), (2, 90.0), (4, 0.0)]


def test_only_spaces_at_the_ends_are_trimmed(spark):
    """In every address column; codes are upper-cased, other text keeps its case."""
    ends = {"  q x ": "q x", "\tq ": "\tq", " \u00a0q": "\u00a0q", "   ": "", "q\n ": "q\n"}
    df = spark.createDataFrame([(raw,) * len(incidents.TRIMMED_TEXT) for raw in ends], ", ".join(f"{c} string" for c in incidents.TRIMMED_TEXT))
    for row, kept in zip(incidents.clean(df).collect(), ends.values(), strict=True):
        for column, value in row.asDict().items():
            assert value == (kept.upper() if column in incidents.UPPER_CODES else kept), column


def test_required_values_nan_and_empty_id(spark):
    df = spark.createDataFrame(
        [("", 2, dt.datetime(2022, 1, 1), 40.0, -80.0), ("x", 2, dt.datetime(2022, 1, 1), float("nan"), -80.0)],
        "id string, severity int, start_time timestamp, start_lat double, start_lng double",
    )
    assert [r.id for r in incidents.clean(df).collect()] == [""]


def test_fill_leaves_wind_chill_and_distance(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None)],
        "temperature_f double, humidity_pct double, wind_chill_f double, distance_mi double",
    )
    r = quality.fill_missing(df, incidents.ZERO_FILLED).first()
    assert (r.temperature_f, r.humidity_pct, r.wind_chill_f, r.distance_mi) == (0.0, 0.0, None, None)


def test_temperature_flag(spark):
    df = spark.createDataFrame([(-50.0,), (150.0,), (150.1,), (None,)], "temperature_f double")
    out = quality.range_flag(df, "temp_valid", "temperature_f", -50, 150).collect()
    assert [r.temp_valid for r in out] == [True, True, False, False]


def _record(**values):
    """A record with the given fields and nulls elsewhere; these records are made up for the test."""
    base = {c: None for c in RECORD_COLUMNS}
    base.update(values)
    return tuple(base[c] for c in RECORD_COLUMNS)


def test_dedup_precedes_range_check(spark):
    t = dt.datetime(2022, 3, 1, 10, 0)
    rows = [
        _record(id="A-1", severity=2, start_time=t, start_lat=40.0, start_lng=-80.0),
        _record(id="A-1", severity=5, start_time=t + dt.timedelta(hours=1), start_lat=40.0, start_lng=-80.0),
        _record(id="A-2", severity=2, start_time=t, start_lat=40.0, start_lng=-80.0, description="b"),
        _record(id="A-2", severity=3, start_time=t, start_lat=40.0, start_lng=-80.0, description="a"),
        _record(id="A-3", severity=2, start_time=t, start_lat=40.0, start_lng=-80.0, description=None),
        _record(id="A-3", severity=3, start_time=t, start_lat=40.0, start_lng=-80.0, description="z"),
    ]
    silver = incidents.silver_from_records(spark.createDataFrame(rows, RECORD_SCHEMA))
    got = {r.id: r.severity for r in silver.collect()}
    # A-1's later copy is out of range, so A-1 vanishes; lowest description wins; nulls last.
    assert got == {"A-2": 3, "A-3": 3}


def test_time_features_of_every_hour_of_a_week(spark):
    hours = [dt.datetime(2023, 2, 26) + dt.timedelta(hours=h, minutes=59) for h in range(7 * 24)]
    features = [fx.hour_of_day(), fx.day_of_week(), fx.is_weekend(), fx.is_rush_hour()]
    got = spark.createDataFrame([(t,) for t in hours], "start_time timestamp").select("start_time", *features).collect()
    for t, hour, day, weekend, rush in map(tuple, got):
        assert (hour, day) == (t.hour, t.isoweekday() % 7 + 1)
        assert (weekend, rush) == (int(t.isoweekday() > 5), int(t.hour in {7, 8, 9, 16, 17, 18, 19}))


def test_rush_hour_boundaries(spark):
    times = ["06:59", "07:00", "09:59", "10:00", "15:59", "16:00", "19:59", "20:00"]
    rows = [(dt.datetime.strptime(f"2023-01-16 {t}", "%Y-%m-%d %H:%M"),) for t in times]
    df = spark.createDataFrame(rows, "start_time timestamp")
    got = [r.r for r in df.select(fx.is_rush_hour().alias("r")).collect()]
    assert got == [0, 1, 1, 0, 0, 1, 1, 0]


def test_weather_flags_on_both_sides_of_their_limits(spark):
    cases = {
        "temperature_f": (fx.extreme_temp(), {31.99: 1, 32.0: 0, 100.0: 0, 100.01: 1, None: 0}),
        "visibility_mi": (fx.poor_visibility(), {0.0: 1, 1.99: 1, 2.0: 0, None: 0}),
        "wind_speed_mph": (fx.heavy_wind(), {30.0: 0, 30.01: 1, None: 0}),
    }
    for column, (flag, expected) in cases.items():
        df = spark.createDataFrame([(v,) for v in expected], f"{column} double")
        assert dict(map(tuple, df.select(column, flag).collect())) == expected, column


def test_zero_fill_makes_missing_weather_extreme(spark):
    t = dt.datetime(2022, 3, 1, 10, 0)
    rows = [_record(id="A-1", severity=2, start_time=t, start_lat=40.0, start_lng=-80.0)]
    gold = incidents.to_gold(incidents.silver_from_records(spark.createDataFrame(rows, RECORD_SCHEMA))).first()
    assert (gold.extreme_temp, gold.poor_visibility, gold.heavy_wind) == (1, 1, 0)


def test_infrastructure_count(spark):
    flags = ["amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
             "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop"]
    schema = ", ".join(f"{f} boolean" for f in flags)
    df = spark.createDataFrame([tuple([True] * 13), tuple([None] * 13)], schema)
    got = [r.n for r in df.select(fx.infrastructure_count(df.columns).alias("n")).collect()]
    assert got == [10, 0]
    none_present = spark.createDataFrame([(1,)], "x int")
    assert none_present.select(fx.infrastructure_count(none_present.columns).alias("n")).first().n == 0


def test_distance_moved(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 3.0, 4.0), (0.0, 0.0, None, 4.0), (1.0, 1.0, float("nan"), 1.0)],
        "start_lat double, start_lng double, end_lat double, end_lng double",
    )
    got = [r.d for r in df.select(fx.distance_moved().alias("d")).collect()]
    assert got[0] == 5.0 and got[1] == 0.0 and math.isnan(got[2])


def test_lat_lng_text_is_plain_shortest_decimal(spark):
    values = [(40.0, -119.4), (0.0001, -0.00012), (15000000.0, 1.5), (None, 3.25), (-0.5, None)]
    df = spark.createDataFrame(values, "start_lat double, start_lng double")
    got = [r.k for r in df.select(fx.lat_lng_key().alias("k")).collect()]
    assert got == ["40.0,-119.4", "0.0001,-0.00012", "15000000.0,1.5", "3.25", "-0.5"]


def test_lookup_join_nulls_and_repeats(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "x"), ("a", "y")], "k string, name string")
    out = lookup.lookup_join(fact, dim, "k")
    assert out.columns == ["k", "v", "name"]
    got = sorted((r.v, r.name) for r in out.collect())
    assert got == [(1, "x"), (1, "y"), (2, None), (3, None)]
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_gap_runs_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2022, 1, 1)
    rows = []
    for street in ("s1", "s2", "s3"):
        t = base
        for _ in range(60):
            t += dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 31, 90, 60 * 23, 60 * 25]))
            rows.append((street, t))
    df = spark.createDataFrame(rows, "street string, start_time timestamp")
    runs = sequences.gap_runs(df, ["street"], "start_time", 30 * 60, bucket_seconds=6 * 3600)
    got = sorted((r.street, r.start_time, r.run_no) for r in runs.collect())
    expected = []
    for street in ("s1", "s2", "s3"):
        times = sorted(t for s, t in rows if s == street)
        run, prev = 0, None
        for t in times:
            if prev is None or (t - prev).total_seconds() > 1800:
                run += 1
            expected.append((street, t, run))
            prev = t
    assert got == sorted(expected)


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"f{i:03d}", dt.datetime(2022, 1, 1) + dt.timedelta(hours=rng.randint(0, 200)),
             rng.choice([None, rng.randint(0, 1000)])) for i in range(80)]
    df = spark.createDataFrame(rows, "f string, at timestamp, v int").withColumn("day", F.to_date("at"))
    out = sequences.running_max_before(df, ["at", "f"], "v", "day")
    got = {r.f: r.max_before for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best = None
    for f, _, v in ordered:
        assert got[f] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_split_is_keyed_and_stable(spark):
    df = spark.createDataFrame([("A-1",), ("A-2",), ("",)], "id string")
    a = {r.id: r.split for r in incidents.assign_split(df).collect()}
    b = {r.id: r.split for r in incidents.assign_split(df.repartition(3)).collect()}
    assert a == b


def test_row_digest_equality_rules(spark):
    from roadtier.plans import accounting

    rows = [("a", None, float("nan"), -0.0), ("a", None, float("nan"), 0.0),
            (None, "a", float("nan"), 0.0), ("a", "", float("nan"), 0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double, w double")
    d = [r.d for r in df.select(accounting.row_digest(df).alias("d")).collect()]
    assert d[0] == d[1]
    assert len({d[1], d[2], d[3]}) == 3


def test_terms_use_simple_case_mapping(spark):
    from roadtier.plans import reports

    # Made-up descriptions with letters whose full lower-case mapping differs.
    df = spark.createDataFrame([("İSTANBUL road ΟΔΟΣ x1y2z3",)], "description string")
    terms = sorted(r.term for r in reports.description_terms(df).collect())
    assert terms == ["istanbul", "road", "x1y2z3", "οδοσ"]


def test_double_text_is_shortest_round_trip(spark):
    from decimal import Decimal

    rng = random.Random(5)
    values = [rng.randint(-180_000_000, 180_000_000) / 10 ** rng.randint(0, 6) for _ in range(2000)]
    values += [0.0, -0.0, 1e-4, 5e-7, 12345678.9, 1e7, 90.0, -180.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(fx.plain_double_text(F.col("x")).alias("t")).collect()]

    def shortest(v):
        text = repr(v)
        if "e" in text:
            text = format(Decimal(text), "f")
            text = text if "." in text else text + ".0"
        return text

    assert got == [shortest(v) for v in values]


def test_sizing_rules(spark):
    from roadtier.operators import layout

    assert layout.parts_for_rows(50_000, 100_000) == 1
    assert layout.parts_for_rows(250_000, 100_000) == 2
    assert layout.parts_for_bytes(131_072 * 3, target_mb=128) == 3
    df = spark.range(1000)
    assert layout.size_by_rows(df, 1000, 250).rdd.getNumPartitions() == 4
    assert layout.size_by_rows(df, 1000, 500, keys=["id"]).rdd.getNumPartitions() == 2
    kept = layout.cached(df)
    assert kept.count() == 1000 and kept.is_cached
    assert not layout.release(kept).is_cached


def test_lookup_join_repeats_and_keeps_unmatched(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "x"), ("a", "y"), ("c", "z")], "k string, name string")
    out = lookup.lookup_join(fact, dim, "k")
    assert sorted((r.v, r.name) for r in out.collect()) == [(1, "x"), (1, "y"), (2, None), (3, None)]


def test_versions_that_differ_by_a_microsecond_count_apart(spark):
    from roadtier.plans import accounting

    t = dt.datetime(2022, 5, 4, 3, 2, 1, 100)
    rows = [_record(id="A-8", start_time=t), _record(id="A-8", start_time=t + dt.timedelta(microseconds=1)), _record(id="A-8", start_time=t)]
    found = accounting.duplicate_ids(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("A-8", 3, 2)]


def test_long_quoted_fields_and_carriage_returns(spark):
    from roadtier.sources import feed

    line = 'a,"' + '""' * 50_000 + ',x",b'
    df = spark.createDataFrame([(line,), ("a,b\r\r",)], "line string")
    got = df.select(feed.field_count(F.col("line")).alias("n"), F.length(feed.without_trailing_cr(F.col("line"))).alias("l")).collect()
    assert [tuple(r) for r in got] == [(3, len(line)), (2, 4)]


def test_station_outliers(spark):
    from roadtier.plans import reports

    nan = float("nan")
    rows = [("KAA", 201.0, 0.0, 20.0), ("KAA", 200.0, 29.9, -60.0), ("KAA", None, None, 141.0), ("KBB", nan, nan, nan), (None, 900.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "airport_code string, wind_speed_mph double, pressure_in double, temperature_f double")
    assert [tuple(r) for r in reports.station_weather_outliers(df).collect()] == [("KAA", 3, 1, 1, 1, 2, 2 / 3)]
