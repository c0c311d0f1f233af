"""Derived features of an incident record, as Column builders.

Flags are integer 0/1 and never null: a null input gives 0. Times are read in the
session time zone, which jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road features that count towards infrastructure_count; no_exit, traffic_calming
# and turning_loop are deliberately not counted.
COUNTED_ROAD_FEATURES = [
    "amenity", "bump", "crossing", "give_way", "junction",
    "railway", "roundabout", "station", "stop", "traffic_signal",
]

RUSH_HOURS = [(7, 9), (16, 19)]  # inclusive hour ranges, weekends included
WEEKEND_DAYS = [1, 7]  # dayofweek: 1 = Sunday .. 7 = Saturday
# Weather flag thresholds, all strict: temperature below 32 or above 100 °F,
# visibility below 2 miles, wind above 30 mph.
FREEZING_F, HOT_F = 32.0, 100.0
POOR_VISIBILITY_MI = 2.0
HEAVY_WIND_MPH = 30.0


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def year_of(ts: str = "start_time") -> Column:
    return F.year(ts).cast("int")


def month_of(ts: str = "start_time") -> Column:
    return F.month(ts).cast("int")


def hour_of_day(ts: str = "start_time") -> Column:
    return F.hour(ts).cast("int")


def day_of_week(ts: str = "start_time") -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(ts).cast("int")


def is_weekend(ts: str = "start_time") -> Column:
    return _flag(F.dayofweek(ts).isin(*WEEKEND_DAYS))


def is_rush_hour(ts: str = "start_time") -> Column:
    h = F.hour(ts)
    cond = None
    for lo, hi in RUSH_HOURS:
        c = h.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return _flag(cond)


def extreme_temp(col: str = "temperature_f") -> Column:
    c = F.col(col)
    return _flag((c < FREEZING_F) | (c > HOT_F))


def poor_visibility(col: str = "visibility_mi") -> Column:
    return _flag(F.col(col) < POOR_VISIBILITY_MI)


def heavy_wind(col: str = "wind_speed_mph") -> Column:
    return _flag(F.col(col) > HEAVY_WIND_MPH)


def infrastructure_count(present: list[str] | None = None) -> Column:
    """How many counted road-feature flags are true; null counts as false.

    ``present`` restricts the count to the flags a table actually has; with none
    present the count is 0. A plain sum keeps the expression inside code generation.
    """
    flags = [c for c in COUNTED_ROAD_FEATURES if present is None or c in present]
    if not flags:
        return F.lit(0)
    total = None
    for c in flags:
        term = F.coalesce(F.col(c), F.lit(False)).cast("int")
        total = term if total is None else total + term
    return total.cast("int")


def lat_lng_key(lat: str = "start_lat", lng: str = "start_lng") -> Column:
    """``lat,lng`` as text with no rounding; a null part is skipped with its comma.

    Spark writes a double as the shortest decimal that reads back as the same value;
    magnitudes that Spark would print in exponent form are spelled out in plain
    decimal so that the key has one spelling per value.
    """
    return F.concat_ws(",", plain_double_text(F.col(lat)), plain_double_text(F.col(lng)))


def plain_double_text(c: Column) -> Column:
    """Shortest round-trip decimal of a double, never in exponent form (1.0E-4 -> 0.0001).

    Spark already prints the shortest digits; only its exponent form, used for
    magnitudes below 1e-3 or from 1e7, is rewritten into plain decimal.
    """
    text = c.cast("string")
    sign = F.regexp_extract(text, r"^(-?)", 1)
    lead = F.regexp_extract(text, r"^-?(\d)", 1)
    frac = F.regexp_extract(text, r"^-?\d\.(\d+)E", 1)
    exp = F.regexp_extract(text, r"E(-?\d+)$", 1).cast("int")
    digits = F.regexp_replace(F.concat(lead, frac), r"0+$", "")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    padded = F.rpad(digits, F.greatest(exp + 1, n), F.lit("0"))
    big = F.concat(
        sign,
        F.substr(padded, F.lit(1), exp + 1),
        F.lit("."),
        F.when(n > exp + 1, F.substr(digits, exp + 2, n)).otherwise(F.lit("0")),
    )
    return F.when(~text.contains("E"), text).when(exp < 0, small).otherwise(big)


def distance_moved(
    start_lat: str = "start_lat", start_lng: str = "start_lng",
    end_lat: str = "end_lat", end_lng: str = "end_lng",
) -> Column:
    """Planar distance in degrees between start and end points.

    0.0 when an end coordinate is null; otherwise null when a start coordinate is
    null; a NaN end coordinate propagates as NaN.
    """
    dlat = F.col(end_lat) - F.col(start_lat)
    dlng = F.col(end_lng) - F.col(start_lng)
    return (
        F.when(F.col(end_lat).isNull() | F.col(end_lng).isNull(), F.lit(0.0))
        .when(F.col(start_lat).isNull() | F.col(start_lng).isNull(), F.lit(None).cast("double"))
        .otherwise(F.sqrt(dlat * dlat + dlng * dlng))
    )


def is_severe(col: str = "severity") -> Column:
    """Severity 3 or 4, as 0/1."""
    return _flag(F.col(col).isin(3, 4))


def minutes_between(later: str, earlier: str) -> Column:
    """(later - earlier) in minutes as a double, sub-second parts included."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(60_000_000.0)


def normalised_condition(col: str = "weather_condition") -> Column:
    """Weather condition trimmed of outer spaces and lower-cased."""
    return F.lower(F.trim(F.col(col)))
