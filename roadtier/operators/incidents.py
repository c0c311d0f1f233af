"""The incident rule preset: how Bronze records become Silver, Gold and training rows.

Silver applies six steps in a fixed order, and the order is part of the meaning:

1. trim U+0020 spaces from the address text and upper-case ``state`` and ``country``;
2. drop rows missing ``id``, ``severity``, ``start_time``, ``start_lat`` or ``start_lng``
   (null or NaN; an empty-string id stays);
3. fill null/NaN weather measures with 0.0 (wind chill and distance keep their nulls);
4. keep one row per id: latest ``start_time``, then lowest ``description`` (nulls
   last), then the lowest severity, coordinates, end time, distance and weather
   time, then the lowest remaining columns, so the choice never depends on input
   order;
5. keep severity 1..4 and start coordinates within the globe, bounds inclusive;
6. flag ``temp_valid`` for temperatures in [-50, 150] after the fill.

Deduplication precedes the range checks, so an id whose surviving copy is out of
range disappears rather than falling back to an older in-range copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtier.functions import features as fx
from roadtier.operators import quality
from roadtier.sources.schema import (
    BRONZE_COLUMNS, GOLD_COLUMNS, MODEL_INPUTS, RECORD_COLUMNS, SILVER_COLUMNS,
)

# The values of the Silver rules, in step order: text trimmed, codes upper-cased,
# required fields, weather measures zero-filled, valid ranges, plausible temperature.
TRIMMED_TEXT = ["city", "state", "county", "street", "country", "timezone"]
UPPER_CODES = ["state", "country"]
REQUIRED = ["id", "severity", "start_time", "start_lat", "start_lng"]
ZERO_FILLED = {
    "temperature_f": 0.0, "humidity_pct": 0.0, "pressure_in": 0.0,
    "visibility_mi": 0.0, "wind_speed_mph": 0.0, "precipitation_in": 0.0,
}
VALID_RANGES = {"severity": (1, 4), "start_lat": (-90.0, 90.0), "start_lng": (-180.0, 180.0)}
TEMPERATURE_RANGE = (-50.0, 150.0)
DEDUP_KEY = "id"
# Part of the key of stored Silver tiers and models. Raise it with every change to these
# rules, the feature builders or the record schema: what was built under others is not reused.
RULES_VERSION = "silver-rules-3"

# Repeatable 80/20 split keyed on the record id.
SPLIT_SALT = "42:"
TRAIN_PERCENT = 80


def with_calendar(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Add integer ``year`` and ``month`` of the start time (null time, null keys)."""
    return df.withColumns({"year": fx.year_of(ts), "month": fx.month_of(ts)})


def as_bronze(records: DataFrame) -> DataFrame:
    """The 45 record columns in file order, then year and month."""
    return with_calendar(records.select(*RECORD_COLUMNS)).select(*BRONZE_COLUMNS)


def clean_keeping_gaps(df: DataFrame) -> DataFrame:
    """Silver steps 1-2: trim and upper-case text, require key values."""
    df = quality.trim_text(df, TRIMMED_TEXT)
    df = quality.upper_codes(df, UPPER_CODES)
    return quality.require_values(df, [c for c in REQUIRED if c in df.columns])


def clean(df: DataFrame) -> DataFrame:
    """Silver steps 1-3: trim and upper-case text, require key values, fill weather."""
    return quality.fill_missing(clean_keeping_gaps(df), ZERO_FILLED)


# After time and description, copies of an id are ordered by the fields that
# changed copies differ in, so the surviving copy does not depend on input order.
TIE_BREAK = [
    "severity", "start_lat", "start_lng", "end_time", "end_lat", "end_lng",
    "distance_mi", "weather_timestamp",
]


def survivor_order() -> list[Column]:
    """Sort order of the copies of one id; the first one survives.

    After the ranking fields every remaining column breaks ties (ascending, nulls
    first), so copies that differ anywhere are chosen the same way every run.
    """
    ranked = {"start_time", "description", *TIE_BREAK}
    rest = [c for c in BRONZE_COLUMNS if c not in ranked]
    return [
        F.col("start_time").desc_nulls_last(),
        F.col("description").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in TIE_BREAK],
        *[F.col(c).asc_nulls_first() for c in rest],
    ]


def survivor_rank() -> list[Column]:
    """``survivor_order`` as ascending struct fields, for aggregate-based ranking."""
    return [
        F.col("start_time").isNull(),
        -F.unix_micros(F.col("start_time")),
        F.col("description").isNull(),
        F.col("description"),
        *[F.col(c) for c in TIE_BREAK],
    ]


def deduplicate(df: DataFrame) -> DataFrame:
    """Silver step 4: one row per id, the first by ``survivor_order``."""
    return quality.keep_first_per_key(df, DEDUP_KEY, survivor_order())


def in_valid_range() -> Column:
    return quality.within_ranges(VALID_RANGES)


def validate(df: DataFrame) -> DataFrame:
    """Silver steps 5-6: range filter, then the temperature flag."""
    df = quality.range_filter(df, VALID_RANGES)
    lo, hi = TEMPERATURE_RANGE
    return quality.range_flag(df, "temp_valid", "temperature_f", lo, hi)


def refine(bronze: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Bronze (45 columns + year, month) to Silver, the six steps in order."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    silver = validate(deduplicate(clean(bronze.select(*BRONZE_COLUMNS))))
    return silver.withColumn("silver_processed_at", stamp).select(*SILVER_COLUMNS)


def refine_keeping_gaps(bronze: DataFrame) -> DataFrame:
    """Silver's rows without the zero fill: missing weather stays missing."""
    return quality.range_filter(deduplicate(clean_keeping_gaps(bronze.select(*BRONZE_COLUMNS))), VALID_RANGES)


def silver_from_records(records: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver from a table of raw records, deriving year and month as Bronze does."""
    return refine(as_bronze(records), processed_at)


def gold_features(silver: DataFrame) -> dict[str, Column]:
    return {
        "hour_of_day": fx.hour_of_day(),
        "day_of_week": fx.day_of_week(),
        "is_weekend": fx.is_weekend(),
        "is_rush_hour": fx.is_rush_hour(),
        "extreme_temp": fx.extreme_temp(),
        "poor_visibility": fx.poor_visibility(),
        "heavy_wind": fx.heavy_wind(),
        "infrastructure_count": fx.infrastructure_count(silver.columns),
    }


def to_gold(silver: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver to the Gold feature table: one row per Silver row, listed column order."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    gold = silver.withColumns(gold_features(silver)).withColumn("gold_processed_at", stamp)
    return gold.select(*[c for c in GOLD_COLUMNS if c in gold.columns])


def complete_inputs(df: DataFrame) -> Column:
    """Label and all 13 model inputs present (neither null nor NaN)."""
    return quality.all_present(df, ["severity", *MODEL_INPUTS])


def training_rows(gold: DataFrame) -> DataFrame:
    """id, label and the 13 model inputs of Gold rows that have all of them."""
    return gold.where(complete_inputs(gold)).select("id", "severity", *MODEL_INPUTS)


def split_bucket(id_col: str = "id") -> Column:
    """First eight hex digits of md5('42:' || id), as an unsigned integer, modulo 100."""
    digest = F.md5(F.concat(F.lit(SPLIT_SALT), F.col(id_col)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_label(id_col: str = "id") -> Column:
    return F.when(split_bucket(id_col) < TRAIN_PERCENT, F.lit("train")).otherwise(F.lit("test"))


def assign_split(rows: DataFrame) -> DataFrame:
    return rows.withColumn("split", split_label())


def feature_array(rows: DataFrame) -> DataFrame:
    """id, label and the 13 inputs as one ordered array of doubles."""
    arr = F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS])
    return rows.select("id", "severity", arr.alias("features"))
