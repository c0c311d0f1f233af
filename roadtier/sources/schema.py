"""The fixed 45-column incident record, as typed tables and as the landing feed names it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 45 record fields in file order: (table column, feed header name, Spark type).
# Header names are the feed's own; eight carry their unit in parentheses.
RECORD_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("id", "ID", T.StringType()),
    ("severity", "Severity", T.IntegerType()),
    ("start_time", "Start_Time", T.TimestampType()),
    ("end_time", "End_Time", T.TimestampType()),
    ("start_lat", "Start_Lat", T.DoubleType()),
    ("start_lng", "Start_Lng", T.DoubleType()),
    ("end_lat", "End_Lat", T.DoubleType()),
    ("end_lng", "End_Lng", T.DoubleType()),
    ("distance_mi", "Distance(mi)", T.DoubleType()),
    ("description", "Description", T.StringType()),
    ("street", "Street", T.StringType()),
    ("city", "City", T.StringType()),
    ("county", "County", T.StringType()),
    ("state", "State", T.StringType()),
    ("zipcode", "Zipcode", T.StringType()),
    ("country", "Country", T.StringType()),
    ("timezone", "Timezone", T.StringType()),
    ("airport_code", "Airport_Code", T.StringType()),
    ("weather_timestamp", "Weather_Timestamp", T.TimestampType()),
    ("temperature_f", "Temperature(F)", T.DoubleType()),
    ("wind_chill_f", "Wind_Chill(F)", T.DoubleType()),
    ("humidity_pct", "Humidity(%)", T.DoubleType()),
    ("pressure_in", "Pressure(in)", T.DoubleType()),
    ("visibility_mi", "Visibility(mi)", T.DoubleType()),
    ("wind_direction", "Wind_Direction", T.StringType()),
    ("wind_speed_mph", "Wind_Speed(mph)", T.DoubleType()),
    ("precipitation_in", "Precipitation(in)", T.DoubleType()),
    ("weather_condition", "Weather_Condition", T.StringType()),
    ("amenity", "Amenity", T.BooleanType()),
    ("bump", "Bump", T.BooleanType()),
    ("crossing", "Crossing", T.BooleanType()),
    ("give_way", "Give_Way", T.BooleanType()),
    ("junction", "Junction", T.BooleanType()),
    ("no_exit", "No_Exit", T.BooleanType()),
    ("railway", "Railway", T.BooleanType()),
    ("roundabout", "Roundabout", T.BooleanType()),
    ("station", "Station", T.BooleanType()),
    ("stop", "Stop", T.BooleanType()),
    ("traffic_calming", "Traffic_Calming", T.BooleanType()),
    ("traffic_signal", "Traffic_Signal", T.BooleanType()),
    ("turning_loop", "Turning_Loop", T.BooleanType()),
    ("sunrise_sunset", "Sunrise_Sunset", T.StringType()),
    ("civil_twilight", "Civil_Twilight", T.StringType()),
    ("nautical_twilight", "Nautical_Twilight", T.StringType()),
    ("astronomical_twilight", "Astronomical_Twilight", T.StringType()),
]

RECORD_COLUMNS: list[str] = [name for name, _, _ in RECORD_FIELDS]
FEED_NAMES: list[str] = [feed for _, feed, _ in RECORD_FIELDS]
FEED_HEADER: str = ",".join(FEED_NAMES)

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, _, t in RECORD_FIELDS])
# The same fields as text: the landing files are read this way and typed afterwards,
# so that the typing rules are ours and the same for batch, stream and line input.
RECORD_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RECORD_COLUMNS])

CALENDAR_COLUMNS = ["year", "month"]
BRONZE_COLUMNS = RECORD_COLUMNS + CALENDAR_COLUMNS
STREAM_LINEAGE_COLUMNS = ["ingestion_timestamp", "source_file"]
STREAM_BRONZE_COLUMNS = RECORD_COLUMNS + STREAM_LINEAGE_COLUMNS + CALENDAR_COLUMNS
SILVER_COLUMNS = BRONZE_COLUMNS + ["temp_valid", "silver_processed_at"]
# Tier schemas, so that even an empty partitioned tier reads back with its columns.
BRONZE_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
SILVER_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields)
    + [
        T.StructField("temp_valid", T.BooleanType()),
        T.StructField("silver_processed_at", T.TimestampType()),
    ]
)

# Gold feature table, in its stored order.
GOLD_COLUMNS = [
    "severity", "hour_of_day", "day_of_week", "is_weekend", "is_rush_hour",
    "start_lat", "start_lng", "state", "temperature_f", "humidity_pct",
    "visibility_mi", "wind_speed_mph", "extreme_temp", "poor_visibility",
    "heavy_wind", "infrastructure_count", "distance_mi", "id", "year", "month",
    "start_time", "gold_processed_at",
]

# The 13 model inputs, in the order the classifier sees them.
MODEL_INPUTS = [
    "hour_of_day", "day_of_week", "is_weekend", "is_rush_hour", "temperature_f",
    "humidity_pct", "visibility_mi", "wind_speed_mph", "infrastructure_count",
    "distance_mi", "extreme_temp", "poor_visibility", "heavy_wind",
]

PREDICTION_COLUMNS = ["id", "severity", "prediction", "probability", "start_time", "state"]


def field_type(name: str) -> T.DataType:
    """Spark type of one record column."""
    for n, _, t in RECORD_FIELDS:
        if n == name:
            return t
    raise KeyError(name)
