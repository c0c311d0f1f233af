"""Runnable jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``accident_reports.parquet``,
``accident_feed_lines.parquet``, ``state_lookup.parquet``, ``station_lookup.parquet``).
Silver and Gold are derived from ``accident_reports`` treated as Bronze. Jobs that
write tiers replace one tier per data folder, below the session's shared checkpoint
folder, and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier import session
from roadtier.operators import incidents, layout, lookup, weather
from roadtier.plans import accounting, feed_reports, merging, reports, tiers
from roadtier.sources import feed, tables
from roadtier.sources.schema import GOLD_COLUMNS, RECORD_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA


# ---------------------------------------------------------------- inputs

def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered incident records, as Bronze sees them."""
    session.pin_utc(spark)
    return tables.read_table(spark, data_dir, "accident_reports")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of this input, read from its stored tier.

    The tier is built once per input (its files' names, sizes and times) and per
    version of the rules, in the shared folder, and then read by every report:
    readers prune columns at the scan and repeat no deduplication. A tier counts
    only once its write has committed; an unfinished attempt is ignored, never
    deleted.
    """
    raw = records(spark, data_dir)
    key = session.fingerprint(spark, tables.table_path(data_dir, "accident_reports"), incidents.RULES_VERSION)
    root = session.stable_folder(spark, "tiers", key)
    done = session.completed_folders(spark, f"{root}/silver-*")
    if done:
        path = done[0]
    else:
        path = f"{root}/silver-{uuid.uuid4().hex[:12]}"
        tiers.refine_to_silver(incidents.as_bronze(raw), path)
    return tables.read_tier(spark, path, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.to_gold(silver(spark, data_dir))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.pin_utc(spark)
    return tables.read_table(spark, data_dir, "accident_feed_lines")


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "state_lookup")


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "station_lookup")


# ---------------------------------------------------------------- tiers

def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver tier from the delivered records and return it as written."""
    bronze = incidents.as_bronze(records(spark, data_dir))
    out = session.job_folder(spark, data_dir, "silver")
    tiers.refine_to_silver(bronze, out)
    return tables.read_tier(spark, out, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the delivered records, merge the landing feed into it, and return the changes."""
    store = merging.SilverStore(session.job_folder(spark, data_dir, "merged"))
    merging.build(incidents.as_bronze(records(spark, data_dir)), store)
    landed = feed_lines(spark, data_dir).where(F.col("file_path").endswith(".csv"))
    return merging.merge(spark, incidents.as_bronze(feed.parse_lines(landed)), store)


def gold_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold tier from Silver rows and return it as written."""
    out = session.job_folder(spark, data_dir, "gold")
    tiers.build_gold(silver(spark, data_dir), out)
    return spark.read.parquet(out).select(*GOLD_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after Silver's deduplication by id; warns when rows were removed."""
    return accounting.duplicate_count(spark, incidents.clean(incidents.as_bronze(records(spark, data_dir))))


def silver_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row under the first Silver step that removed it, or 'kept'."""
    return accounting.reject_reasons(incidents.as_bronze(records(spark, data_dir)))


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of the batch chain, plus Gold's column count."""
    return accounting.stage_counts(incidents.as_bronze(records(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: null values, NaN values (doubles) and empty strings (text)."""
    return accounting.null_profile(records(spark, data_dir).select(*RECORD_COLUMNS))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once: copies, and distinct versions over all columns."""
    return accounting.duplicate_ids(records(spark, data_dir).select(*RECORD_COLUMNS))


# ---------------------------------------------------------------- silver reports

def severity_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per (state, year, month, severity); null state is its own group."""
    return reports.severity_by_state_month(silver(spark, data_dir))


def severe_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: accidents, severe ones (severity 3 or 4) and their share."""
    return reports.severe_share_by_state(silver(spark, data_dir))


def weather_condition_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised weather condition (trimmed, lower case): accidents, mean severity,
    severe share.
    """
    return reports.weather_condition_severity(silver(spark, data_dir))


def hotspot_grid_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` tenth-of-a-degree cells with the most accidents, ranked without gaps."""
    return reports.hotspot_grid_top(silver(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` (state, city) pairs with the most accidents, ties broken by state then
    city.
    """
    return reports.top_cities(silver(spark, data_dir))


def city_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's ``k`` streets with the most accidents, ties broken by street name."""
    return reports.city_top_streets(silver(spark, data_dir))


def monthly_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accidents with the same month a year earlier and the relative change."""
    return reports.monthly_trend_yoy(silver(spark, data_dir))


def rolling_7day_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state, day with accidents): that day's count and the seven-day count ending
    that day.
    """
    return reports.rolling_7day_state_counts(silver(spark, data_dir))


def duration_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity: accidents, missing end times, negative durations, mean and max valid
    duration.
    """
    return reports.duration_by_severity(silver(spark, data_dir))


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes used by accidents that the station lookup does not list, with first
    and last use.
    """
    return reports.unmatched_stations(silver(spark, data_dir), station_lookup(spark, data_dir))


def unknown_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State values (null included) that the state lookup does not list, with their
    accident counts.
    """
    return reports.unknown_state_codes(silver(spark, data_dir), state_lookup(spark, data_dir))


def accident_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per 100,000 residents for each state and year."""
    return reports.accident_rate_by_state(silver(spark, data_dir), state_lookup(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and share per severity."""
    return reports.severity_distribution(silver(spark, data_dir))


def state_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (state, year) with a count column per month, zero when empty."""
    return reports.state_month_pivot(silver(spark, data_dir))


def daylight_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and severe share by day or night (sunrise_sunset)."""
    return reports.daylight_severity(silver(spark, data_dir))


def county_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties ranked by accidents within their state (dense rank)."""
    return reports.county_rank_in_state(silver(spark, data_dir))


def street_incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more accidents on one street, each within ``gap_minutes`` of the
    previous.
    """
    return reports.street_incident_bursts(silver(spark, data_dir))


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct ids with the same severity, minute and 0.001-degree spot."""
    return reports.near_duplicate_reports(silver(spark, data_dir))


def road_closure_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state, year): accidents and descriptions mentioning a closure, in any letter
    case.
    """
    return reports.road_closure_mentions(silver(spark, data_dir))


def description_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` terms found in the most descriptions, ranked without gaps."""
    return reports.description_top_terms(silver(spark, data_dir))


def weather_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather station: reports, mean and max age of the report in minutes, stale and
    future ones.
    """
    return reports.weather_report_lag(silver(spark, data_dir))


def end_before_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose end time precedes their start time, with the gap in minutes."""
    return reports.end_before_start_report(silver(spark, data_dir))


def approx_distinct_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: HyperLogLog estimate of distinct non-null cities (relative error
    ``rsd``).
    """
    return reports.approx_distinct_cities_by_state(silver(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity: valid-duration count and approximate 50th, 90th and 99th percentiles."""
    return reports.approx_duration_quantiles(silver(spark, data_dir))


def approx_distance_median_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows with a distance and its approximate median."""
    return reports.approx_distance_median_by_state(silver(spark, data_dir))


def approx_top_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions holding at least ``min_share`` of the rows, with their counts."""
    return reports.approx_top_weather_conditions(silver(spark, data_dir))


def temperature_validity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, rows whose temperature (after Silver's zero fill) is outside the
    plausible range, i.e. ``temp_valid`` is false, and their share.
    """
    return reports.temperature_validity_by_state(silver(spark, data_dir))


def station_weather_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather stations that deliver physically impossible readings."""
    return reports.station_weather_outliers(records(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents near an earlier one still affecting traffic: likely secondary crashes."""
    return reports.secondary_accidents(silver(spark, data_dir))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's rows with missing weather taken from the station's last six hours, not zero."""
    measures = list(incidents.ZERO_FILLED)
    rows = incidents.refine_keeping_gaps(incidents.as_bronze(records(spark, data_dir)))
    return weather.fill_from_station(rows.select("id", "airport_code", "weather_timestamp", *measures), measures)


def lat_lng_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's text location key from its start coordinates."""
    return reports.lat_lng_key(silver(spark, data_dir))


def distance_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's planar start-to-end distance in degrees."""
    return reports.distance_moved(silver(spark, data_dir))


# ---------------------------------------------------------------- lookups

STATE_ATTRIBUTES = ["state_name", "region", "population", "land_area_sq_mi"]


def with_state_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = silver(spark, data_dir).select("state", "id", "severity", "start_time", "year", "month")
    dim = state_lookup(spark, data_dir).select("state", *STATE_ATTRIBUTES)
    return lookup.lookup_join(facts, dim, "state")


def state_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_state_attributes(spark, data_dir)


def station_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = silver(spark, data_dir).select("airport_code", "id", "start_time", "state")
    dim = station_lookup(spark, data_dir).select(
        "airport_code", "station_name", F.col("state").alias("station_state"),
        "latitude", "longitude", "elevation_ft",
    )
    return lookup.lookup_join(facts, dim, "airport_code")


def region_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = with_state_attributes(spark, data_dir)
    return joined.groupBy("region", "severity").agg(F.count(F.lit(1)).cast("bigint").alias("accidents"))


def region_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = with_state_attributes(spark, data_dir)
    return accounting.region_state_rollup(joined)


# ---------------------------------------------------------------- gold reports

def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and mean severity per (weekday 1 = Sunday, hour) of Gold rows."""
    return reports.hour_weekday_profile(gold(spark, data_dir))


def rush_hour_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: accidents, those starting in rush hours, and their share."""
    return reports.rush_hour_share_by_state(gold(spark, data_dir))


def weather_flag_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, month): accidents and the rates of the three weather flags."""
    return reports.weather_flag_rates_by_month(gold(spark, data_dir))


def infrastructure_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number of nearby road features: accidents, mean severity, mean affected
    distance.
    """
    return reports.infrastructure_severity(gold(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input has moved from the same month a year earlier."""
    return reports.feature_drift_report(gold(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.training_rows(gold(spark, data_dir))


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.assign_split(training_rows(spark, data_dir)).select("id", "split")


def feature_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.feature_array(training_rows(spark, data_dir))


# ---------------------------------------------------------------- landing feed

def feed_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records from a table of landing lines (file_path, line_no, line)."""
    return feed.parse_lines(feed_lines(spark, data_dir))


def feed_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records whose severity or times can be recovered, with all Bronze columns,
    and return what was recovered."""
    found = incidents.with_calendar(feed.recover_values(feed_lines(spark, data_dir)))
    out = session.job_folder(spark, data_dir, "recovered")
    tables.write_partitioned_tier(found, out)
    return tables.read_tier(spark, out, found.schema).select("file_path", "line_no", "id", *feed.RECOVERABLE, "recovered")


def header_mismatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose first line is not the expected header (compared exactly)."""
    return feed.header_mismatches(feed_lines(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.malformed_line_report(feed_lines(spark, data_dir))


def stream_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = feed.parse_lines(feed_lines(spark, data_dir), carry=("arrived_at",))
    return feed_reports.resent_records(parsed)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file, rows behind the watermark left by all earlier files."""
    return feed_reports.late_arrivals(feed_lines(spark, data_dir))


# ---------------------------------------------------------------- layout

def tier_file_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze (~100,000 rows per file) and Gold (~500,000) and report the files.

    One row per tier: files written, rows, and the smallest and largest file in rows.
    """
    run = session.run_folder(spark, "sizing")
    bronze = incidents.as_bronze(records(spark, data_dir))
    tables.write_partitioned_tier(bronze, f"{run}/bronze", rows_per_file=layout.BRONZE_ROWS_PER_FILE)
    tiers.build_gold(silver(spark, data_dir), f"{run}/gold", rows_per_file=layout.GOLD_ROWS_PER_FILE)

    def per_file(tier: str) -> DataFrame:
        df = spark.read.parquet(f"{run}/{tier}")
        files = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(F.count(F.lit(1)).alias("n"))
        return files.agg(
            F.lit(tier).alias("tier"),
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min("n").cast("bigint").alias("min_file_rows"),
            F.max("n").cast("bigint").alias("max_file_rows"),
        )

    return per_file("bronze").unionByName(per_file("gold"))
