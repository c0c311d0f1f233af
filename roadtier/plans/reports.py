"""Analytic reports over the Silver and Gold tiers.

Every report is a lazy DataFrame -> DataFrame function. Grouped reports aggregate
first (partial aggregation happens map-side, so a dominant state or city costs one
row per task at the shuffle), and every window runs over those small aggregates,
never over raw rows of a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtier.functions import features as fx
from roadtier.operators import incidents, sequences
from roadtier.sources.schema import MODEL_INPUTS

EARTH_RADIUS_MI = 3958.8


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def _severe_count() -> F.Column:
    return F.sum(fx.is_severe()).cast("bigint")


def _share(num: F.Column, den: F.Column) -> F.Column:
    return (num.cast("double") / den.cast("double")).cast("double")


def severity_by_state_month(silver: DataFrame) -> DataFrame:
    """Accidents per (state, year, month, severity); null state is its own group."""
    return (
        silver.groupBy("state", "year", "month", "severity")
        .agg(_count().alias("accidents"))
    )


def severe_share_by_state(silver: DataFrame) -> DataFrame:
    """Per state: accidents, severe ones (severity 3 or 4) and their share."""
    return (
        silver.groupBy("state")
        .agg(_count().alias("accidents"), _severe_count().alias("severe"))
        .withColumn("severe_share", _share(F.col("severe"), F.col("accidents")))
    )


def hour_weekday_profile(gold: DataFrame) -> DataFrame:
    """Accidents and mean severity per (weekday 1 = Sunday, hour) of Gold rows."""
    return (
        gold.groupBy("day_of_week", "hour_of_day")
        .agg(_count().alias("accidents"), F.avg(F.col("severity").cast("double")).alias("mean_severity"))
    )


def rush_hour_share_by_state(gold: DataFrame) -> DataFrame:
    """Per state: accidents, those starting in rush hours, and their share."""
    return (
        gold.groupBy("state")
        .agg(_count().alias("accidents"), F.sum("is_rush_hour").cast("bigint").alias("rush_hour_accidents"))
        .withColumn("rush_share", _share(F.col("rush_hour_accidents"), F.col("accidents")))
    )


def weather_condition_severity(silver: DataFrame) -> DataFrame:
    """Per normalised weather condition (trimmed, lower case): accidents, mean severity,
    severe share."""
    return (
        silver.withColumn("condition", fx.normalised_condition())
        .groupBy("condition")
        .agg(
            _count().alias("accidents"),
            F.avg(F.col("severity").cast("double")).alias("mean_severity"),
            _severe_count().alias("_severe"),
        )
        .withColumn("severe_share", _share(F.col("_severe"), F.col("accidents")))
        .drop("_severe")
    )


def weather_flag_rates_by_month(gold: DataFrame) -> DataFrame:
    """Per (year, month): accidents and the rates of the three weather flags."""
    return gold.groupBy("year", "month").agg(
        _count().alias("accidents"),
        F.avg(F.col("extreme_temp").cast("double")).alias("extreme_temp_rate"),
        F.avg(F.col("poor_visibility").cast("double")).alias("poor_visibility_rate"),
        F.avg(F.col("heavy_wind").cast("double")).alias("heavy_wind_rate"),
    )


def infrastructure_severity(gold: DataFrame) -> DataFrame:
    """Per number of nearby road features: accidents, mean severity, mean affected distance."""
    d = F.col("distance_mi")
    valid_d = F.when(d.isNotNull() & ~F.isnan(d), d)
    return gold.groupBy("infrastructure_count").agg(
        _count().alias("accidents"),
        F.avg(F.col("severity").cast("double")).alias("mean_severity"),
        F.avg(valid_d).alias("mean_distance_mi"),
    )


def _ranked_top(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """Top ``k`` rows by a total order, with a gapless 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (per-partition heaps merged
    into one of size k), so only k rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hotspot_grid_top(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tenth-of-a-degree cells with the most accidents, ranked without gaps."""
    cells = (
        silver.select(
            F.floor(F.col("start_lat") * 10.0).cast("bigint").alias("lat_cell"),
            F.floor(F.col("start_lng") * 10.0).cast("bigint").alias("lng_cell"),
            fx.is_severe().alias("_sev"),
        )
        .groupBy("lat_cell", "lng_cell")
        .agg(_count().alias("accidents"), F.sum("_sev").cast("bigint").alias("severe"))
    )
    order = [F.col("accidents").desc(), F.col("lat_cell").asc(), F.col("lng_cell").asc()]
    return _ranked_top(cells, order, k).select("rank", "lat_cell", "lng_cell", "accidents", "severe")


def top_cities(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (state, city) pairs with the most accidents, ties broken by state then city."""
    cities = (
        silver.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("state", "city")
        .agg(_count().alias("accidents"))
    )
    order = [F.col("accidents").desc(), F.col("state").asc(), F.col("city").asc()]
    return _ranked_top(cities, order, k).select("rank", "state", "city", "accidents")


def city_top_streets(silver: DataFrame, k: int = 3) -> DataFrame:
    """Each city's ``k`` streets with the most accidents, ties broken by street name."""
    keys = ["state", "city", "street"]
    streets = (
        silver.where(F.col("state").isNotNull() & F.col("city").isNotNull() & F.col("street").isNotNull())
        .groupBy(*keys)
        .agg(_count().alias("accidents"))
    )
    w = Window.partitionBy("state", "city").orderBy(F.col("accidents").desc(), F.col("street").asc())
    return (
        streets.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("state", "city", "rank", "street", "accidents")
    )


def monthly_trend_yoy(silver: DataFrame) -> DataFrame:
    """Monthly accidents with the same month a year earlier and the relative change."""
    monthly = silver.groupBy("year", "month").agg(_count().alias("accidents"))
    prev = monthly.select(
        (F.col("year") + 1).cast("int").alias("year"), "month",
        F.col("accidents").alias("prev_year_accidents"),
    )
    out = monthly.join(prev, ["year", "month"], "left")
    return out.withColumn(
        "yoy_change",
        (F.col("accidents") - F.col("prev_year_accidents")).cast("double")
        / F.col("prev_year_accidents").cast("double"),
    ).select("year", "month", "accidents", "prev_year_accidents", "yoy_change")


def rolling_7day_state_counts(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per (state, day with accidents): that day's count and the seven-day count ending that day."""
    daily = (
        silver.withColumn("day", F.to_date("start_time"))
        .groupBy("state", "day")
        .agg(_count().alias("accidents"))
    )
    ordinal = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("state").orderBy(ordinal).rangeBetween(-(days - 1), 0)
    return daily.withColumn("accidents_7d", F.sum("accidents").over(w).cast("bigint"))


def duration_by_severity(silver: DataFrame) -> DataFrame:
    """Per severity: accidents, missing end times, negative durations, mean and max valid
    duration."""
    dur = fx.minutes_between("end_time", "start_time")
    ok = F.when(dur >= 0, dur)
    return silver.groupBy("severity").agg(
        _count().alias("accidents"),
        F.sum(F.col("end_time").isNull().cast("int")).cast("bigint").alias("no_end"),
        F.sum(F.coalesce(F.col("end_time") < F.col("start_time"), F.lit(False)).cast("int"))
        .cast("bigint").alias("negative"),
        F.avg(ok).alias("mean_duration_min"),
        F.max(ok).alias("max_duration_min"),
    )


def unmatched_stations(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Station codes used by accidents that the station lookup does not list, with first
    and last use."""
    codes = stations.select("airport_code").where(F.col("airport_code").isNotNull())
    used = silver.where(F.col("airport_code").isNotNull())
    # Aggregate before the anti join: the join then sees one row per code.
    per_code = used.groupBy("airport_code").agg(
        _count().alias("accidents"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )
    return per_code.join(codes, "airport_code", "left_anti")


def unknown_state_codes(silver: DataFrame, states: DataFrame) -> DataFrame:
    """State values (null included) that the state lookup does not list, with their
    accident counts."""
    per_state = silver.groupBy("state").agg(_count().alias("accidents"))
    listed = states.select("state").where(F.col("state").isNotNull())
    # A null state matches nothing, so the anti join keeps it as its own row.
    return per_state.join(listed, "state", "left_anti")


def accident_rate_by_state(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Accidents per 100,000 residents for each state and year.

    A state listed more than once has its largest population, so no accident counts
    twice. The rate is null where the population is unknown or not positive.
    """
    residents = states.groupBy("state").agg(F.max("population").cast("bigint").alias("population"))
    per_year = silver.groupBy("state", "year").agg(_count().alias("accidents"))
    rate = F.when(F.col("population") > 0, F.col("accidents") * 100_000 / F.col("population"))
    return per_year.join(residents, "state", "left").select(
        "state", "year", "accidents", "population", rate.alias("accidents_per_100k")
    )


def severity_distribution(silver: DataFrame) -> DataFrame:
    """Accidents and share per severity."""
    per = silver.groupBy("severity").agg(_count().alias("accidents"))
    total = F.sum("accidents").over(Window.partitionBy())
    return per.withColumn("share", _share(F.col("accidents"), total))


def state_month_pivot(silver: DataFrame) -> DataFrame:
    """One row per (state, year) with a count column per month, zero when empty."""
    months = list(range(1, 13))
    wide = (
        silver.groupBy("state", "year")
        .pivot("month", months)
        .agg(_count())
    )
    return wide.select(
        "state", "year",
        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months],
    )


def daylight_severity(silver: DataFrame) -> DataFrame:
    """Accidents and severe share by day or night (sunrise_sunset)."""
    return (
        silver.groupBy("sunrise_sunset")
        .agg(_count().alias("accidents"), _severe_count().alias("_severe"))
        .withColumn("severe_share", _share(F.col("_severe"), F.col("accidents")))
        .drop("_severe")
    )


def county_rank_in_state(silver: DataFrame) -> DataFrame:
    """Counties ranked by accidents within their state (dense rank)."""
    counties = (
        silver.where(F.col("state").isNotNull() & F.col("county").isNotNull())
        .groupBy("state", "county")
        .agg(_count().alias("accidents"))
    )
    w = Window.partitionBy("state").orderBy(F.col("accidents").desc())
    return counties.withColumn("county_rank", F.dense_rank().over(w).cast("int"))


def street_incident_bursts(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of two or more accidents on one street, each within ``gap_minutes`` of the previous."""
    keys = ["state", "city", "street"]
    rows = silver.where(
        F.col("state").isNotNull() & F.col("city").isNotNull() & F.col("street").isNotNull()
    ).select(*keys, "start_time", "severity")
    # Hourly buckets: a street holding a large share of all rows still splits into
    # one window task per street-hour; the per-bucket summary stays small.
    runs = sequences.gap_runs(rows, keys, "start_time", gap_minutes * 60, bucket_seconds=3600)
    bursts = runs.groupBy(*keys, "run_no").agg(
        F.min("start_time").alias("burst_start"),
        F.max("start_time").alias("burst_end"),
        _count().alias("accidents"),
        F.max("severity").cast("int").alias("max_severity"),
    )
    return bursts.where(F.col("accidents") >= 2).select(
        *keys, "burst_start", "burst_end", "accidents", "max_severity"
    )


def near_duplicate_reports(silver: DataFrame) -> DataFrame:
    """Pairs of distinct ids with the same severity, minute and 0.001-degree spot.

    An equi-join on the match key with ``id_a < id_b`` emits exactly the requested
    pairs; a large group is spread over tasks by adaptive skew-join handling.
    """
    keyed = silver.select(
        "id", "severity",
        F.date_trunc("minute", "start_time").alias("minute"),
        F.floor(F.col("start_lat") * 1000.0).alias("lat_k"),
        F.floor(F.col("start_lng") * 1000.0).alias("lng_k"),
    )
    a = keyed.alias("a")
    b = keyed.alias("b")
    on = [
        F.col("a.severity") == F.col("b.severity"),
        F.col("a.minute") == F.col("b.minute"),
        F.col("a.lat_k") == F.col("b.lat_k"),
        F.col("a.lng_k") == F.col("b.lng_k"),
        F.col("a.id") < F.col("b.id"),
    ]
    return a.join(b, on, "inner").select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        F.col("a.minute").alias("minute"), F.col("a.severity").alias("severity"),
    )


CLOSURE_PATTERN = r"(?i)(closed|closure)"


def road_closure_mentions(silver: DataFrame) -> DataFrame:
    """Per (state, year): accidents and descriptions mentioning a closure, in any letter case."""
    mention = F.coalesce(F.col("description").rlike(CLOSURE_PATTERN), F.lit(False)).cast("int")
    return silver.groupBy("state", "year").agg(
        _count().alias("accidents"), F.sum(mention).cast("bigint").alias("closure_mentions")
    )


TERM_SPLIT = r"[^\p{L}\p{Nd}]+"
# The two letters whose full lower-case mapping differs from the simple one: capital
# I with dot above (full: i + combining dot) and capital sigma (full: final sigma at a
# word end). Mapping them first leaves lower() with simple mappings only.
SIMPLE_LOWER_FROM, SIMPLE_LOWER_TO = "\u0130\u03a3", "i\u03c3"


def simple_lower(c: F.Column) -> F.Column:
    """Lower-case by the Unicode simple case mapping (one character to one)."""
    return F.lower(F.translate(c, SIMPLE_LOWER_FROM, SIMPLE_LOWER_TO))
MIN_TERM_CHARS = 3


def description_terms(silver: DataFrame) -> DataFrame:
    """One row per (record, distinct term of its description)."""
    pieces = F.split(simple_lower(F.col("description")), TERM_SPLIT)
    terms = F.array_distinct(F.filter(pieces, lambda t: F.length(t) >= MIN_TERM_CHARS))
    return silver.where(F.col("description").isNotNull()).select(F.explode(terms).alias("term"))


def description_top_terms(silver: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` terms found in the most descriptions, ranked without gaps."""
    counts = description_terms(silver).groupBy("term").agg(_count().alias("rows"))
    order = [F.col("rows").desc(), F.col("term").asc()]
    return _ranked_top(counts, order, k).select("rank", "term", "rows")


def weather_report_lag(silver: DataFrame) -> DataFrame:
    """Per weather station: reports, mean and max age of the report in minutes, stale and
    future ones."""
    lag = fx.minutes_between("start_time", "weather_timestamp")
    rows = silver.where(F.col("weather_timestamp").isNotNull() & F.col("airport_code").isNotNull())
    return rows.withColumn("lag_min", lag).groupBy("airport_code").agg(
        _count().alias("reports"),
        F.avg("lag_min").alias("mean_lag_min"),
        F.max("lag_min").alias("max_lag_min"),
        F.sum((F.col("lag_min") > 60).cast("int")).cast("bigint").alias("stale"),
        F.sum((F.col("lag_min") < 0).cast("int")).cast("bigint").alias("future"),
    )


def end_before_start_report(silver: DataFrame) -> DataFrame:
    """Records whose end time precedes their start time, with the gap in minutes."""
    return silver.where(F.col("end_time") < F.col("start_time")).select(
        "id", "state", "start_time", "end_time",
        fx.minutes_between("start_time", "end_time").alias("minutes_before"),
    )


def approx_distinct_cities_by_state(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: HyperLogLog estimate of distinct non-null cities (relative error ``rsd``)."""
    return silver.groupBy("state").agg(
        F.approx_count_distinct("city", rsd).cast("bigint").alias("cities_est")
    )


def _duration_rows(silver: DataFrame) -> DataFrame:
    dur = fx.minutes_between("end_time", "start_time")
    return silver.withColumn("duration_min", dur).where(F.col("duration_min") >= 0)


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per severity: valid-duration count and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    return (
        _duration_rows(silver).groupBy("severity")
        .agg(_count().alias("n"), q.alias("q"))
        .select(
            "severity", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def approx_distance_median_by_state(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: rows with a distance and its approximate median."""
    d = F.col("distance_mi")
    rows = silver.where(d.isNotNull() & ~F.isnan(d))
    return rows.groupBy("state").agg(
        _count().alias("n"), F.percentile_approx("distance_mi", 0.5, accuracy).alias("median_mi")
    )


def approx_top_weather_conditions(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Conditions holding at least ``min_share`` of the rows, with their counts.

    Grouped counts (combined map-side) are exact at the cost of a sketch. The total is
    one row, so the conditions themselves never meet in one task.
    """
    per = silver.groupBy(fx.normalised_condition().alias("condition")).agg(_count().alias("count_est"))
    return (
        per.crossJoin(F.broadcast(silver.agg(_count().alias("_total"))))
        .where(F.col("count_est") >= F.col("_total") * min_share)
        .select("condition", "count_est")
    )


# Readings beyond these are physically impossible.
MAX_WIND_MPH, NO_PRESSURE_IN, TEMPERATURE_LIMITS_F = 200.0, 0.0, (-60.0, 140.0)


def station_weather_outliers(records: DataFrame) -> DataFrame:
    """Per weather station with an impossible reading: its records and those outliers.

    Takes records as delivered, before missing readings become zeros; null and NaN are
    missing, not outliers.
    """
    low, high = TEMPERATURE_LIMITS_F
    wind, pressure, temperature = F.col("wind_speed_mph"), F.col("pressure_in"), F.col("temperature_f")
    checks = {
        "wind_outliers": (wind > MAX_WIND_MPH) & ~F.isnan(wind),
        "pressure_outliers": pressure == NO_PRESSURE_IN,
        "temperature_outliers": ((temperature < low) | (temperature > high)) & ~F.isnan(temperature),
    }
    flags = {name: F.coalesce(check, F.lit(False)).cast("bigint") for name, check in checks.items()}
    flagged = records.where("airport_code is not null").select("airport_code", *[f.alias(n) for n, f in flags.items()])
    found = flagged.groupBy("airport_code").agg(
        _count().alias("reports"), *[F.sum(n).alias(n) for n in flags], F.sum(F.greatest(*flags)).alias("outlier_reports")
    )
    share = F.col("outlier_reports") / F.col("reports")
    return found.where("outlier_reports > 0").withColumn("outlier_share", share)


def lat_lng_key(silver: DataFrame) -> DataFrame:
    """Each record's text location key from its start coordinates."""
    return silver.select("id", fx.lat_lng_key().alias("lat_lng"))


def distance_moved(silver: DataFrame) -> DataFrame:
    """Each record's planar start-to-end distance in degrees."""
    return silver.select("id", fx.distance_moved().alias("distance_moved"))


def temperature_validity_by_state(silver: DataFrame) -> DataFrame:
    """Per state, rows whose temperature (after Silver's zero fill) is outside the
    plausible range, i.e. ``temp_valid`` is false, and their share."""
    invalid = (~F.col("temp_valid")).cast("int")
    return (
        silver.groupBy("state")
        .agg(_count().alias("accidents"), F.sum(invalid).cast("bigint").alias("invalid_temperature"))
        .withColumn("invalid_share", _share(F.col("invalid_temperature"), F.col("accidents")))
    )


def secondary_accidents(silver: DataFrame, miles: float = 2.0, minutes: tuple[int, int] = (1, 120)) -> DataFrame:
    """Accidents that start near an earlier one still affecting traffic, with the latest such one.

    Start points are put into cubes of the unit sphere and spans of time. An earlier accident is
    copied to the few cubes and spans within its reach, so the join is on equal keys everywhere,
    at the poles and the date line too.
    """
    reach, edge = miles / EARTH_RADIUS_MI * 1.000001, 4 * miles / EARTH_RADIUS_MI
    least, most = (m * 60_000_000 for m in minutes)
    lat, lng = F.radians("start_lat"), F.radians("start_lng")
    points = silver.select(
        "id", "start_time", "end_time", lat.alias("lat"), lng.alias("lng"), F.unix_micros("start_time").alias("at"),
        (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"),
    )
    cells = ["cx", "cy", "cz", "span"]
    later = points.select(
        "id", "start_time", "at", "lat", "lng",
        *[F.floor(F.col(c) / edge).alias(f"c{c}") for c in "xyz"], F.floor(F.col("at") / (2 * most)).alias("span"),
    )
    earlier = points.where(F.unix_micros("end_time") >= F.col("at") + least)
    for c in "xyz":
        earlier = earlier.withColumn(f"c{c}", F.explode(F.sequence(F.floor((F.col(c) - reach) / edge), F.floor((F.col(c) + reach) / edge))))
    spans = F.sequence(F.floor(F.col("at") / (2 * most)), F.floor((F.col("at") + most) / (2 * most)))
    earlier = earlier.withColumn("span", F.explode(spans)).select(
        *cells, F.col("id").alias("primary_id"), F.col("at").alias("first_at"), F.col("end_time").alias("until"),
        F.col("lat").alias("first_lat"), F.col("lng").alias("first_lng"),
    )
    half = F.pow(F.sin((F.col("lat") - F.col("first_lat")) / 2), 2) + F.cos("lat") * F.cos("first_lat") * F.pow(
        F.sin((F.col("lng") - F.col("first_lng")) / 2), 2
    )
    delay = F.col("at") - F.col("first_at")
    return (
        later.join(earlier, cells)
        .where((F.col("id") != F.col("primary_id")) & delay.between(least, most) & (F.col("start_time") <= F.col("until")))
        .where(2 * EARTH_RADIUS_MI * F.asin(F.sqrt(half)) <= miles)
        .groupBy("id", "start_time")
        .agg(F.min(F.struct(delay.alias("delay"), "primary_id")).alias("last"), _count().alias("primaries"))
        .select("id", "start_time", "last.primary_id", (F.col("last.delay") / 60_000_000).alias("delay_min"), "primaries")
    )


def feature_drift_report(gold: DataFrame) -> DataFrame:
    """Per month and model input: how far its distribution lies from the same month a year earlier.

    ``drift`` is the largest difference between the two cumulative distributions. Rows are
    counted per value first; only these counts are ordered.
    """
    month = ["year", "month", "feature"]
    inputs = gold.where(incidents.complete_inputs(gold)).select("year", "month", *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS])
    counts = inputs.unpivot(["year", "month"], MODEL_INPUTS, "feature", "value").groupBy(*month, "value").agg(_count().alias("n"))
    none = F.lit(0).cast("bigint")
    before = counts.select((F.col("year") + 1).alias("year"), "month", "feature", "value", none.alias("now"), F.col("n").alias("before"))
    both = (
        counts.select(*month, "value", F.col("n").alias("now"), none.alias("before")).unionByName(before)
        .groupBy(*month, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    whole = Window.partitionBy(*month)
    up_to = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.sum(c).over(up_to), F.sum(c).over(whole)) for c in ("now", "before")]
    return (
        both.withColumn("gap", F.abs(shares[0] - shares[1]))
        .groupBy(*month)
        .agg(
            F.sum("now").alias("rows"), F.sum("before").alias("rows_before"),
            F.try_divide(F.sum(F.col("value") * F.col("now")), F.sum("now")).alias("mean"),
            F.try_divide(F.sum(F.col("value") * F.col("before")), F.sum("before")).alias("mean_before"),
            F.max("gap").alias("drift"),
        )
        .where("rows > 0 and rows_before > 0")
    )
