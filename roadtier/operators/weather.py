"""Weather measures missing from a record, taken from the station's earlier reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtier.operators import quality

_MICROS_PER_HOUR = 3_600_000_000


def fill_from_station(rows: DataFrame, measures: Sequence[str], hours: int = 6) -> DataFrame:
    """Replace each missing (null or NaN) measure by the station's latest delivered value.

    The value comes from another row of the same ``airport_code`` whose ``weather_timestamp``
    is equal or at most ``hours`` earlier; of equal times the smallest id counts. Without such a
    row the measure is null. ``filled`` counts the measures replaced in a row.

    Readings are first reduced to one per station and time. Windows then cover a station for one
    span of ``hours``, preceded by a copy of the span before, so a busy station is never one group.
    """
    station_time = ["airport_code", "weather_timestamp"]
    delivered = [F.min(F.when(quality.present_value(rows, m), F.struct("id", F.col(m).alias("value"))))["value"].alias(m) for m in measures]
    readings = (
        rows.where(F.col("airport_code").isNotNull() & F.col("weather_timestamp").isNotNull())
        .groupBy(*station_time)
        .agg(*delivered)
        .withColumn("at", F.unix_micros("weather_timestamp"))
        .withColumn("own_span", F.floor(F.col("at") / F.lit(hours * _MICROS_PER_HOUR)))
        .withColumn("span", F.explode(F.array("own_span", F.col("own_span") + 1)))
    )
    recent = Window.partitionBy("airport_code", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    latest = readings.select(
        *station_time, "at", "span", "own_span",
        *[F.last(F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value"))), ignorenulls=True).over(recent).alias(m) for m in measures],
    ).where("span = own_span")
    in_reach = [F.when(F.col("at") - F.col(m)["at"] <= hours * _MICROS_PER_HOUR, F.col(m)["value"]).alias(f"_{m}") for m in measures]
    joined = rows.join(latest.select(*station_time, *in_reach), station_time, "left")
    missing = {m: ~quality.present_value(rows, m) for m in measures}
    filled = sum((F.when(gone & F.col(f"_{m}").isNotNull(), 1).otherwise(0) for m, gone in missing.items()), F.lit(0))
    values = {m: F.when(gone, F.col(f"_{m}")).otherwise(F.col(m)) for m, gone in missing.items()}
    return joined.withColumns({"filled": filled, **values}).select(*rows.columns, "filled")
