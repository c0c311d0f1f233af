"""Row accounting: where raw records go on their way to Silver, Gold and training.

All stage counts come from one grouped pass: rows are grouped by (passes the
required-values rule, id), each group keeps its count and the fields of its
surviving copy (ranked as Silver ranks copies), and a single global aggregate
over the groups yields every stage. The grouping is combined map-side, so a dominant id value
costs one row per task at the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtier.functions import features as fx
from roadtier.operators import incidents, quality
from roadtier.sources.schema import BRONZE_COLUMNS, GOLD_COLUMNS, RECORD_FIELDS

log = logging.getLogger(__name__)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# What the later stages read from a surviving copy: its range-checked fields,
# the model inputs and the id that decides the split. Text columns stay unread.
_SURVIVOR_FIELDS = [
    "id", "severity", "start_time", "start_lat", "start_lng", "distance_mi",
    "temperature_f", "humidity_pct", "visibility_mi", "wind_speed_mph",
    *fx.COUNTED_ROAD_FEATURES,
]


def _groups_with_survivor(bronze: DataFrame) -> DataFrame:
    """One row per (required-ok, id): its row count ``n`` and its surviving copy's fields."""
    b = bronze.select(*BRONZE_COLUMNS)
    req = quality.all_present(b, incidents.REQUIRED)
    prepared = quality.fill_missing(b, incidents.ZERO_FILLED).withColumn("_req", req)
    packed = quality.survivor_struct(_SURVIVOR_FIELDS, incidents.survivor_rank())
    groups = prepared.groupBy("_req", "id").agg(
        F.count(F.lit(1)).alias("n"), F.min(packed).alias("best")
    )
    rows = groups.select("_req", "n", *[F.col(f"best.row.{c}").alias(c) for c in _SURVIVOR_FIELDS])
    return rows.withColumns(incidents.gold_features(rows))


def _stage_totals(bronze: DataFrame) -> DataFrame:
    g = _groups_with_survivor(bronze)
    req = F.col("_req")
    in_range = req & incidents.in_valid_range()
    complete = in_range & incidents.complete_inputs(g)
    train = complete & (incidents.split_label() == "train")
    test = complete & (incidents.split_label() == "test")
    return g.agg(
        F.sum("n").cast("bigint").alias("raw"),
        F.sum(F.when(req, F.col("n")).otherwise(0)).cast("bigint").alias("required"),
        _count_if(req).alias("deduplicated"),
        _count_if(in_range).alias("silver"),
        _count_if(complete).alias("complete"),
        _count_if(train).alias("train"),
        _count_if(test).alias("test"),
    )


def stage_counts(bronze: DataFrame) -> DataFrame:
    """Rows at each stage of the batch chain, plus Gold's column count."""
    t = _stage_totals(bronze)
    stages = [
        (1, "raw", "raw"), (2, "required", "required"), (3, "deduplicated", "deduplicated"),
        (4, "silver", "silver"), (5, "gold", "silver"), (6, "complete", "complete"),
        (7, "train", "train"), (8, "test", "test"),
        (9, "gold_columns", f"CAST({len(GOLD_COLUMNS)} AS BIGINT)"),
    ]
    body = ", ".join(f"{no}, '{name}', {expr}" for no, name, expr in stages)
    return t.selectExpr(f"stack({len(stages)}, {body}) AS (stage_no, stage, rows)").select(
        F.col("stage_no").cast("int"), "stage", F.col("rows").cast("bigint")
    )


def reject_reasons(bronze: DataFrame) -> DataFrame:
    """Every raw row under the first Silver step that removed it, or 'kept'."""
    t = _stage_totals(bronze)
    return t.selectExpr(
        "stack(4, "
        "'missing_required', raw - required, "
        "'duplicate', required - deduplicated, "
        "'out_of_range', deduplicated - silver, "
        "'kept', silver) AS (reason, rows)"
    ).select("reason", F.col("rows").cast("bigint"))


def duplicate_count(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    """Rows just before deduplication, distinct ids, and rows removed.

    Computed as a two-level count (rows per id, then totals), one small result.
    A positive ``removed`` is logged as a warning.
    """
    per_id = cleaned.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_id.agg(
        F.sum("n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).withColumn("removed", (F.col("rows_before") - F.col("rows_after")).cast("bigint"))
    row = totals.first()
    if row is not None and row["removed"] > 0:
        log.warning("deduplication by id removes %d of %d rows", row["removed"], row["rows_before"])
    return spark.createDataFrame([row], totals.schema)


def null_profile(records: DataFrame) -> DataFrame:
    """Per raw column: null values, NaN values (doubles) and empty strings (text)."""
    aggs = []
    for i, (name, _, dtype) in enumerate(RECORD_FIELDS):
        c = F.col(name)
        aggs.append(_count_if(c.isNull()).alias(f"n{i}"))
        nan = _count_if(F.isnan(c)) if isinstance(dtype, T.DoubleType) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"x{i}"))
        empty = _count_if(c == "") if isinstance(dtype, T.StringType) else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"e{i}"))
    totals = records.agg(*aggs)
    body = ", ".join(
        f"{i + 1}, '{name}', n{i}, x{i}, e{i}" for i, (name, _, _) in enumerate(RECORD_FIELDS)
    )
    return totals.selectExpr(
        f"stack({len(RECORD_FIELDS)}, {body}) AS (position, column_name, nulls, nans, empties)"
    ).select(
        F.col("position").cast("int"), "column_name",
        F.col("nulls").cast("bigint"), F.col("nans").cast("bigint"), F.col("empties").cast("bigint"),
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form: equal rows (null = null, NaN = NaN, -0.0 = 0.0)
    get equal digests, different rows different ones."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)  # folds -0.0 into 0.0, as grouping does
        elif isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)  # JSON text keeps milliseconds only
        cols.append(c.alias(field.name))
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, and distinct versions over all columns.

    Each row is first reduced to (id, digest of the whole row), so the shuffle
    carries two short strings instead of 45 columns; exact repeats combine map-side,
    and an id holding a large share of the rows is spread over tasks by its digests.
    """
    versions = (
        records.where(F.col("id").isNotNull())
        .select("id", row_digest(records).alias("_digest"))
        .groupBy("id", "_digest")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("copies") > 1)
    )


def region_state_rollup(joined: DataFrame) -> DataFrame:
    """Counts per (region, state), per region, and in total, with a level label."""
    rolled = joined.rollup("region", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("accidents"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "region").otherwise("total")
    )
    return rolled.select(level.alias("level"), "region", "state", "accidents")
