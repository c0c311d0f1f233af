"""Scoring as records stream through Silver: changed Silver rows become scored Gold rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtier.operators import incidents, severity_model
from roadtier.sources.schema import PREDICTION_COLUMNS
from roadtier.streaming import refine


def scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """Turn changed Silver rows into prediction rows, keeping the range verdict.

    The model is loaded once by the caller and captured here, so every micro-batch
    reuses it. The range verdict is stored so readers can drop ids whose newest
    copy failed the range checks.
    """

    def score(batch: DataFrame) -> DataFrame:
        gold = incidents.to_gold(batch).withColumn("in_range", incidents.in_valid_range())
        return severity_model.raw_scores(model, gold).select(*PREDICTION_COLUMNS, "in_range")

    return score


def start_scoring_stream(
    spark: SparkSession,
    bronze_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    model: PipelineModel,
    files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    return refine.start_silver_stream(
        spark, bronze_dir, changelog_dir, checkpoint_dir,
        transform=scorer(model), files_per_trigger=files_per_trigger, partitions=partitions,
    )


def read_scores(spark: SparkSession, changelog_dir: str) -> DataFrame:
    latest = refine.latest_versions(spark.read.parquet(changelog_dir), ["id"])
    return latest.where(F.col("in_range")).select(*PREDICTION_COLUMNS)
