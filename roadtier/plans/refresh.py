"""The whole batch chain: landing files to Bronze, Silver and Gold, then the model on request.

Every tier is replaced only once its new version is complete. A run that fails midway leaves the tier
it was writing, and all later ones, as they were, and can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtier import session
from roadtier.plans import models, tiers
from roadtier.sources import tables, versions
from roadtier.sources.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA


def read_tier(spark: SparkSession, tier_root: str, tier: str) -> DataFrame:
    """The last complete version of 'bronze', 'silver' or 'gold'."""
    version = versions.current(spark, f"{tier_root}/{tier}")
    if version is None:
        raise FileNotFoundError(f"no complete {tier} tier below {tier_root}")
    # Gold is one folder of files, which hold their own schema even without rows.
    schema, columns = {"bronze": (BRONZE_SCHEMA, BRONZE_COLUMNS), "silver": (SILVER_SCHEMA, SILVER_COLUMNS), "gold": (None, GOLD_COLUMNS)}[tier]
    return tables.read_tier(spark, version, schema).select(*columns)


def refresh_all(
    spark: SparkSession,
    landing_dir: str,
    tier_root: str,
    retrain: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Run Bronze, Silver and Gold in order, each replacing its tier, then retrain if asked.

    A failing stage raises and stops the chain, so a later tier is never built
    from a half-written earlier one. Returns the Gold tier as written.
    """
    session.pin_utc(spark)
    with versions.new_version(spark, f"{tier_root}/bronze") as folder:
        tiers.write_bronze(spark, landing_dir, folder)
    with versions.new_version(spark, f"{tier_root}/silver") as folder:
        tiers.refine_to_silver(read_tier(spark, tier_root, "bronze"), folder)
    with versions.new_version(spark, f"{tier_root}/gold") as folder:
        tiers.build_gold(read_tier(spark, tier_root, "silver"), folder)
    gold = read_tier(spark, tier_root, "gold")
    if retrain:
        models.fit_and_save(gold, model_dir or f"{tier_root}/models/severity_model")
    return gold
