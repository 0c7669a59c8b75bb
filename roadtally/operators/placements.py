"""Slowly changing dimension (SCD Type 2) history of each vehicle's placement in the tag hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.nested import first_tag_field

HISTORY_SCHEMA = """
    vehicle_id STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ,
    tag_id STRING, parent_tag_id STRING, pulls BIGINT, last_pulled_at TIMESTAMP_NTZ
"""


def _merge_unchanged(versions: DataFrame) -> DataFrame:
    """Merge a vehicle's consecutive versions that have the same placement."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("valid_from")
    placement = F.struct("tag_id", "parent_tag_id")
    return (
        versions.withColumn(
            "changed", ~placement.eqNullSafe(F.lag(placement).over(vehicle_window))
        )
        .withColumn("version", F.count_if("changed").over(vehicle_window))
        .groupBy("vehicle_id", "version", "tag_id", "parent_tag_id")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("pulls").alias("pulls"),
            F.max("last_pulled_at").alias("last_pulled_at"),
        )
        .drop("version")
    )


def _snapshots_to_versions(snapshots: DataFrame) -> DataFrame:
    """Convert each distinct vehicle snapshot into its own version row."""
    return snapshots.select(
        F.col("id").alias("vehicle_id"),
        first_tag_field("id").alias("tag_id"),
        first_tag_field("parent_tag_id").alias("parent_tag_id"),
        F.col("pulled_at").alias("valid_from"),
        F.lit(1).cast("long").alias("pulls"),
        F.col("pulled_at").alias("last_pulled_at"),
    ).distinct()


def _with_valid_to(versions: DataFrame) -> DataFrame:
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("valid_from")
    return _merge_unchanged(versions).withColumn(
        "valid_to", F.lead("valid_from").over(vehicle_window)
    )


def build_placement_history(snapshots: DataFrame) -> DataFrame:
    """Build one version per sequence of snapshots in which a vehicle's first tag and its parent are unchanged.

    A vehicle missing from a snapshot keeps its current version. Rows are deduplicated first, so a
    vehicle's window partition holds at most one row per snapshot.
    """
    return _with_valid_to(_snapshots_to_versions(snapshots))


def compute_history_changes(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the versions that new snapshots insert, extend or close.

    Only open versions are considered. A snapshot that is not newer than the vehicle's latest one is
    ignored, which makes applying a snapshot idempotent.
    """
    current_df = history.filter(F.isnull("valid_to")).drop("valid_to")
    high_watermarks_df = current_df.select(
        "vehicle_id", F.col("last_pulled_at").alias("known_until")
    )
    new_versions_df = (
        _snapshots_to_versions(snapshots)
        .join(high_watermarks_df, "vehicle_id", "left")
        .filter(F.isnull("known_until") | (F.col("valid_from") > F.col("known_until")))
        .drop("known_until")
    )
    return _with_valid_to(
        current_df.join(new_versions_df, "vehicle_id", "left_semi").unionByName(
            new_versions_df
        )
    )
