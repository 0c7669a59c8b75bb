"""Audit and repair the load history of published scorecards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.functions.units import MS_PER_HOUR
from roadtally.rules import DEFAULT_RULES, Rules

# Legacy loads wrote their cutoff at this fixed offset behind UTC, ignoring daylight saving time.
LEGACY_OFFSET_HOURS = 6


def count_rows_by_cutoff(target: DataFrame) -> DataFrame:
    """Count the rows in a target table for each `cutoff_ts`."""
    return target.groupBy("cutoff_ts").agg(F.count("*").alias("stored_rows"))


def audit_loads(loaded_rows: DataFrame) -> DataFrame:
    """Classify each cutoff date, and each Sunday between them, as `missing`, `ok` or `duplicated`."""
    counts_by_date = loaded_rows.groupBy(
        F.col("cutoff_ts").cast("date").alias("cutoff_date")
    ).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("group_id").alias("group_count"),
        F.count_distinct("loaded_at").alias("loads"),
    )
    date_bounds = [agg_func("cutoff_ts").cast("date") for agg_func in (F.min, F.max)]
    sundays = (
        loaded_rows.agg(F.sequence(*date_bounds).alias("days"))
        .select(F.explode("days").alias("cutoff_date"))
        .filter(F.weekday("cutoff_date") == 6)
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_rows") > F.col("group_count"), "duplicated")
        .otherwise("ok")
    )
    return (
        counts_by_date.join(sundays, "cutoff_date", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def repair_cutoffs(
    loaded_rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
    offset_hours: int = LEGACY_OFFSET_HOURS,
) -> tuple[DataFrame, DataFrame]:
    """Convert fixed-offset cutoffs to local time and deduplicate by cutoff and group.

    The earliest load is kept. Returns the deduplicated rows, and the removed rows with their original
    values and the number of `copies` removed of each.
    """
    end_ms = localtime.to_ms(F.col("cutoff_ts")) + offset_hours * MS_PER_HOUR
    key_window = Window.partitionBy("local_cutoff", "group_id")
    dedup_window = key_window.orderBy(
        F.asc_nulls_last("loaded_at"), F.asc_nulls_last("group_name"), "cutoff_ts"
    )
    ranked = (
        loaded_rows.groupBy("cutoff_ts", "group_id", "group_name", "loaded_at")
        .agg(F.count("*").alias("copies"))
        .withColumn("local_cutoff", localtime.local_timestamp(end_ms, rules.zone))
        .withColumn("wins", F.row_number().over(dedup_window) == 1)
        .withColumn("copies", F.col("copies") - F.col("wins").cast("int"))
    )
    deduplicated = (
        ranked.withColumn("rows_removed", F.sum("copies").over(key_window))
        .filter("wins")
        .select(
            F.col("local_cutoff").alias("cutoff_ts"),
            "group_id",
            "group_name",
            "loaded_at",
            "rows_removed",
            (F.col("local_cutoff") != F.col("cutoff_ts")).alias("shifted"),
        )
    )
    return deduplicated, ranked.filter(F.col("copies") > 0).drop("local_cutoff", "wins")
