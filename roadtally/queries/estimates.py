"""Approximate aggregations and sampling. The SQL after each query returns exact data to validate it against."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import estimates
from roadtally.queries import sql_parts as sql
from roadtally.queries.fleet import vehicle_groups
from roadtally.sinks.parquet import write_table
from roadtally.sources.tables import Tables
from roadtally.workspace import new_scratch_path


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's distinct drivers per week and rolling four weeks, from stored weekly sketches."""
    trips = Tables(spark, data_dir).trips
    members = vehicle_groups(spark, data_dir)
    sketches = estimates.driver_sketches(trips, members)
    return estimates.estimate_active_drivers(
        write_table(sketches, new_scratch_path(spark, "driver-sketches"))
    )


EXACT_ACTIVE_DRIVERS_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE},
weeks AS (SELECT DISTINCT week_start AS week, group_name FROM group_trips)
SELECT week, group_name, count(*) FILTER (week_start = week),
       count(DISTINCT driver_id) FILTER ({sql.HAS_KNOWN_DRIVER} AND week_start = week),
       count(DISTINCT driver_id) FILTER ({sql.HAS_KNOWN_DRIVER})
FROM weeks JOIN group_trips USING (group_name) WHERE week_start BETWEEN week - 21 AND week
GROUP BY week, group_name
"""


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles per group, separately for assigned and unassigned trips."""
    trips = Tables(spark, data_dir).trips
    members = vehicle_groups(spark, data_dir)
    return estimates.estimate_duration_quantiles(trips, members)


SORTED_DURATIONS_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE}
SELECT group_name, driver_id IS DISTINCT FROM '0', list_sort(list(end_ms - start_ms))
FROM group_trips WHERE end_ms >= start_ms GROUP BY ALL
"""


def approx_heavy_unassigned_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicles with a large share of all unassigned trips (heavy hitters), in bounded memory."""
    return estimates.find_unassigned_heavy_hitters(Tables(spark, data_dir).trips)


UNASSIGNED_PER_VEHICLE_SQL = (
    "SELECT vehicle_id, count(*) FROM fleet_trips WHERE driver_id = '0' GROUP BY ALL"
)


def unassigned_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, deterministic stratified sample of 20 unassigned trips per group and week for manual review."""
    trips = Tables(spark, data_dir).trips
    members = vehicle_groups(spark, data_dir)
    return estimates.draw_audit_sample(trips, members)


SORTED_STRATA_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE}
SELECT week_start, group_name, list_sort(list(DISTINCT struct_pack(start_ms, vehicle_id)))
FROM group_trips WHERE driver_id = '0' GROUP BY ALL
"""
