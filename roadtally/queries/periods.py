"""Queries for requested reporting periods and load history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.localtime import format_iso, to_ms
from roadtally.operators import history
from roadtally.operators.periods import (
    cutoff_timestamp,
    get_loaded_days,
    get_pending_runs,
    resolve_requested_periods,
    with_period_bounds,
)
from roadtally.plans.load_history import migrate_cutoffs
from roadtally.queries import sql_parts as sql
from roadtally.sources.tables import Tables
from roadtally.workspace import new_scratch_path

_BOUNDS_COLUMNS = [
    "first_day",
    "last_day",
    "start_iso",
    "end_iso",
    "start_ms",
    "end_ms",
    "cutoff_ts",
]
_START = sql.to_utc("first_day")
_END = sql.to_utc(sql.end_of_day("last_day"))
_BOUNDS_SQL = f"""
first_day, last_day, {sql.to_iso(_START)} AS start_iso, {sql.to_iso(_END)} AS end_iso,
epoch_ms({_START}) AS start_ms, epoch_ms({_END}) AS end_ms, {sql.end_of_day("last_day")} AS cutoff_ts
"""


def previous_week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's previous-week bounds in the API and target table formats."""
    requested_periods = resolve_requested_periods(Tables(spark, data_dir).report_runs)
    local_end_iso = format_iso(to_ms(F.col("cutoff_ts"))).alias("local_end_iso")
    return with_period_bounds(requested_periods.filter("scheduled")).select(
        "run_id", *_BOUNDS_COLUMNS, local_end_iso
    )


PREVIOUS_WEEK_BOUNDS_SQL = f"""
WITH {sql.REQUESTED_PERIODS_CTE}
SELECT run_id, {_BOUNDS_SQL}, {sql.to_iso("cutoff_ts")} AS local_end_iso FROM requested WHERE scheduled
"""


def date_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backfill run's argument validation status and, if valid, its period bounds."""
    requested_periods = resolve_requested_periods(Tables(spark, data_dir).report_runs)
    return with_period_bounds(requested_periods.filter(~F.col("scheduled"))).select(
        "run_id", "status", *_BOUNDS_COLUMNS
    )


DATE_RANGE_BOUNDS_SQL = f"""
WITH {sql.REQUESTED_PERIODS_CTE} SELECT run_id, status, {_BOUNDS_SQL} FROM requested WHERE NOT scheduled
"""


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requested periods that are not yet loaded, deduplicated by `last_day`."""
    tables = Tables(spark, data_dir)
    pending_runs = get_pending_runs(
        resolve_requested_periods(tables.report_runs),
        get_loaded_days(tables.loaded_rows),
    )
    return pending_runs.withColumn("cutoff_ts", cutoff_timestamp(F.col("last_day")))


PENDING_PERIODS_SQL = sql.PENDING_PERIODS_QUERY


def scan_loaded_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target table's rows by exact cutoff timestamp."""
    return history.count_rows_by_cutoff(Tables(spark, data_dir).loaded_rows)


SCAN_LOADED_PERIODS_SQL = (
    "SELECT cutoff_ts, count(*) AS stored_rows FROM loaded_rows GROUP BY ALL"
)


def load_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every expected week in the load history, flagging missing and duplicate loads."""
    return history.audit_loads(Tables(spark, data_dir).loaded_rows)


LOAD_HISTORY_AUDIT_SQL = """
WITH stored AS (SELECT *, cutoff_ts::DATE AS cutoff_date FROM loaded_rows),
days AS (
    SELECT unnest(generate_series(min(cutoff_date), max(cutoff_date), INTERVAL 1 DAY))::DATE AS cutoff_date
    FROM stored
)
SELECT cutoff_date, count(group_id) AS stored_rows, count(DISTINCT group_id) AS group_count,
       count(DISTINCT loaded_at) AS loads,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows > group_count THEN 'duplicated'
            ELSE 'ok' END AS status
FROM days LEFT JOIN stored USING (cutoff_date)
GROUP BY cutoff_date HAVING stored_rows > 0 OR isodow(cutoff_date) = 7
"""


def cutoff_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load history to a new table, with cutoffs corrected to local time and deduplicated."""
    return migrate_cutoffs(
        Tables(spark, data_dir).loaded_rows, new_scratch_path(spark, "cutoff-repair")
    )


CUTOFF_REPAIR_SQL = f"""
SELECT repaired AS cutoff_ts, group_id, group_name, loaded_at,
       count(*) OVER (PARTITION BY repaired, group_id) - 1 AS rows_removed, repaired <> old AS shifted
FROM (SELECT * RENAME (cutoff_ts AS old), {sql.local("cutoff_ts + INTERVAL 6 HOUR")} AS repaired
      FROM loaded_rows)
QUALIFY row_number() OVER (
    PARTITION BY repaired, group_id ORDER BY loaded_at NULLS LAST, group_name NULLS LAST, old
) = 1
"""
