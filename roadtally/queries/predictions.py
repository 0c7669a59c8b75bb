"""Model queries that train on earlier data and predict on a later holdout set.

The SQL after each query defines its expected rows and, where applicable, the baseline to beat.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.models import anomalies, forecast, unassigned, usage
from roadtally.models.scoring import ScoreModel
from roadtally.operators.periods import Period
from roadtally.queries import sql_parts as sql
from roadtally.queries.fleet import vehicle_groups
from roadtally.queries.reports import HISTORY
from roadtally.sources.tables import Tables


def unassigned_trip_model(
    spark: SparkSession, data_dir: str, split_day: date = date(2022, 12, 19)
) -> DataFrame:
    """Predict the probability that each trip on or after `split_day` has no assigned driver."""
    return unassigned.predict_unassigned(Tables(spark, data_dir).trips, split_day)


HELD_OUT_TRIPS_SQL = f"""
WITH {sql.DATED_TRIPS_CTE}
SELECT vehicle_id, start_ms, bool_or(driver_id IS NOT DISTINCT FROM '0') AS unassigned
FROM dated WHERE trip_date >= '2022-12-19' GROUP BY ALL
"""


def tag_score_model(
    spark: SparkSession, data_dir: str, split_day: date = date(2022, 12, 20)
) -> DataFrame:
    """Predict scores for periods that have a null score or end on or after `split_day`."""
    scores = Tables(spark, data_dir).scores
    is_training_row = F.isnotnull("tag_score") & (
        F.col("end_time") < split_day.isoformat()
    )
    return ScoreModel.fit(scores.filter(is_training_row)).predict(
        scores.filter(~is_training_row)
    )


HELD_OUT_SCORES_SQL = """
WITH used AS (
    SELECT DISTINCT *, tag_score IS NOT NULL AND end_time < '2022-12-20' AS learned
    FROM tag_scores WHERE drive_time_milliseconds > 0 AND drive_distance_meters > 0
)
SELECT tag_id, score_type, start_time, end_time, tag_score,
       (SELECT avg(tag_score) FROM used WHERE learned) AS baseline
FROM used WHERE NOT learned
"""


def vehicle_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign vehicles to four clusters by trip duration, trips per day and share of night trips."""
    return usage.cluster_profiles(
        usage.build_usage_profiles(Tables(spark, data_dir).trips)
    )


USAGE_PROFILES_SQL = f"""
WITH {sql.DATED_TRIPS_CTE}
SELECT vehicle_id, avg(end_ms - start_ms) / 60000 AS mean_minutes,
       count(*) / count(DISTINCT trip_date) AS trips_per_day,
       avg((hour(local_start) NOT BETWEEN 5 AND 19)::INT) AS night_share
FROM dated WHERE end_ms - start_ms BETWEEN 1 AND 86400000 GROUP BY ALL
"""


def group_trip_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known_day: date = date(2023, 1, 1),
    span: Period = HISTORY,
) -> DataFrame:
    """Return forecast and actual trip counts per group for each day in `span` after `last_known_day`."""
    daily_counts = forecast.daily_trips(
        Tables(spark, data_dir).trips, vehicle_groups(spark, data_dir), span
    )
    return forecast.forecast_daily_trips(
        daily_counts, Period(span.first_day, last_known_day)
    )


HELD_OUT_DAYS_SQL = f"""
WITH {sql.GROUP_TRIPS_CTE},
days AS (
    SELECT group_name, DATE '2023-01-02' + unnest(range(14))::INT AS trip_date, count(*) / 119 AS baseline
    FROM group_trips t WHERE t.trip_date BETWEEN '2022-09-05' AND '2023-01-01' GROUP BY group_name
)
SELECT group_name, trip_date, count(start_ms) AS actual_trips, baseline
FROM days LEFT JOIN group_trips USING (group_name, trip_date) GROUP BY ALL
"""


def safety_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event or speeding type that deviates most from each tag's baseline, per week."""
    return anomalies.detect_weekly_anomalies(Tables(spark, data_dir).scores)


WEEKS_DRIVEN_SQL = f"""
WITH {sql.WEEKLY_SCORES_CTE}
SELECT tag_id, week_start FROM weekly WHERE drive_time_milliseconds > 0 AND drive_distance_meters > 0
"""
