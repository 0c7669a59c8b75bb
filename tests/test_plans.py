"""Tests that the report queries produce scalable physical plans."""

import re
from dataclasses import replace
from datetime import date

import pytest

from roadtally import Tables
from roadtally.operators.scores import filter_weekly_scores
from roadtally.queries import activity, assignment, fleet, ingest, scores
from tests.support import plan_of

LAZY_QUERIES = [
    scores.score_events,
    scores.score_matrix,
    scores.group_scores,
    scores.behavior_rates,
    scores.score_decline_streaks,
    scores.tag_weekly_scorecard,
    scores.score_trip_reconciliation,
    fleet.vehicle_coverage_audit,
    assignment.assignment_ratio,
    assignment.assignment_drilldown,
    assignment.assignment_trend,
    assignment.assignment_change_breakdown,
    assignment.trip_correction_audit,
    assignment.assignment_by_hour,
    assignment.assignment_rule_comparison,
    assignment.top_unassigned_vehicles,
    activity.idle_vehicles,
    activity.vehicle_shifts,
    activity.driver_daily_hours,
    activity.unassigned_driver_suggestions,
    ingest.trip_fetch_resume,
    ingest.record_schema_profile,
]


def assert_scalable_plan(df):
    plan = plan_of(df, "formatted")
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan
    )
    assert "Broadcast" not in plan
    assert plan.count("fleet_trips.parquet") <= 1


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_query_scans_trips_at_most_once_and_avoids_unscalable_operators(
    spark, sample_tables, query
):
    assert_scalable_plan(query(spark, sample_tables))


def test_score_period_is_parsed_once_across_filters(spark, sample_tables):
    plan = plan_of(
        filter_weekly_scores(Tables(spark, sample_tables).scores), "formatted"
    )
    assert plan.count("try_cast(start_time") == plan.count("try_cast(end_time") == 1
