from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadtally import Tables, schemas
from roadtally.functions.units import hours
from roadtally.operators.scores import (
    MEASURE_COLUMNS,
    SCORE_KEY,
    resolve_event_column_names,
    flatten_events,
    pivot_events,
)
from roadtally.queries.scores import score_matrix_discovered
from roadtally.sinks.parquet import write_table
from tests.small_fleet import SCORES
from tests.support import collect_sorted_rows, table


def test_hours_rounds_half_up(spark):
    ties_df = spark.range(20_000).select(
        "id", hours(F.col("id") * 3600 + 1800).alias("hours")
    )
    assert ties_df.filter(F.col("hours") != (F.col("id") + 1) / 1000).isEmpty()


def test_flatten_events_preserves_repeated_events_and_scores_without_behaviors():
    events_df = flatten_events(table(schemas.SCORES, SCORES)).filter(
        "tag_id IN ('1', '3', '5')"
    )
    assert collect_sorted_rows(
        events_df, "tag_id", "event", "event_count", "duration_hours"
    ) == [
        ("1", "harshBrake", 1, None),
        ("1", "harshBrake", 2, None),
        ("1", "harshTurn", 4, None),
        ("1", "maxSpeed", None, 0.25),
        ("3", None, None, None),
        ("5", "maxSpeed", None, 0.001),
        ("5", None, None, None),
    ]


def test_pivot_uses_fill_value_for_missing_events():
    matrix_df = pivot_events(table(schemas.SCORES, SCORES), fill=0)
    assert collect_sorted_rows(matrix_df, "tag_id", "harshAccel") == [
        ("1", 0),
        ("2", 0),
        ("4", 1),
        ("5", 0),
    ]


def test_colliding_event_column_names_get_numeric_suffix():
    columns = resolve_event_column_names(
        ["brake", "Brake", "brake_2", "TAG_ID", ""], reserved=["tag_id"]
    )
    assert list(columns.values()) == ["brake", "Brake_2", "brake_2_2", "TAG_ID_2", "_2"]


def test_dynamic_pivot_matches_reference_implementation(spark, any_tables, folder):
    expected = defaultdict(lambda: defaultdict(int))
    for *key, _, _, _, behaviors, speeding in Tables(
        spark, any_tables
    ).scores.collect():
        for entry in filter(None, behaviors or []):
            if entry["behavior_type"] is not None:
                expected[tuple(key)][entry["behavior_type"]] += entry["count"] or 0
        if any(
            entry and entry["speeding_type"] == "maxSpeed" for entry in speeding or []
        ):
            expected[tuple(key)]["maxSpeed"] += 0

    matrix_df = write_table(
        score_matrix_discovered(spark, any_tables), f"{folder}/matrix"
    )
    event_columns = matrix_df.columns[len(SCORE_KEY + MEASURE_COLUMNS) :]
    assert "harshBrake" in event_columns and "HarshBrake_2" in event_columns
    rows = matrix_df.collect()
    assert len(rows) == len(expected)
    for row in rows:
        event_counts = {
            name.removesuffix("_2"): row[name]
            for name in event_columns
            if row[name] is not None
        }
        assert event_counts == expected[row[: len(SCORE_KEY)]]


def test_dynamic_pivot_raises_when_events_exceed_pivot_max_values(configure):
    configure("spark.sql.pivotMaxValues", "3")
    with pytest.raises(ValueError, match="too many"):
        pivot_events(table(schemas.SCORES, SCORES), discover=True)
