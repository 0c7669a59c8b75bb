"""Tests for the models, evaluated on held-out data."""

import math
import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally import Period, Tables, schemas
from roadtally.models import usage
from roadtally.models.anomalies import detect_weekly_anomalies
from roadtally.models.forecast import forecast_daily_trips
from roadtally.models.scoring import ScoreModel
from roadtally.models.unassigned import predict_unassigned
from roadtally.queries import predictions
from tests.support import (
    DAY,
    HOUR,
    assert_same_rows,
    period_bounds_iso,
    ms,
    collect_sorted_rows,
    run_sql,
    table,
    arrow_to_tuples,
)

SPLIT_DAY = date(2022, 12, 19)
WEEKS = Period(date(2024, 1, 1), date(2024, 4, 21)).weeks()


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward"])
def tables(request):
    """Return each dataset's path. Both scale factors are used, as fitting may fail at only one."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def learnable(tables, awkward_tables):
    """Return False for the edge-case tables, which are pure noise and only support shape checks."""
    return tables != awkward_tables


def assert_matches_sql(result, tables, statement):
    """Assert that shared columns match the SQL, then return the result in pandas with SQL-only columns added."""
    actual = result.toArrow()
    expected = run_sql(tables, statement)
    shared_columns = [name for name in expected.column_names if name in result.columns]
    assert_same_rows(
        arrow_to_tuples(actual.select(shared_columns)),
        arrow_to_tuples(expected.select(shared_columns)),
    )
    sort_keys = [(name, "ascending") for name in shared_columns]
    sql_only_pdf = expected.sort_by(sort_keys).to_pandas().drop(columns=shared_columns)
    return actual.sort_by(sort_keys).to_pandas().join(sql_only_pdf)


def test_unassigned_model_meets_auc_and_calibration_thresholds(
    spark, tables, learnable
):
    result_df = predictions.unassigned_trip_model(spark, tables)
    scored_pdf = assert_matches_sql(result_df, tables, predictions.HELD_OUT_TRIPS_SQL)

    assert scored_pdf.probability.between(0, 1).all()
    if learnable:
        positives = scored_pdf.unassigned.sum()
        negatives = (~scored_pdf.unassigned).sum()
        rank_sum = scored_pdf.probability.rank()[scored_pdf.unassigned].sum()
        assert (rank_sum - positives * (positives + 1) / 2) / (
            positives * negatives
        ) >= 0.7
        assert scored_pdf.probability.mean() == pytest.approx(
            scored_pdf.unassigned.mean(), abs=0.04
        )


def test_predictions_ignore_held_out_driver_ids_and_duplicate_trips(
    spark, awkward_tables
):
    trips_df = Tables(spark, awkward_tables).trips
    is_training = F.col("start_ms") < ms(str(SPLIT_DAY))
    masked_df = trips_df.where(~is_training).withColumn("driver_id", F.lit("0"))
    columns = ["vehicle_id", "start_ms", "probability"]
    assert_same_rows(
        collect_sorted_rows(
            predict_unassigned(
                trips_df.where(is_training).union(masked_df).union(masked_df), SPLIT_DAY
            ),
            *columns,
        ),
        collect_sorted_rows(predict_unassigned(trips_df, SPLIT_DAY), *columns),
    )


def test_probability_is_low_without_unassigned_training_trips():
    trips_df = table(
        schemas.TRIPS,
        [("1", ms(str(SPLIT_DAY)) - n * DAY, None, "7") for n in range(9)],
    )
    assert collect_sorted_rows(
        predict_unassigned(trips_df, SPLIT_DAY), "probability"
    ) == [(pytest.approx(0.1),)]


def test_score_model_outperforms_mean_baseline(spark, tables, learnable):
    result_df = predictions.tag_score_model(spark, tables)
    scored_pdf = assert_matches_sql(result_df, tables, predictions.HELD_OUT_SCORES_SQL)

    assert scored_pdf.predicted_score.between(0, 100).all()
    if learnable:
        mae = (scored_pdf.predicted_score - scored_pdf.tag_score).abs().mean()
        assert mae <= 0.25 * (scored_pdf.baseline - scored_pdf.tag_score).abs().mean()


def test_score_model_recovers_known_coefficient():
    rows = [
        (
            str(n),
            "vehicle",
            "",
            "",
            round(100 * math.exp(-0.02 * n)),
            HOUR,
            10**6,
            [("swerve", n)],
        )
        for n in range(40)
    ]
    model = ScoreModel.fit(table(schemas.SCORES, rows))
    assert model.weights.weights["swerve per 1,000 km"] == pytest.approx(
        -0.02, rel=0.02
    )


def test_score_model_fits_weight_for_rarest_of_forty_behaviors():
    rng, rows = np.random.default_rng(0), []
    for n in range(400):
        counts = {
            f"type {behavior}": int(rng.integers(0, 3)) for behavior in range(39)
        } | ({"rare": 5} if n % 40 == 0 else {})
        penalty = sum(
            count * (0.08 if behavior == "rare" else 0.01)
            for behavior, count in counts.items()
        )
        rows.append(
            (
                str(n),
                "vehicle",
                "",
                "",
                round(100 * math.exp(-penalty)),
                HOUR,
                10**6,
                list(counts.items()),
            )
        )
    weights = ScoreModel.fit(table(schemas.SCORES, rows)).weights.weights
    assert len(weights) == 40 and weights["rare per 1,000 km"] == pytest.approx(
        -0.08, rel=0.03
    )


def test_clustering_converges_with_low_inertia(spark, tables):
    result_df = predictions.vehicle_usage_clusters(spark, tables)
    clustered_pdf = assert_matches_sql(
        result_df, tables, predictions.USAGE_PROFILES_SQL
    )

    points, labels = (
        clustered_pdf[list(usage.FEATURES)].to_numpy(),
        clustered_pdf.cluster.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centers = np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)])
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("minutes", [[0.1, 0.1, 0.1], [5.0, 5.0, 9.0]])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(minutes):
    schema = ", ".join(f"{name} DOUBLE" for name in usage.FEATURES)
    clustered_df = usage.cluster_profiles(
        table(schema, [(value, 1.0, 0.0) for value in minutes])
    )
    assert len(set(collect_sorted_rows(clustered_df, "cluster"))) == len(set(minutes))


def test_forecast_outperforms_group_mean_baseline(spark, tables, learnable):
    result_df = predictions.group_trip_forecast(spark, tables)
    forecast_pdf = assert_matches_sql(result_df, tables, predictions.HELD_OUT_DAYS_SQL)

    assert (forecast_pdf.forecast_trips >= 0).all()
    if learnable:
        total_abs_error = (
            (forecast_pdf.forecast_trips - forecast_pdf.actual_trips).abs().sum()
        )
        assert (
            total_abs_error
            <= 0.8 * (forecast_pdf.baseline - forecast_pdf.actual_trips).abs().sum()
        )


def test_forecast_captures_weekly_seasonality_without_data_leakage():
    days = [date.fromordinal(WEEKS[0].first_day.toordinal() + n) for n in range(35)]
    training_period = Period(days[0], days[27])
    trips_by_weekday = [10, 10, 10, 10, 20, 5, 0]
    rows = [
        (
            "EC-01",
            day,
            trips_by_weekday[day.weekday()] if day in training_period else 999,
        )
        for day in days
    ]
    rows += [("EC-02", day, 0 if day in training_period else 999) for day in days]

    daily_df = table("group_name STRING, trip_date DATE, actual_trips BIGINT", rows)
    forecast = collect_sorted_rows(
        forecast_daily_trips(daily_df, training_period), "trip_date", "forecast_trips"
    )
    assert [trips for _, trips in forecast] == pytest.approx(trips_by_weekday)


def test_detects_injected_anomalies_without_false_positives():
    rng = np.random.default_rng(0)
    injected_anomalies = {
        ("3", 5): ("brake", 4),
        ("7", 9): ("brake", 0.1),
        ("9", 2): ("heavy speeding minutes", 8),
    }
    rows = []
    for tag_id in map(str, range(20)):
        base_rate = rng.uniform(0.03, 0.1)
        for week_index, week in enumerate(WEEKS):
            km = int(rng.integers(2_000, 6_000))
            factors = dict([injected_anomalies.get((tag_id, week_index), (None, 1))])
            behaviors = [
                ("brake", int(rng.poisson(base_rate * km * factors.get("brake", 1))))
            ]
            # The API starts reporting a new behavior for all tags in the last two weeks.
            behaviors += (
                [("phone", int(rng.poisson(base_rate * km)))]
                if week_index >= 14
                else []
            )
            heavy_speeding_minutes = rng.poisson(
                km / 100 * factors.get("heavy speeding minutes", 1)
            )
            measures = (
                km * 60_000,
                km * 1000,
                behaviors,
                [("heavy", int(heavy_speeding_minutes) * 60_000)],
            )
            rows.append((tag_id, "vehicle", *period_bounds_iso(week), 80, *measures))

    anomalies_df = detect_weekly_anomalies(table(schemas.SCORES, rows)).where(
        "is_anomaly"
    )
    assert collect_sorted_rows(
        anomalies_df.select("tag_id", "week_start", "signal", F.col("deviation") > 0)
    ) == [
        (tag_id, WEEKS[week_index].first_day, signal, factor > 1)
        for (tag_id, week_index), (signal, factor) in injected_anomalies.items()
    ]


def test_attributes_spikes_of_any_size_to_correct_signal_among_forty_behaviors():
    spikes = {
        "a": (5, 50),
        "b": (5, 5_000),
        "c": (5, 500_000),
        "d": (0, 100),
        "e": (5, 5),
    }
    rows = []
    for tag_id, (baseline_count, spike_count) in spikes.items():
        for week in WEEKS:
            rare_count = spike_count if week == WEEKS[6] else baseline_count
            behaviors = [(f"type {behavior}", 20) for behavior in range(39)] + [
                ("rare", rare_count)
            ] * (rare_count > 0)
            rows.append(
                (
                    tag_id,
                    "vehicle",
                    *period_bounds_iso(week),
                    80,
                    HOUR,
                    10**6,
                    behaviors,
                    [],
                )
            )

    anomalies_df = detect_weekly_anomalies(table(schemas.SCORES, rows)).where(
        "is_anomaly"
    )
    assert collect_sorted_rows(
        anomalies_df, "tag_id", "week_start", "signal", "observed"
    ) == [(tag_id, WEEKS[6].first_day, "rare", spikes[tag_id][1]) for tag_id in "abcd"]


def test_each_active_week_is_scored_once_with_low_anomaly_rate(
    spark, tables, learnable
):
    result_df = predictions.safety_anomaly_detection(spark, tables)
    scored_pdf = assert_matches_sql(result_df, tables, predictions.WEEKS_DRIVEN_SQL)
    if learnable:
        assert 0 < scored_pdf.is_anomaly.mean() < 0.05


@pytest.mark.parametrize(
    "query",
    [
        predictions.unassigned_trip_model,
        predictions.tag_score_model,
        predictions.vehicle_usage_clusters,
        predictions.group_trip_forecast,
        predictions.safety_anomaly_detection,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
