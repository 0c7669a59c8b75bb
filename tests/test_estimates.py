"""Compare approximate aggregations with exact results computed from the same rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadtally import Tables
from roadtally.operators.estimates import (
    estimate_active_drivers,
    draw_audit_sample,
    driver_sketches,
    find_unassigned_heavy_hitters,
)
from roadtally.queries import estimates
from roadtally.queries.fleet import vehicle_groups
from tests.support import fetch, ms, collect_sorted_rows, table


def test_driver_counts_are_within_five_percent(spark, any_tables):
    exact = sorted(fetch(any_tables, estimates.EXACT_ACTIVE_DRIVERS_SQL))
    rows = collect_sorted_rows(estimates.approx_active_drivers(spark, any_tables))

    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(rows, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_driver_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    trips_df = spark.range(500_000).select(
        F.lit("1").alias("vehicle_id"),
        F.lit(ms("2024-01-08")).alias("start_ms"),
        F.concat(F.lit("person "), "id").alias("driver_id"),
    )
    sketches_df = driver_sketches(
        trips_df, table("vehicle_id STRING, group_name STRING", [("1", "EC-01")])
    )
    assert len(sketches_df.first().sketch) < 17_000
    assert estimate_active_drivers(sketches_df).first().drivers == pytest.approx(
        500_000, rel=0.03
    )


def test_quantiles_are_observed_durations_within_rank_error(spark, any_tables):
    exact = {
        row[:2]: row[2] for row in fetch(any_tables, estimates.SORTED_DURATIONS_SQL)
    }
    rows = collect_sorted_rows(
        estimates.approx_trip_duration_quantiles(spark, any_tables)
    )

    assert [row[:3] for row in rows] == sorted(
        (*key, len(values)) for key, values in exact.items()
    )
    for group, assigned, trip_count, *values in rows:
        durations = exact[group, assigned]
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in durations
            assert bisect_left(durations, value) / trip_count <= quantile + 0.005
            assert bisect_right(durations, value) / trip_count >= quantile - 0.005


def assert_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    reported_ids = {vehicle_id for vehicle_id, _, _ in rows}
    assert {
        vehicle_id
        for vehicle_id, count in exact_counts.items()
        if count >= 0.005 * total
    } <= reported_ids
    for vehicle_id, estimate, total_unassigned in rows:
        assert exact_counts[vehicle_id] >= 0.003 * total
        assert abs(estimate - exact_counts[vehicle_id]) <= 0.001 * total
        assert total_unassigned == total


def test_finds_heavy_hitters(spark, any_tables):
    exact_counts = dict(fetch(any_tables, estimates.UNASSIGNED_PER_VEHICLE_SQL))
    assert_heavy_hitters(
        collect_sorted_rows(
            estimates.approx_heavy_unassigned_vehicles(spark, any_tables)
        ),
        exact_counts,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    vehicle = (
        F.when(bucket < 333, "hot")
        .when(bucket < 338, "just in")
        .when(bucket < 340, "just out")
    )
    trips_df = spark.range(300_000).select(
        vehicle.otherwise(F.col("id").cast("string")).alias("vehicle_id"),
        F.lit("0").alias("driver_id"),
    )
    assert_heavy_hitters(
        collect_sorted_rows(find_unassigned_heavy_hitters(trips_df)),
        Counter(trips_df.toArrow()[0].to_pylist()),
    )


def test_audit_sample_has_expected_stratum_sizes_and_is_unbiased(spark, any_tables):
    strata = {
        (week, group): [tuple(member.values()) for member in members]
        for week, group, members in fetch(any_tables, estimates.SORTED_STRATA_SQL)
    }
    rows = collect_sorted_rows(estimates.unassigned_audit_sample(spark, any_tables))

    assert len(set(rows)) == len(rows)
    assert Counter(row[2:] for row in rows) == {
        (*key, len(members)): min(20, len(members)) for key, members in strata.items()
    }
    ranks = [
        (strata[week, group].index((start, v)) + 0.5) / size
        for v, start, week, group, size in rows
    ]
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, awkward_tables
):
    trips_df = Tables(spark, awkward_tables).trips
    members_df = vehicle_groups(spark, awkward_tables)
    sample = collect_sorted_rows(draw_audit_sample(trips_df, members_df, size=3))
    assert (
        collect_sorted_rows(
            draw_audit_sample(
                trips_df.union(trips_df).repartition(5), members_df, size=3
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(draw_audit_sample(trips_df, members_df, size=3, seed=1))
        != sample
    )
