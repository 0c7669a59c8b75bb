"""Approximate aggregates from mergeable, bounded-size sketches, and deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.assignment import has_known_driver, is_assigned, is_unassigned
from roadtally.operators.skew import lookup_join, top_n_per_group
from roadtally.operators.trips import TRIP_KEY, filter_trips_with_start, with_week_start
from roadtally.rules import DEFAULT_RULES, Rules

# 2**14 registers: 16 KB per sketch at most, with a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# The error in a vehicle's count is at most 3.5 / _MAX_TRACKED_VEHICLES of the total row count.
_MAX_TRACKED_VEHICLES = 10_000

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_STRATUM_COLUMNS = ["week_start", "group_name"]


def _select_group_names(members: DataFrame) -> DataFrame:
    return members.select("vehicle_id", "group_name")


def driver_sketches(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of known drivers per week and group name."""
    driver_id = F.when(has_known_driver(rules), F.col("driver_id")).alias("driver_id")
    trip_drivers = with_week_start(trips, rules).select(
        "vehicle_id", "week_start", driver_id
    )
    return (
        lookup_join(trip_drivers, _select_group_names(members), "vehicle_id")
        .groupBy(*_STRATUM_COLUMNS)
        .agg(
            F.count("*").alias("total_trips"),
            F.hll_sketch_agg("driver_id", _HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_active_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct drivers per week and per trailing four weeks from the output of `driver_sketches`."""
    is_current_week = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit([0, 1, 2, 3])))
        .groupBy(
            F.date_add("week_start", 7 * F.col("age")).alias("week_start"), "group_name"
        )
        .agg(
            F.max(F.when(is_current_week, F.col("total_trips"))).alias("total_trips"),
            F.max(F.when(is_current_week, F.hll_sketch_estimate("sketch"))).alias(
                "drivers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "drivers_four_weeks"
            ),
        )
        .dropna(subset="total_trips")
    )


def estimate_duration_quantiles(
    trips: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trip duration per group and assignment status."""
    durations = trips.filter(F.col("end_ms") >= F.col("start_ms")).select(
        "vehicle_id",
        is_assigned(rules).alias("assigned"),
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
    )
    quantiles = F.percentile_approx(
        "duration_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup_join(durations, _select_group_names(members), "vehicle_id")
        .groupBy("group_name", "assigned")
        .agg(
            F.count("*").alias("trips"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_unassigned_heavy_hitters(
    trips: DataFrame, min_share: float = 0.004, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the vehicles estimated to account for at least `min_share` of all unassigned trip rows.

    Each task keeps a frequent-items sketch, and only the sketches are shuffled.
    """
    k = int(1 / min_share) + 1
    top_k = F.expr(f"approx_top_k(vehicle_id, {k}, {max(k, _MAX_TRACKED_VEHICLES)})")
    return (
        trips.filter(is_unassigned(rules))
        .agg(top_k.alias("top"), F.count("*").alias("all_unassigned"))
        .select(
            F.inline("top").alias("vehicle_id", "unassigned_estimate"), "all_unassigned"
        )
        .filter(F.col("unassigned_estimate") >= min_share * F.col("all_unassigned"))
    )


def draw_audit_sample(
    trips: DataFrame,
    members: DataFrame,
    size: int = 20,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a stratified sample of up to `size` unassigned trips, uniformly within each week and group name.

    The trips with the lowest key hashes are selected, so the sample depends on the seed but not on
    row order, partitioning or duplicate records.
    """
    unassigned_keys = (
        filter_trips_with_start(trips).filter(is_unassigned(rules)).select(*TRIP_KEY)
    )
    member_trips = lookup_join(
        unassigned_keys, _select_group_names(members), "vehicle_id"
    )
    eligible_trips = with_week_start(member_trips.distinct(), rules)
    stratum_sizes = eligible_trips.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("population")
    )
    sample = top_n_per_group(
        eligible_trips,
        _STRATUM_COLUMNS,
        [F.xxhash64(F.lit(seed), *TRIP_KEY), *TRIP_KEY],
        size,
    )
    return sample.join(stratum_sizes, _STRATUM_COLUMNS).select(
        *TRIP_KEY, *_STRATUM_COLUMNS, "population"
    )
