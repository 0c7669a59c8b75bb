"""Driver-assignment predicates on a trip's `driver_id`, and the aggregates built on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.rules import Rules


def is_unassigned(rules: Rules, driver_id: Column | str = "driver_id") -> Column:
    """Return whether `driver_id` is the API's sentinel for no signed-in driver. Never null."""
    return F.equal_null(driver_id, F.lit(rules.no_driver_id))


def is_assigned(rules: Rules, driver_id: Column | str = "driver_id") -> Column:
    """Return whether the trip counts as assigned in the published ratio. Never null."""
    assigned = ~is_unassigned(rules, driver_id)
    return assigned if rules.null_is_assigned else assigned & F.isnotnull(driver_id)


def has_known_driver(rules: Rules, col_name: str = "driver_id") -> Column:
    """Return whether the driver ID is not null, empty or the no-driver sentinel."""
    driver_id = F.col(col_name)
    return driver_id.isNotNull() & ~driver_id.isin("", rules.no_driver_id)


def trip_count_aggs(rules: Rules) -> list[Column]:
    """Return aggregates that count trip rows as `assigned_trips` and `total_trips`."""
    return [
        F.count_if(is_assigned(rules)).alias("assigned_trips"),
        F.count("*").alias("total_trips"),
    ]


def trip_count_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up `trip_count_aggs` results to a coarser grain and add `assigned_ratio`."""
    assigned = F.sum("assigned_trips")
    total = F.sum("total_trips")
    return [
        assigned.alias("assigned_trips"),
        total.alias("total_trips"),
        F.try_divide(assigned, total).alias("assigned_ratio"),
    ]
