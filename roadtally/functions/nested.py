"""Expressions that read the nested arrays in vehicle and score rows without exploding them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_tag_field(field: str) -> Column:
    """Return a field of a vehicle's first tag, or null if the array is null, empty or starts with null."""
    return F.get(F.col("tags").getField(field), 0)


def _sum_matching_entries(
    array_col: str,
    type_field: str,
    value_field: str,
    predicate: Callable[[Column], Column],
) -> Column:
    def add_if_matching(acc: Column, entry: Column) -> Column:
        return F.coalesce(
            F.when(predicate(entry[type_field]), acc + entry[value_field]), acc
        )

    zero = F.expr("0L")
    return F.coalesce(F.aggregate(array_col, zero, add_if_matching), zero)


def _make_type_filter(types: Sequence[str]) -> Callable[[Column], Column]:
    return lambda type_col: type_col.isin(*types) if types else F.lit(True)


def behavior_count(*types: str) -> Column:
    """Count a score's events of the given behavior types, or of all types if none are given. Never null."""
    return _sum_matching_entries(
        "behaviors", "behavior_type", "count", _make_type_filter(types)
    )


def other_behavior_count(*types: str) -> Column:
    """Count a score's events whose behavior type is null or not in `types`. Never null."""
    return _sum_matching_entries(
        "behaviors",
        "behavior_type",
        "count",
        lambda type_col: type_col.isNull() | ~type_col.isin(*types),
    )


def speeding_ms(*types: str) -> Column:
    """Sum a score's milliseconds for the given speeding types, or for all types if none are given. Never null."""
    return _sum_matching_entries(
        "speeding", "speeding_type", "duration_milliseconds", _make_type_filter(types)
    )
