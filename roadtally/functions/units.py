"""Conversions from API units to reporting units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
METERS_PER_KM = 1_000
REPORTED_DECIMALS = 3


def hours(milliseconds: Column) -> Column:
    """Convert milliseconds to hours, rounded half-up to three decimal places."""
    return F.round(milliseconds / MS_PER_HOUR, REPORTED_DECIMALS)


def meters_to_km(meters: Column) -> Column:
    """Convert whole meters to kilometers. The result has at most three decimal places."""
    return meters / METERS_PER_KM


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`. Return null unless `denominator` is positive."""
    return F.when(denominator > 0, numerator / denominator)
