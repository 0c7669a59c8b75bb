"""Detect weeks in which a tag's events or speeding deviate from its baseline.

A signal is either a behavior count, normalized by distance, or the minutes of one speeding type,
normalized by driving time. Every type in the data is a signal. The baseline rate is a median and the
residual scale is a quantile, so both are robust to spikes of any size. Each window partition holds one
row per week for one tag and signal, so its size is bounded by the number of weeks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.units import MS_PER_MINUTE
from roadtally.operators.scores import filter_weekly_scores
from roadtally.operators.skew import lookup_join
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.workspace import materialize

# The scale is based on the largest absolute residual after trimming this fraction of weeks (at least two).
# A median would flag every occurrence of an intermittent signal as an anomaly.
_ODD_SHARE, _MIN_ODD_WEEKS = 0.15, 2
# The absolute value of a standard normal variable exceeds this with probability `_ODD_SHARE`.
_NORMAL_DISPERSION = 1.44
_METERS = "drive_distance_meters"
_DRIVE_MS = "drive_time_milliseconds"


def _extract_signal_lists(weekly_scores: DataFrame) -> DataFrame:
    """Return the (signal, amount) `entries` and their `exposure` for each tag, week and `list`."""

    def build_signal_list(name: str, entries: Column, exposure_col: str) -> Column:
        typed_entries = entries.cast("ARRAY<STRUCT<signal: STRING, amount: DOUBLE>>")
        return F.struct(
            F.lit(name).alias("list"),
            typed_entries.alias("entries"),
            F.col(exposure_col).alias("exposure"),
        )

    def to_speeding_minutes(entry: Column) -> Column:
        signal = F.concat(entry.speeding_type, F.lit(" speeding minutes"))
        return F.struct(signal, entry.duration_milliseconds / MS_PER_MINUTE)

    signal_lists = F.array(
        build_signal_list("behaviors", F.col("behaviors"), _METERS),
        build_signal_list(
            "speeding", F.transform("speeding", to_speeding_minutes), _DRIVE_MS
        ),
    )
    return weekly_scores.select(
        "tag_id", "week_start", F.inline(signal_lists)
    ).distinct()


def _build_observations(signal_lists: DataFrame) -> DataFrame:
    """Return the `observed` amount in each of a tag's weeks for every signal that the tag has ever had.

    A null list is treated as missing data and an empty list as zero. Weeks in which no tag has a signal
    are excluded for that signal: the service starts and stops reporting behaviors, and that is not an
    anomaly of any individual tag.
    """
    series = materialize(
        signal_lists.select("tag_id", "list", "week_start", F.inline("entries"))
        .filter(F.isnotnull("signal") & (F.col("amount") > 0))
        .groupBy("tag_id", "list", "signal", "week_start")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("tag_id", "list", "signal")
        .agg(
            F.sort_array(F.collect_list(F.struct("week_start", "amount"))).alias(
                "amounts"
            )
        )
    )
    signal_weeks = series.select(
        "signal", F.explode("amounts.week_start").alias("week")
    )
    reported_weeks = signal_weeks.groupBy("signal").agg(
        F.collect_set("week").alias("reported")
    )
    amount = F.try_element_at(F.map_from_entries("amounts"), F.col("week_start"))
    return (
        lookup_join(series, reported_weeks, "signal")
        .join(signal_lists.dropna(subset="entries").drop("entries"), ["tag_id", "list"])
        .filter(F.array_contains("reported", F.col("week_start")))
        .select(
            "tag_id",
            "list",
            "signal",
            "week_start",
            "exposure",
            F.coalesce(amount, F.lit(0.0)).alias("observed"),
        )
    )


def _find_top_deviations(observations: DataFrame, min_weeks: int) -> DataFrame:
    """Return the signal with the largest absolute standardized residual per tag and week, as `top`.

    The Anscombe transform gives Poisson noise a standard deviation of about 1 regardless of the mean.
    """
    signal_window = Window.partitionBy("tag_id", "list", "signal")
    observed = F.col("observed")
    expected = F.col("expected")
    residual = F.col("gap")
    abs_residuals_desc = F.sort_array(
        F.collect_list(F.abs(residual)).over(signal_window), asc=False
    )
    trim_count = F.greatest(
        (F.col("other_weeks") * _ODD_SHARE).cast("int"), F.lit(_MIN_ODD_WEEKS)
    )
    scale = F.greatest(
        F.get(abs_residuals_desc, trim_count) / _NORMAL_DISPERSION, F.lit(1.0)
    )
    deviation_struct = F.struct(
        F.abs("deviation").alias("size"), "signal", observed, expected, "deviation"
    )
    return (
        observations.withColumn("other_weeks", F.count("*").over(signal_window) - 1)
        .withColumn(
            "expected",
            F.median(observed / F.col("exposure")).over(signal_window)
            * F.col("exposure"),
        )
        .filter(F.col("other_weeks") >= max(min_weeks, 1))
        .withColumn("gap", 2 * (F.sqrt(observed + 3 / 8) - F.sqrt(expected + 3 / 8)))
        .withColumn("deviation", residual / scale)
        .groupBy("tag_id", "week_start")
        .agg(F.max(deviation_struct).alias("top"))
    )


def detect_weekly_anomalies(
    scores: DataFrame,
    threshold: float = 4.5,
    min_weeks: int = 4,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each tag and week with driving, return the signal furthest from its baseline and an anomaly flag.

    `deviation` is negative for a decrease. The signal and its statistics are null if there are fewer than
    `min_weeks` other weeks or the tag never has any signal.
    """
    has_driving = (F.col(_METERS) > 0) & (F.col(_DRIVE_MS) > 0)
    signal_lists = materialize(
        _extract_signal_lists(filter_weekly_scores(scores.filter(has_driving), rules))
    )
    return (
        signal_lists.select("tag_id", "week_start")
        .distinct()
        .join(
            _find_top_deviations(_build_observations(signal_lists), min_weeks),
            ["tag_id", "week_start"],
            "left",
        )
        .withColumn("is_anomaly", (F.col("top.size") >= threshold).eqNullSafe(True))
        .select("tag_id", "week_start", "top.*", "is_anomaly")
        .drop("size")
    )
