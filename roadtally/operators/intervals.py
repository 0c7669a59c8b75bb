"""Sweep-line operations on half-open intervals [`start_ms`, `end_ms`), where `end_ms` > `start_ms`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.workspace import materialize


def split_by_day_and_slot(
    intervals: DataFrame, day_column: str, zone: str, slot_ms: int
) -> DataFrame:
    """Split each interval at local day boundaries and into fixed-size time buckets (`slot`).

    Slots can be processed independently, so a hot key is never sorted in a single task.
    """

    def clip_bounds(lower: Column, upper: Column) -> dict[str, Column]:
        return {
            "start_ms": F.greatest("start_ms", lower),
            "end_ms": F.least("end_ms", upper),
        }

    bounds = (F.col("start_ms"), F.col("end_ms") - 1)
    day = F.col(day_column)
    slot = F.col("slot")
    return (
        intervals.withColumn(
            day_column,
            F.explode(F.sequence(*(localtime.local_date(ms, zone) for ms in bounds))),
        )
        .withColumns(
            clip_bounds(
                localtime.day_start_ms(day, zone),
                localtime.day_start_ms(F.date_add(day, 1), zone),
            )
        )
        .withColumn(
            "slot", F.explode(F.sequence(*(F.floor(ms / slot_ms) for ms in bounds)))
        )
        .withColumns(clip_bounds(slot * slot_ms, (slot + 1) * slot_ms))
    )


def _max_previous_end(keys: Sequence[str]) -> Column:
    start_window = Window.partitionBy(*keys).orderBy("start_ms")
    return F.max("end_ms").over(start_window.rowsBetween(Window.unboundedPreceding, -1))


def uncovered_length(keys: Sequence[str]) -> Column:
    """Return the length of an interval not covered by earlier intervals with the same key.

    Summing these lengths gives the length of the union of the intervals.
    """
    return F.greatest(
        F.col("end_ms") - F.greatest("start_ms", _max_previous_end(keys)), F.lit(0)
    )


def gap_before(keys: Sequence[str]) -> Column:
    """Return the time from the latest end of all earlier intervals to this start, or null for the first."""
    return F.col("start_ms") - _max_previous_end(keys)


def _filter_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the intervals that overlap another with the same key. There are usually very few."""
    start_window = Window.partitionBy(*keys).orderBy("start_ms")
    overlaps_previous = F.col("start_ms") < _max_previous_end(keys)
    overlaps_next = F.lead("start_ms").over(start_window) < F.col("end_ms")
    return (
        intervals.withColumn("meets", overlaps_previous | overlaps_next)
        .filter("meets")
        .drop("meets")
    )


def _number_intervals(
    intervals: DataFrame, keys: Sequence[str], owner_column: str
) -> DataFrame:
    """Assign sequence numbers to the intervals in start order.

    `seat` is the interval's sequence number, and `run` numbers each group of consecutive intervals
    with the same owner. `last_seat` and `last_run` are the values of those counters when the
    interval ends. Intervals flagged as `carried` do not increment the counters.
    """
    is_start = F.col("opens")
    is_new_start = F.col("opens") & ~F.col("carried")
    event_ms = F.when(is_start, F.col("start_ms")).otherwise(F.col("end_ms"))
    sweep_window = Window.partitionBy(*keys).orderBy("moment", "opens", owner_column)
    preceding_window = sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_owner = F.last(
        F.when(is_new_start, F.col(owner_column)), ignorenulls=True
    ).over(preceding_window)
    return (
        intervals.withColumn("opens", F.explode(F.lit([True, False])))
        .withColumn("moment", event_ms)
        .withColumn(
            "begins_run", is_new_start & ~previous_owner.eqNullSafe(F.col(owner_column))
        )
        .withColumn("seat", F.count_if(is_new_start).over(sweep_window))
        .withColumn("run", F.count_if("begins_run").over(sweep_window))
        .groupBy(*keys, F.struct(owner_column, "start_ms", "end_ms").alias("interval"))
        .agg(
            F.min("seat").alias("seat"),
            F.max("seat").alias("last_seat"),
            F.min("run").alias("run"),
            F.max("run").alias("last_run"),
        )
    )


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], owner_column: str
) -> DataFrame:
    """Find pairs of distinct, overlapping intervals that share `keys` and differ in `owner_column`.

    Returns `keys` and the structs `earlier` and `later`, each holding owner, start and end. Intervals
    flagged as `carried` began before all others with their key and are not paired with each other.

    An interval overlaps exactly the later intervals that start before it ends, which form a
    contiguous range of sequence numbers (`seat`). Intervals with the same owner are skipped a whole
    `run` at a time. The cost therefore scales with the number of pairs found, whereas a self-join
    would compare every pair within a key.
    """
    numbered_df = materialize(
        _number_intervals(_filter_overlapping(intervals, keys), keys, owner_column)
    )
    runs_df = numbered_df.groupBy(
        *keys, "run", F.col("interval")[owner_column].alias("run_owner")
    ).agg(F.min("seat").alias("run_begins"), F.max("seat").alias("run_ends"))
    later_runs = F.sequence(F.col("run") + 1, "last_run")
    sequence_numbers = F.sequence("run_begins", F.least("run_ends", "last_seat"))
    return (
        numbered_df.filter(F.col("last_run") > F.col("run"))
        .select(*keys, "interval", "last_seat", F.explode(later_runs).alias("run"))
        .join(runs_df, [*keys, "run"])
        .filter(F.col("run_owner") != F.col("interval")[owner_column])
        .select(
            *keys,
            F.col("interval").alias("earlier"),
            F.explode(sequence_numbers).alias("seat")
        )
        .join(
            numbered_df.select(*keys, "seat", F.col("interval").alias("later")),
            [*keys, "seat"],
        )
        .drop("seat")
    )
