"""Test jobs whose tasks fail mid-execution and are retried, as happens on executor loss."""

import uuid
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from roadtally.sinks.versioned import VersionedTable
from roadtally.workspace import materialize_with_metrics, run_concurrently
from tests.support import collect_sorted_rows, table


def fail_first_task_attempt(df):
    """Wrap `df` so that each task's first attempt fails after emitting its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    materialized_df, metrics = materialize_with_metrics(
        fail_first_task_attempt(spark.range(30_000)), rows=F.count("*")
    )
    assert (
        materialized_df.count()
        == materialized_df.distinct().count()
        == metrics["rows"]
        == 30_000
    )


def test_upsert_applies_each_row_once_when_tasks_are_retried(spark, folder):
    target = VersionedTable(spark, folder, "id BIGINT")
    target.replace(spark.range(10))
    assert target.upsert(fail_first_task_attempt(spark.range(5, 15)), ["id"]) == 10
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(spark.range(15))


def test_run_concurrently_overlaps_steps_and_waits_for_all_before_raising(spark):
    start_barrier = Barrier(2, timeout=60)
    row_counts = []

    def fail_step():
        start_barrier.wait()
        raise OSError("disk full")

    def count_rows():
        start_barrier.wait()
        row_counts.append(spark.range(5).count())

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, fail_step, count_rows)
    assert row_counts == [5]
