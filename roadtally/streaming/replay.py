"""Backfill streaming jobs by replaying historical data."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadtally.sinks.folders import Folder
from roadtally.sinks.parquet import build_parquet_writer
from roadtally.streaming.files import ParquetFileSource, run_available_now
from roadtally.workspace import run_concurrently

# Each replay batch comes from few input partitions. Small row groups let many tasks read its files in parallel.
_ROW_GROUP_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class ReplaySource:
    """Historical rows to replay into a file source. `arrival` must be a non-null number or timestamp."""

    rows: DataFrame
    arrival: Column
    inbox: ParquetFileSource


def _stage_replay_batches(feed: ReplaySource, waves: int, path: str) -> None:
    """Stage the rows as `waves` batches of similar size, split by arrival time. Ties stay in the same batch."""
    quantiles = [(batch_index + 1) / waves for batch_index in range(waves)]
    # Collect the bounds as strings, since a Python datetime would be sent back to Spark with a time zone.
    [upper_bounds] = feed.rows.agg(
        F.percentile_approx(feed.arrival, quantiles, 100).cast("array<string>")
    ).first()
    batch_index = sum(
        ((feed.arrival > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        F.lit(0),
    )
    writer = build_parquet_writer(feed.rows.withColumn("wave", batch_index)).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.partitionBy("wave").parquet(path)


def replay(
    sources: Sequence[ReplaySource], *writers: DataStreamWriter, waves: int = 3
) -> None:
    """Replay historical data through streaming queries in arrival order, split into `waves` batches.

    The queries stop after each batch and resume from their checkpoints for the next, as they do
    when a scheduler runs them. Use this for the initial backfill of a streaming table.
    """
    with ExitStack() as stack:
        input_dirs = [
            Folder(source.inbox.spark, source.inbox.path) for source in sources
        ]
        staging_dirs = [
            stack.enter_context(input_dir.staging()) for input_dir in input_dirs
        ]
        steps = [
            partial(_stage_replay_batches, source, waves, staging_dir.path)
            for source, staging_dir in zip(sources, staging_dirs)
        ]
        run_concurrently(input_dirs[0].spark, *steps)
        for batch_index in range(waves):
            for input_dir, staging_dir in zip(input_dirs, staging_dirs):
                if staging_dir.has(f"wave={batch_index}"):
                    input_dir.publish(
                        f"{staging_dir.path}/wave={batch_index}",
                        f"replay-{batch_index}",
                    )
            run_available_now(*writers)
