"""Streaming file sources, and helpers to run queries once or continuously."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from roadtally.sinks.folders import Folder
from roadtally.sources import landing
from roadtally.sources.tables import Tables


def _build_stream_reader(
    spark: SparkSession, schema: str, max_files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


@dataclass(frozen=True)
class ParquetFileSource:
    """A streaming source that recursively reads Parquet files from a folder with a declared schema."""

    spark: SparkSession
    path: str
    schema: str
    max_files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        return _build_stream_reader(
            self.spark, self.schema, self.max_files_per_batch
        ).parquet(self.path)


@dataclass(frozen=True)
class TableStreams(Tables):
    """Streams each input table from a `ParquetFileSource` in the subfolder named after it."""

    max_files_per_batch: int | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _read(self, table: str, schema: str) -> DataFrame:
        return ParquetFileSource(
            self.spark, self.path(table), schema, self.max_files_per_batch
        ).stream()


class ResponseStreams(TableStreams):
    """Streams `list_pages` and `trip_pages` from every `LandingZone` in the folder, even those added later."""

    def path(self, table: str) -> str:
        return f"{self.folder}/*/{table}"

    def _read(self, table: str, schema: str) -> DataFrame:
        reader = _build_stream_reader(self.spark, schema, self.max_files_per_batch)
        return reader.options(**landing.READ_OPTIONS).json(self.path(table))


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    path: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a `foreachBatch` writer.

    The checkpoint is stored under `path`, so that it shares the lifecycle of the job's tables.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{path}/_checkpoint")


@contextmanager
def _start_queries(
    writers: Sequence[DataStreamWriter], **trigger: str | bool
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        yield queries
    finally:
        for query in queries:
            query.stop()


def run_available_now(*writers: DataStreamWriter) -> None:
    """Resume the queries from their checkpoints, process all available data, and stop them."""
    with _start_queries(writers, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


def run_continuously(*writers: DataStreamWriter, every: str) -> None:
    """Resume the queries with a processing-time trigger. If one terminates or fails, stop them all."""
    with _start_queries(writers, processingTime=every) as queries:
        for query in cycle(queries):
            if query.awaitTermination(timeout=1):
                return
