"""A versioned Parquet table with atomic commits and snapshot isolation for readers.

Spark alone cannot replace several partitions atomically. Each write therefore puts the affected
partitions in a new directory, then commits a small manifest listing the directories of every partition.
Readers use the latest commit, so they never see a partial write, and a job that fails before
committing leaves the table unchanged.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.operators.skew import max_row_per_key
from roadtally.sinks.folders import Folder
from roadtally.sinks.parquet import (
    create_empty_df,
    build_parquet_writer,
    write_partitions,
)
from roadtally.workspace import temporary_table

_COMMITS = "_commits"
_WHOLE_TABLE = ""
# Each append adds a layer (a data directory) to a partition. Compact at this many to bound read amplification.
MAX_LAYERS = 48


@dataclass(frozen=True)
class Commit:
    """The manifest of a table version: each partition's layer directories and the last committed micro-batch id."""

    schema: str
    partition_by: str | None
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int = -1


def build_key_conditions(struct_column: str, key: Sequence[str]) -> list[Column]:
    """Build null-safe join conditions between the `key` columns and the same fields of `struct_column`."""
    return [F.equal_null(name, f"{struct_column}.{name}") for name in key]


def _read_latest_commit(commits_dir: Folder) -> Commit | None:
    name = commits_dir.last_name("*.json")
    return Commit(**json.loads(commits_dir.read_text(name))) if name else None


class VersionedTable:
    """An updatable table, optionally partitioned by a non-null date column.

    Supports one writer at a time; a writer fails at commit if another has committed first. With a `key`,
    `append` is a merge-on-read upsert: readers see only the latest row per key, ordered by `newest_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.key, self.newest_by = key, newest_by
        self._row_type = StructType.fromDDL(schema)
        self._commits = Folder(spark, f"{self.path}/{_COMMITS}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table, using the schema and partitioning from its latest commit."""
        commit = _read_latest_commit(Folder(spark, f"{path}/{_COMMITS}"))
        if commit is None:
            raise FileNotFoundError(f"{path} holds no versioned table")
        return cls(
            spark,
            path,
            commit.schema,
            commit.partition_by,
            commit.key,
            commit.newest_by,
        )

    def latest(self) -> Commit:
        return _read_latest_commit(self._commits) or Commit(
            self.schema, self.partition_by, self.key, self.newest_by
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.latest().version > 0

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return sorted(self.latest().folders)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commit = self.latest()
        return self._scan(commit, commit.folders)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in `rows`."""
        return self._scan(self.latest(), self._rows_per_partition(rows))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, or the whole table if it is unpartitioned."""
        self._commit(self.latest(), rows)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` as a new layer of their partitions. The cost scales with `rows`, not the table size.

        Streaming writers pass `batch_id` for idempotency: an already committed batch is skipped.
        """
        base_commit = self.latest()
        if batch_id is None or batch_id > base_commit.batch_id:
            self._commit(base_commit, self._newest(rows), batch_id, on_top=True)
        self.compact(MAX_LAYERS)

    def compact(self, min_layers: int = 2) -> None:
        """Compact each partition that has at least `min_layers` layers into a single layer."""
        base_commit = self.latest()
        if to_compact := [
            partition
            for partition, layers in base_commit.folders.items()
            if len(layers) >= min_layers
        ]:
            self._commit(base_commit, self._scan(base_commit, to_compact))

    def fold(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> int:
        """Rewrite the partitions present in `rows` with the result of `merge_fn(existing_rows, rows)`.

        Other partitions are neither read nor written. `rows` is evaluated twice, so materialize it
        if it is expensive. Streaming writers pass `batch_id` for idempotency: an already committed
        batch is skipped. Returns the number of input rows merged.
        """
        base_commit = self.latest()
        if batch_id is not None and batch_id <= base_commit.batch_id:
            return 0
        partition_counts = self._rows_per_partition(rows)
        if partition_counts:
            self._commit(
                base_commit,
                merge_fn(self._scan(base_commit, partition_counts), rows),
                batch_id,
            )
        return sum(partition_counts.values())

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> int:
        """Insert `rows`, replacing existing rows with the same key. Key comparison is null-safe.

        `rows` must be unique by key. A key may move to another partition only if `rows` also has a
        row in its old partition.
        """

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            keys_df = updates_df.select(F.struct(*key).alias("changed_key"))
            return existing_df.join(
                keys_df, build_key_conditions("changed_key", key), "left_anti"
            ).union(updates_df)

        with temporary_table(rows.to(self._row_type)) as updates_df:
            return self.fold(updates_df, apply_updates)

    def superseded_folders(self) -> list[str]:
        """Return the directories that the latest version no longer references, for a retention job to expire.

        They are not deleted on commit because a running query may still be reading them.
        """
        referenced = {
            folder.partition("/")[0]
            for layers in self.latest().folders.values()
            for folder in layers
        }
        write_dirs = Folder(self.spark, self.path).names("write=")
        return [f"{self.path}/{name}" for name in write_dirs if name not in referenced]

    def _rows_per_partition(self, rows: DataFrame) -> dict[str, int]:
        """Count rows per partition. The result has one entry per date, so it is safe to collect."""
        partition_col = (
            F.col(self.partition_by).cast("string")
            if self.partition_by
            else F.lit(_WHOLE_TABLE)
        )
        return dict(rows.groupBy(partition_col.alias("key")).count().collect())

    def _newest(self, rows: DataFrame) -> DataFrame:
        return max_row_per_key(rows, self.key, self.newest_by) if self.key else rows

    def _scan(self, commit: Commit, partitions: Iterable[str]) -> DataFrame:
        """Read `partitions`. Only multi-layer partitions can contain duplicate keys, so only those are shuffled."""
        partition_layers = [
            commit.folders[partition]
            for partition in partitions
            if partition in commit.folders
        ]
        compacted_df = self._read(
            [layers[0] for layers in partition_layers if len(layers) == 1]
        )
        uncompacted_dirs = [
            folder
            for layers in partition_layers
            if len(layers) > 1
            for folder in layers
        ]
        return (
            compacted_df.union(self._newest(self._read(uncompacted_dirs)))
            if uncompacted_dirs
            else compacted_df
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self._row_type).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).to(
            self._row_type
        )

    def _commit(
        self,
        base_commit: Commit,
        rows: DataFrame,
        batch_id: int | None = None,
        on_top: bool = False,
    ) -> None:
        version = base_commit.version + 1
        new_layers = self._write(
            rows.to(self._row_type), f"write=v{version}-{uuid.uuid4().hex}"
        )
        base_layers = base_commit.folders if on_top else {}
        folders = base_commit.folders | {
            p: [*base_layers.get(p, []), folder] for p, folder in new_layers.items()
        }
        last_batch_id = base_commit.batch_id if batch_id is None else batch_id
        commit = Commit(
            self.schema,
            self.partition_by,
            self.key,
            self.newest_by,
            version,
            folders,
            last_batch_id,
        )
        self._commits.publish_text(f"{version:012d}.json", json.dumps(asdict(commit)))

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        path = f"{self.path}/{folder}"
        if self.partition_by is None:
            build_parquet_writer(rows).parquet(path)
            return {_WHOLE_TABLE: folder}
        write_partitions(rows, path, self.partition_by)
        partition_dirs = Folder(self.spark, path).names(f"{self.partition_by}=")
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs}


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Commit `rows` as the new version of an unpartitioned table and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema.toNullable().toDDL())
    table.replace(rows)
    return table.read()
