"""Plain Parquet tables with atomic partition writes.

Rows are written to a hidden staging directory and then renamed into place, so any Parquet reader can
use these tables. The file system must support atomic directory renames, and each partition supports
only one writer at a time.
"""

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadtally.sinks.folders import Folder


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_array = F.lit(None).cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1).select(F.inline(null_array)).limit(0)


def build_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for bigint, double and timestamp_ntz columns.

    These columns have high cardinality, and Parquet spends a third of the write time on their
    dictionaries before falling back to plain encoding.
    """
    high_cardinality_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("bigint", "double", "timestamp_ntz")
    ]
    return rows.write.options(
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in high_cardinality_columns
        }
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fail if the table already exists."""
    build_parquet_writer(rows).parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitions(rows: DataFrame, path: str, partition_by: str) -> int:
    """Write a new partitioned table and return its row count.

    Rebalancing writes each small partition as one file and splits large partitions across tasks.
    """
    observation = Observation()
    rebalanced_df = rows.hint("rebalance", partition_by).observe(
        observation, F.count("*").alias("rows")
    )
    build_parquet_writer(rebalanced_df).partitionBy(partition_by).parquet(
        path, mode="errorifexists"
    )
    return observation.get["rows"]


class AppendOnceTable:
    """A table partitioned by a date or numeric column. Partitions are immutable once written."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._prefix = f"{partition_by}="

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return [
            name.removeprefix(self._prefix) for name in self._folder.names(self._prefix)
        ]

    def append(self, rows: DataFrame) -> int:
        """Write the partitions of `rows` that do not exist yet and return the number of rows written."""
        new_rows = rows.filter(
            ~F.col(self.partition_by).cast("string").isin(self.partitions())
        )
        with self._folder.staging() as staging:
            row_count = write_partitions(new_rows, staging.path, self.partition_by)
            for name in staging.names(self._prefix):
                self._folder.publish(f"{staging.path}/{name}", name)
        return row_count

    def append_as(self, rows: DataFrame, partition_value: object) -> None:
        """Write `rows` as the partition `partition_value`. If it already exists, `rows` is not evaluated."""
        name = f"{self._prefix}{partition_value}"
        if self._folder.has(name):
            return
        with self._folder.staging() as staging:
            build_parquet_writer(rows).parquet(f"{staging.path}/{name}")
            self._folder.publish(f"{staging.path}/{name}", name)

    def read(self, evolving: bool = False) -> DataFrame:
        """Read the table. If `evolving` is set, merge the schemas of all partitions."""
        if self._folder.last_name(f"{self._prefix}*") is None:
            return create_empty_df(self.spark, self.schema)
        if evolving:
            return self.spark.read.parquet(self.path, mergeSchema=True)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.to(StructType.fromDDL(self.schema))
