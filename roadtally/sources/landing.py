"""Landing zone for raw API responses, stored as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.sinks.folders import Folder
from roadtally.sinks.parquet import create_empty_df

# By default, Spark drops microseconds on write and rejects bodies larger than 20 MB on read.
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
READ_OPTIONS = {"maxStringLen": 2**31 - 1, "mode": "FAILFAST"}


class LandingZone:
    """Append-only storage for list and trip responses, with one JSON line per request attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    @property
    def list_pages(self) -> DataFrame:
        return self._read("list_pages", schemas.LANDED_LIST_PAGES)

    @property
    def trip_pages(self) -> DataFrame:
        return self._read("trip_pages", schemas.TRIP_PAGES)

    def add_list_pages(self, pages: DataFrame) -> None:
        if "slice" not in pages.columns:
            pages = pages.withColumn("slice", F.lit(None).cast("string"))
        self._add(pages, "list_pages", schemas.LANDED_LIST_PAGES)

    def add_trip_pages(self, pages: DataFrame) -> None:
        self._add(pages, "trip_pages", schemas.TRIP_PAGES)

    def _read(self, name: str, schema: str) -> DataFrame:
        if not self._folder.has(name):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(**READ_OPTIONS)
        return reader.json(f"{self._folder.path}/{name}")

    def _add(self, pages: DataFrame, name: str, schema: str) -> None:
        writer = pages.select(StructType.fromDDL(schema).names).write.options(
            **WRITE_OPTIONS
        )
        writer.json(f"{self._folder.path}/{name}", mode="append")
