"""Schemas and readers for the tables of a text corpus."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout set, the third of IDs whose labels are reserved for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory that stores each table as a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Training documents, with the `DOCUMENTS_SCHEMA` columns and any extra columns."""
        return self._read("documents")

    @property
    def training_labels(self) -> DataFrame:
        """Document labels (`LABELS_SCHEMA`), excluding the holdout set."""
        return self._read("labels").filter(~is_held_out())

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (`BENCHMARK_SCHEMA`) that must be excluded from training data."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Crawled web pages (`PAGES_SCHEMA`)."""
        return self._read("pages")
