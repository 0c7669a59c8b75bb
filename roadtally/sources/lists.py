"""Parsing of typed tags, vehicles and scores from the pages accepted by a `CursorTraversal`.

Results follow the schemas in `roadtally.schemas`. Records that appear on several pages are
deduplicated, keeping the most recently fetched version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.operators.scores import REQUEST_COLUMNS
from roadtally.operators.skew import max_row_per_key
from roadtally.sources.cursors import CursorTraversal

TAGS = "tags"
VEHICLES = "vehicles"
SCORES = "tag_scores"


def accepted_pages(list_pages: DataFrame, *endpoints: str) -> DataFrame:
    """Return the parsed pages of finished scans for the given endpoints."""
    return CursorTraversal(
        list_pages.filter(F.col("endpoint").isin(*endpoints))
    ).accepted_pages()


def _get_latest_records(
    pages: DataFrame,
    endpoint: str,
    api_fields: Sequence[str],
    schema: str,
    stamps: Sequence[str] = (),
) -> DataFrame:
    """Return the latest record per id (the first column of `schema`) and the request columns in `stamps`.

    `api_fields` are the API's names for the columns not in `stamps`, in schema order.
    """
    output_schema = StructType.fromDDL(schema)
    columns = [
        F.col("record")[field].cast(column.dataType).alias(column.name)
        for field, column in zip(
            api_fields,
            (column for column in output_schema if column.name not in stamps),
            strict=True,
        )
    ]
    records = (
        pages.filter(F.col("endpoint") == endpoint)
        .select(
            "response_id", *stamps, F.posexplode("records").alias("index", "record")
        )
        .select("response_id", "index", *stamps, *columns)
        .dropna(subset=output_schema.names[0])
    )
    return max_row_per_key(
        records, [output_schema.names[0], *stamps], ["response_id", "index"]
    ).select(output_schema.names)


def parse_tags(pages: DataFrame) -> DataFrame:
    """Return one row per tag."""
    return _get_latest_records(pages, TAGS, ("id", "name", "parentTagId"), schemas.TAGS)


def parse_vehicles(pages: DataFrame) -> DataFrame:
    """Return one row per vehicle, preserving the API's tag order."""
    return _get_latest_records(
        pages, VEHICLES, ("id", "name", "tags"), schemas.VEHICLES
    )


def parse_scores(pages: DataFrame) -> DataFrame:
    """Return one row per tag and request. Metrics that are not JSON integers become null."""
    api_fields = (
        "tagId",
        "tagScore",
        "driveTimeMilliseconds",
        "driveDistanceMeters",
        "behaviors",
        "speeding",
    )
    return _get_latest_records(
        pages, SCORES, api_fields, schemas.SCORES, stamps=REQUEST_COLUMNS
    )
