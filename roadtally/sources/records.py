"""Profiling and schema inference for raw API records, without a declared schema."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import responses
from roadtally.sources.trip_responses import TRIPS_ENDPOINT
from roadtally.workspace import materialize, materialize_with_metrics, switched_on

# Maps Spark variant types to JSON types; all other variant types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Replacements for the variant types that cannot be used directly as column types.
_COLUMN_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
# Matches type names but not field names. Quoted names match whole, so their contents are never replaced.
_TYPE_NAME = re.compile(r"`[^`]*`|\b\w+\b(?!:)")
# Without this, a record with a duplicate key at any depth cannot be parsed as a variant.
# With it, the last value is kept.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_RECORD_KEY = ["source", "id", "attempt", "place"]


def union_responses(list_pages: DataFrame, trip_pages: DataFrame) -> DataFrame:
    """Union the list and trip responses. Duplicates share the same `source`, `id` and `attempt`."""
    common_columns = ["attempt", "fetched_at", "http_status", "body"]
    lists_df = list_pages.select(
        F.col("endpoint").alias("source"),
        F.col("response_id").alias("id"),
        *common_columns
    )
    trips_df = trip_pages.select(
        F.lit(TRIPS_ENDPOINT).alias("source"),
        F.col("request_id").alias("id"),
        *common_columns
    )
    return lists_df.unionByName(trips_df)


def _variant_type(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    variant_type = F.coalesce(_variant_type(value), F.lit("VOID"))
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))


def _explode_records(responses_df: DataFrame) -> DataFrame:
    """Explode the successful responses from `union_responses` into one variant `record` per JSON object.

    Duplicates share the same `_RECORD_KEY`.
    """
    entries = F.when(
        F.col("source") == TRIPS_ENDPOINT,
        responses.parse_body_field(TRIPS_ENDPOINT, "ARRAY<VARIANT>"),
    ).otherwise(responses.parse_body_field("data", "ARRAY<VARIANT>"))
    return (
        responses_df.filter(responses.is_good())
        .select(
            "source", "id", "attempt", F.posexplode(entries).alias("place", "record")
        )
        .filter(_variant_type(F.col("record")) == "OBJECT")
    )


def profile_fields(responses_df: DataFrame) -> DataFrame:
    """Count records by source, top-level field and JSON type.

    For duplicate JSON keys, the last value is kept. Only field names and types are shuffled, not
    values. Counting each record at its first field gives the total record count in the same pass.
    """
    field_types = F.transform_values(
        F.col("record").cast("MAP<STRING, VARIANT>"), lambda _, value: _json_type(value)
    )
    profile_df = (
        _explode_records(responses_df)
        .select(*_RECORD_KEY, F.map_entries(field_types).alias("shape"))
        .distinct()
        .select("source", F.posexplode_outer("shape").alias("index", "part"))
        .groupBy(
            "source",
            F.col("part.key").alias("field"),
            F.col("part.value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("leading"),
        )
        .withColumn(
            "share",
            F.col("records") / F.sum("leading").over(Window.partitionBy("source")),
        )
        .dropna(subset="field")
        .drop("leading")
    )
    with switched_on(responses_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(profile_df)


def parse_with_inferred_schema(responses_df: DataFrame, source: str) -> DataFrame:
    """Parse every field of one source's records, using a schema inferred from all of them.

    Mixed-type and all-null fields become strings. For duplicate JSON keys, the last value is kept.
    """
    deduplicated_df = _explode_records(
        responses_df.filter(F.col("source") == source)
    ).dropDuplicates(_RECORD_KEY)
    with switched_on(responses_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        records_df, metrics = materialize_with_metrics(
            deduplicated_df.select("record"), records=F.count("*")
        )
    merged_schema = (
        records_df.agg(F.schema_of_variant_agg("record")).first()[0]
        if metrics["records"]
        else "OBJECT<>"
    )
    row_type = _TYPE_NAME.sub(
        lambda match: _COLUMN_TYPES.get(match[0], match[0]), merged_schema
    )
    return records_df.select(
        F.try_variant_get("record", "$", row_type).alias("row")
    ).select("row.*")
