"""Parsing of paginated list responses into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions import responses
from roadtally.functions.evaluation import evaluate_once

# Record fields across all list endpoints, using the API's field names, and the element types of the nested arrays.
# Ids are declared as strings, which also accepts ids sent as JSON numbers.
_FLAT_FIELDS = """
    id: STRING, name: STRING, parentTagId: STRING,
    tagId: STRING, tagScore: BIGINT, driveTimeMilliseconds: BIGINT, driveDistanceMeters: BIGINT
"""
_NESTED_LISTS = {
    "tags": "STRUCT<id: STRING, name: STRING, parentTagId: STRING>",
    "behaviors": "STRUCT<behaviorType: STRING, count: BIGINT>",
    "speeding": "STRUCT<speedingType: STRING, durationMilliseconds: BIGINT>",
}
_PAGINATION = "STRUCT<endCursor: STRING, hasNextPage: BOOLEAN, has_next_page: BOOLEAN>"


def _build_record_type(entry_types: dict[str, str]) -> str:
    return f"STRUCT<{_FLAT_FIELDS}, {', '.join(f'{name}: ARRAY<{dtype}>' for name, dtype in entry_types.items())}>"


def _parse_whole_page() -> Column:
    """Parse `pagination` and `data` in one pass. The corrupt-record field `misfit` is set on any type mismatch."""
    schema = f"pagination {_PAGINATION}, data ARRAY<{_build_record_type(_NESTED_LISTS)}>, misfit STRING"
    return F.from_json("body", schema, {"columnNameOfCorruptRecord": "misfit"})


def _parse_page_per_entry() -> Column:
    """Parse a page one array entry at a time, since one malformed entry makes Spark discard the whole array."""

    def parse_entries(entries: Column, entry_type: str) -> Column:
        return F.transform(entries, lambda entry: F.from_json(entry, entry_type))

    def parse_nested_lists(record: Column) -> Column:
        parsed_record = record
        for name, entry_type in _NESTED_LISTS.items():
            parsed_record = parsed_record.withField(
                name, parse_entries(record[name], entry_type)
            )
        return parsed_record

    records = parse_entries(
        responses.parse_raw_entries("data"),
        _build_record_type(dict.fromkeys(_NESTED_LISTS, "STRING")),
    )
    pagination = responses.parse_body_field("pagination", _PAGINATION)
    return F.struct(
        pagination.alias("pagination"),
        F.transform(records, parse_nested_lists).alias("data"),
    )


def parse_pages(list_pages: DataFrame) -> DataFrame:
    """Parse each response into typed `records` and a `next_cursor`. Only responses with an `error` keep their body.

    Values of the wrong type become null, as do non-object entries, which keep their array position.
    `next_cursor` is null on the last page. The API sends either `hasNextPage` or `has_next_page`.
    """
    is_valid = F.isnull("error")
    page = F.col("page")
    pagination = F.col("page.pagination")
    has_next = (pagination["hasNextPage"] | pagination["has_next_page"]) & (
        pagination["endCursor"] != ""
    )
    output_columns = {
        "records": page["data"],
        "record_count": F.coalesce(F.array_size(page["data"]), F.lit(0)),
        "next_cursor": F.when(has_next, pagination["endCursor"]),
        "body": F.when(~is_valid, F.col("body")),
    }
    return (
        list_pages.withColumn("error", responses.response_error())
        .select("*", evaluate_once(page=F.when(is_valid, _parse_whole_page())))
        .withColumn(
            "page",
            F.when(page["misfit"].isNull(), page.dropFields("misfit")).otherwise(
                _parse_page_per_entry()
            ),
        )
        .withColumns(output_columns)
        .drop("page")
    )
