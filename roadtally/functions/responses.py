"""Validation and parsing of raw API responses (rows with `http_status` and `body` columns)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTP_OK = 200
HTTP_THROTTLED = 429

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one well-formed JSON object. Never null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is
    wrapped in an array followed by a sentinel that the parser must reach. The sentinel holds the
    text's hash, so the text cannot forge it. The schema has no other fields, so only syntax is checked.
    """
    sentinel = F.concat(
        F.lit(',{"_end_of_body":"'), F.xxhash64(text).cast("string"), F.lit('"}]')
    )
    parsed = F.from_json(
        F.concat(F.lit("["), text, sentinel),
        "ARRAY<STRUCT<_end_of_body: STRING>>",
        _STRICT_JSON,
    )
    return F.to_json(parsed).eqNullSafe(F.concat(F.lit("[{}"), sentinel))


def is_good() -> Column:
    """Return whether the response has status 200 and its body is a well-formed JSON object. Never null."""
    return F.col("http_status").eqNullSafe(HTTP_OK) & is_json_object(F.col("body"))


def response_error() -> Column:
    """Return the error code (`timeout`, `http_<status>` or `malformed`), or null for a valid response."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "timeout")
        .when(status != HTTP_OK, F.concat(F.lit("http_"), status.cast("string")))
        .when(~is_json_object(F.col("body")), "malformed")
    )


def parse_body_field(field: str, data_type: str) -> Column:
    """Parse a top-level field of the body. Return null on a type mismatch."""
    return F.from_json("body", f"{field} {data_type}").getField(field)


def parse_raw_entries(field: str) -> Column:
    """Parse an array field of the body into an array of JSON strings."""
    return parse_body_field(field, "ARRAY<STRING>")


def entry_count(field: str) -> Column:
    """Return the size of an array field of the body, or 0 if there is no such array."""
    return F.coalesce(F.array_size(parse_raw_entries(field)), F.lit(0)).cast("long")


def parse_typed_entries(field: str, record_schema: str) -> Column:
    """Parse an array field of the body into structs. Struct fields with a type mismatch become null.

    Spark discards the whole array if any element is not an object. Only those arrays fall back to
    per-element parsing, which preserves their valid records.
    """
    return F.coalesce(
        parse_body_field(field, f"ARRAY<{record_schema}>"),
        F.transform(
            parse_raw_entries(field), lambda entry: F.from_json(entry, record_schema)
        ),
    )
