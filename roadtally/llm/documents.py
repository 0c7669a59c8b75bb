"""Column expressions for text processing and helpers for joining results back to documents."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.operators.skew import find_hot_keys, salted_join

# ASCII whitespace used as the word delimiter, as literal characters and as a regex.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

DOC_KEY_COLUMNS = ["key_id", "key_check"]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(value: list, data_type: str) -> Column:
    """Build an array column from a single literal. `lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use the much faster built-in `lower`."""
    return let(
        text,
        lambda s: F.when(F.octet_length(s) == F.length(s), F.lower(s)).otherwise(
            F.translate(s, string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def document_key() -> list[Column]:
    """Return non-null `DOC_KEY_COLUMNS` expressions that distinguish texts with null or duplicate ids."""
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    return [
        key_id.alias(DOC_KEY_COLUMNS[0]),
        F.hash(text_or_empty()).alias(DOC_KEY_COLUMNS[1]),
    ]


def wrap_row() -> Column:
    """Nest all columns in a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unwrap_row(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding `columns` or replacing existing fields of the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with the corpus is never broadcast, however well it compresses."""
    return df.hint("merge")


def join_document_facts(
    docs: DataFrame, facts: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap each document as `row` and join on `DOC_KEY_COLUMNS` to `facts`, which has one row per key."""
    return docs.select(wrap_row(), *document_key()).join(
        no_broadcast(facts), DOC_KEY_COLUMNS, how
    )


def join_totals(occurrences: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Inner join materialized `occurrences` to `totals` on `key`, salting hot keys."""
    return salted_join(
        occurrences, no_broadcast(totals), key, find_hot_keys(occurrences, key)
    )
