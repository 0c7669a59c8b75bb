"""Change detection and upsert of newly fetched rows into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.sinks.versioned import VersionedTable, build_key_conditions
from roadtally.workspace import temporary_table


def upsert_changed_rows(
    table: VersionedTable,
    source: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> int:
    """Upsert the rows of `source` that are new or differ in `value_columns`; return their count.

    `source` must have one row per key. Written rows have `action` set to `inserted` or `updated`.
    Only the date partitions in `source` are read, and only those with changes are rewritten.
    """
    with temporary_table(source) as source:
        existing = table.read_beside(source).select(
            F.struct(*key_columns).alias("stored_key"),
            F.struct(*value_columns).alias("stored_facts"),
        )
        changes = (
            source.join(
                existing, build_key_conditions("stored_key", key_columns), "left"
            )
            .filter(~F.equal_null(F.struct(*value_columns), "stored_facts"))
            .withColumn(
                "action",
                F.when(F.isnull("stored_facts"), "inserted").otherwise("updated"),
            )
        )
        return table.upsert(changes, key_columns)
