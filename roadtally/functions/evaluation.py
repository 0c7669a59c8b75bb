"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns for use in `select` so each is evaluated once, however often it is referenced later.

    Predicate pushdown inlines a column's expression into every filter that references it, so text
    would be reparsed for each filter. Spark does not inline through a generator, so a single-row
    generator acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
