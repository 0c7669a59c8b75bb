"""Global row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.documents import array_literal, wrap_row
from roadtally.workspace import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def add_row_numbers(df: DataFrame, order_by: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return the rows wrapped as `row` with a consecutive 0-based `number`, and the total row count.

    Rows are numbered in ascending `order_by` order. Ties are ordered arbitrarily and may span range
    partitions. The sorted partitions are materialized before counting, so executor loss cannot change
    the numbering. One count per partition is collected to the driver.
    """
    sort_keys = {
        f"key_{n}": key for n, key in enumerate([*order_by, F.spark_partition_id()])
    }
    sorted_df = materialize(
        df.select(wrap_row(), *(key.alias(name) for name, key in sort_keys.items()))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row", F.monotonically_increasing_id().alias("place"))
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(n, 0) for n in range(max(counts, default=0) + 1)),
    ]
    row_number = array_literal(offsets, "array<bigint>")[partition_id] + F.col(
        "place"
    ) % (1 << _ROW_BITS)
    return sorted_df.select("row", row_number.alias("number")), offsets[-1]
