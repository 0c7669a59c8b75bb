"""Sharding: a reproducible global shuffle from which each row's shard and slot can be computed.

Only built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.documents import unwrap_row
from roadtally.llm.numbering import add_row_numbers

_FEISTEL_ROUNDS = 8
# A walk is no longer than the grid has spare cells. With more than this many, under one cell in
# this many is spare, so a longer walk has a chance below 2**-110. It would raise an error.
_MAX_CYCLE_WALK_STEPS = 24


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random one-to-one mapping of the numbers below `size` to themselves.

    A Feistel network permutes the cells of the smallest nearly square grid that holds them, and a
    number that lands on a spare cell walks on along its cycle until it is back in range (Black and
    Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    seed: int = 0

    @property
    def _grid(self) -> tuple[int, int]:
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(1, -(-self.size // height))

    def _noise(self, step: Column, half: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), step, half), self._grid[0]
        )

    def _walk(
        self, number: Column, steps: range, mix: Callable[[Column, Column], Column]
    ) -> Column:
        def network(cell: Column) -> Column:
            return F.aggregate(F.lit(list(steps)), cell, mix)

        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_CYCLE_WALK_STEPS),
            network(number.cast("long")),
            lambda cell, _: F.when(cell >= self.size, network(cell)).otherwise(cell),
            lambda cell: F.when(
                cell >= self.size, F.raise_error("the cycle walk did not end")
            ).otherwise(cell),
        )

    def forward(self, number: Column) -> Column:
        """The position to which a row number goes."""
        height, width = self._grid

        def mix(cell: Column, step: Column) -> Column:
            left, right = _int_div(cell, width), cell % width
            return right * height + (left + self._noise(step, right)) % height

        return self._walk(number, range(_FEISTEL_ROUNDS), mix)

    def backward(self, position: Column) -> Column:
        """The row number at a position, which is `slot * shards + shard`."""
        height, width = self._grid

        def unmix(cell: Column, step: Column) -> Column:
            right = _int_div(cell, height)
            mixed = cell % height
            return F.pmod(mixed - self._noise(step, right), height) * width + right

        return self._walk(position, range(_FEISTEL_ROUNDS)[::-1], unmix)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row with its `shard` and its gapless `slot` there. Shards differ by one row at most.

    Rows are numbered by `doc_id`, nulls first and ties by their content, so the same rows and seed
    give the same places however the input is partitioned. Repeated rows get a place each. No text is
    needed, and none is looked at except to break ties. Columns named like the results are replaced,
    and no rows give no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, total = add_row_numbers(
        docs, [F.col("doc_id"), F.xxhash64(F.to_json(F.struct("*")))]
    )
    placed = numbered.withColumn(
        "position", Permutation(total, seed).forward(F.col("number"))
    )
    position = F.col("position")
    return unwrap_row(
        placed, shard=(position % shards).cast("int"), slot=_int_div(position, shards)
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write a new Parquet table with a folder per shard, whose files in name order hold its slots in order.

    Many tasks share a shard, so the number of shards does not limit the parallelism.
    """
    placed = assign_shards(docs, shards, seed)
    in_order = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path, mode="errorifexists")
