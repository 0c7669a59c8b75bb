"""Best-fit packing of documents into training sequences, splitting only those that exceed the capacity.

Based on Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import build_struct_lists, map_texts, spread
from roadtally.llm.documents import unwrap_row, wrap_row
from roadtally.llm.numbering import add_row_numbers
from roadtally.llm.tokens import Encoder, tokenizer_path
from roadtally.workspace import materialize, distribute_package

CAPACITY = 2048
EOS_TOKEN_ID = 0
POOL_SIZE = 16_384

# Larger tokenization batches contain a higher proportion of repeated words.
_CHUNK_BYTES = 8 * 1024**2


def _tokenize_and_split(
    encoder: Broadcast, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, bounds = encoder.value.encode(texts)
    ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
    bounds = bounds + np.arange(len(bounds))
    piece_counts = -(-np.diff(bounds) // capacity)
    text_idx, piece_idx = spread(piece_counts)
    piece_bounds = np.append(bounds[text_idx] + piece_idx * capacity, len(ids))
    buffers = [None, pa.py_buffer(piece_bounds * ids.itemsize), pa.py_buffer(ids)]
    return build_struct_lists(
        piece_counts,
        piece=piece_idx.astype(np.int32),
        start=piece_idx * capacity,
        length=np.diff(piece_bounds),
        ids=pa.Array.from_buffers(pa.large_binary(), len(piece_idx), buffers).cast(
            pa.binary()
        ),
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `capacity` tokens plus any remainder.

    The output columns are `doc_id`, the 0-based `piece` index, the `start` token offset in the document,
    `length`, and `ids` encoded as little-endian uint32. A null or empty text yields one piece containing
    only `end_id`. Null ids are preserved, duplicate rows are each processed, and other columns are not
    read. Empty input produces empty output.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_file or tokenizer_path())
    )
    pieces = map_texts(
        partial(_tokenize_and_split, encoder, capacity, end_id),
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
        F.col("text"),
        limit=_CHUNK_BYTES,
    )
    return docs.select("doc_id", F.inline(pieces))


class _OpenBins:
    """Open bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def put(self, bin_id: int, free_space: int) -> None:
        if not self._bins[free_space]:
            self._set(free_space, free_space)
        self._bins[free_space].append(bin_id)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `length` and return its id and free space, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        if len(self._bins[free_space]) == 1:
            self._set(free_space, 0)
        return self._bins[free_space].pop(), free_space


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield a bin id and offset for each length, using the fullest bin that fits or opening a new one."""
    bins, num_bins = _OpenBins(capacity), 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of 1 to {capacity}"
            )
        bin_id, free_space = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins.put(bin_id, free_space - length)
        yield bin_id, capacity - free_space


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` within it, using best-fit decreasing.

    Pieces are sorted by `length` and distributed round-robin into pools of at most `pool_size`, which
    are packed in parallel. Each pool therefore has the corpus's length distribution and adds about one
    sequence of overhead compared with a single pool. Only lengths are sent to the pools, not token ids.

    Ties are broken by `doc_id` (nulls first) and `piece`, so the result is deterministic. Duplicate
    rows are placed separately. Existing columns with the output names are overwritten. Empty input
    produces empty output.
    """
    spark = pieces.sparkSession
    distribute_package(spark)
    keyed_pieces = materialize(
        pieces.select(wrap_row(), F.monotonically_increasing_id().alias("ticket"))
    )
    ranked, num_pieces = add_row_numbers(
        keyed_pieces.select("ticket", "row.length", "row.doc_id", "row.piece"),
        [-F.col("length"), F.col("doc_id"), F.col("piece"), F.col("ticket")],
    )
    num_pools = max(1, -(-num_pieces // pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        bin_ids, offsets = np.array(
            list(best_fit(pool["length"].to_pylist(), capacity))
        ).T
        sequence_ids = bin_ids * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {"ticket": pool["ticket"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        ranked.select(
            "row.ticket",
            "row.length",
            "number",
            (F.col("number") % num_pools).alias("pool"),
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "ticket bigint, sequence_id bigint, offset bigint")
    )
    return unwrap_row(
        keyed_pieces.join(assignments, "ticket"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
