import re
import zlib
from collections import Counter
from pathlib import Path
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.numbering import add_row_numbers
from roadtally.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import plan_of, collect_sorted_rows


def assert_balanced_and_contiguous(assignments, num_shards):
    assert sorted(slot * num_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 101, 577, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    ids, positions, restored_ids = zip(
        *collect_sorted_rows(
            permuted_df.withColumn("back", permutation.backward(F.col("position")))
        )
    )
    assert tuple(sorted(positions)) == ids == restored_ids


def test_permutation_does_not_overflow_with_trillions_of_rows(spark):
    permutation = Permutation(10**13 + 7)
    permuted_df = spark.range(0, permutation.size, 10**10).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    is_valid = F.col("position").between(0, permutation.size - 1) & (
        permutation.backward(F.col("position")) == F.col("id")
    )
    assert permuted_df.filter(is_valid).count() == 1001


def test_row_numbers_are_contiguous_across_partitions_with_skewed_sort_key(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 6000, 1, 12).select(
        F.greatest("id", F.lit(4000)).alias("value")
    )
    numbered_df, row_count = add_row_numbers(skewed_df, [F.col("value")])
    assert row_count == 6000 and collect_sorted_rows(
        numbered_df, "number", "row.value"
    ) == [(n, max(n, 4000)) for n in range(6000)]
    assert (
        max(pq.read_metadata(file).num_rows for file in numbered_df.inputFiles())
        <= 1500
    )


def test_shard_assignment_depends_only_on_rows_and_seed(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n // 2, f"text {n:04}") for n in range(2000)]
    baseline = collect_sorted_rows(assign_shards(documents(rows), 7))
    assert (
        collect_sorted_rows(assign_shards(documents(rows[::-1]).repartition(5), 7))
        == baseline
    )
    assert_balanced_and_contiguous([row[2:] for row in baseline], 7)
    assert abs(correlation(range(2000), [row[3] for row in baseline])) < 0.1
    assert (
        max(Counter((b[2] - a[2]) % 7 for a, b in zip(baseline, baseline[1:])).values())
        < 350
    )
    assert (
        len(
            set(collect_sorted_rows(assign_shards(documents(rows), 7, seed=1)))
            & set(baseline)
        )
        < 10
    )


def test_handles_edge_case_rows_and_conflicting_columns():
    docs_df = documents(
        [
            (1, "a"),
            (1, "a"),
            (None, "a"),
            (None, None),
            (2, ""),
            (-(2**63), "x" * 3_000_000),
        ]
    )
    sharded_df = assign_shards(with_conflicting_columns(docs_df, "shard", "slot"), 4)
    assert_columns_preserved(sharded_df, "shard", "slot")
    assert_balanced_and_contiguous(collect_sorted_rows(sharded_df, "shard", "slot"), 4)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        docs_df
    )
    assert assign_shards(documents([]), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_written_shards_are_sorted_by_slot(folder, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(documents((n, str(n)) for n in range(600)), f"{folder}/shards", 2)
    files = sorted(Path(folder, "shards/shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(300))


def test_shards_sample_corpus(spark, sample_tables):
    sharded_df = queries.document_shards(spark, sample_tables)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sorted(
            stored_rows(sample_tables, "documents", "doc_id", "text")
        )
    ]
    assert_balanced_and_contiguous(collect_sorted_rows(sharded_df, "shard", "slot"), 16)
    assert not re.search("Python|Arrow|SinglePartition", plan_of(sharded_df))
