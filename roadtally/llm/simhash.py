"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs
in at most one bit (Zhang et al., "HmSearch", 2013). They therefore match on that segment, either
exactly or with one wildcard bit, so an equi-join on these signatures finds every near-duplicate pair.

Fingerprints are deduplicated before the search. To avoid join skew, oversized buckets are split
recursively using new signatures over the remaining bits until every bucket is small. No pairs are
missed, and each signature is compared with at most `bucket_size` others.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadtally.llm.batches import sizes_to_offsets, map_texts, spread
from roadtally.llm.documents import (
    DOC_KEY_COLUMNS,
    array_literal,
    document_key,
    unwrap_row,
    join_document_facts,
)
from roadtally.llm.text_arrays import Words
from roadtally.operators.graph import find_connected_components
from roadtally.operators.skew import find_hot_keys, salted_join, with_group_totals
from roadtally.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 128

_BITS = 64
_HASH_SEED = 42


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    has_words = words.counts > 0
    shingle_counts = np.maximum(words.counts - shingle_words + 1, has_words)
    text_idx, shingle_idx = spread(shingle_counts)
    start = words.first[text_idx] + shingle_idx
    shingles = words.byte_ranges(
        start, np.minimum(start + shingle_words, words.first[text_idx + 1])
    )
    joined = words.joined.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], _HASH_SEED) for a, b in shingles),
        np.uint64,
        len(start),
    )

    offsets = sizes_to_offsets(shingle_counts[has_words])[:-1]
    threshold = shingle_counts[has_words, None] // 2
    bit_counts = np.stack(
        [np.add.reduceat((hashes >> bit) & 1, offsets) for bit in range(_BITS)], axis=1
    )
    fingerprints = np.zeros(len(texts), np.int64)
    fingerprints[has_words] = np.packbits(
        bit_counts > threshold, bitorder="little"
    ).view("<i8")
    return pa.array(fingerprints)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. ASCII
    letters are lowercased, and shingles are weighted by frequency. A text shorter than `shingle_words`
    is treated as a single shingle. Null or blank text returns 0.
    """
    return map_texts(
        partial(_compute_simhashes, shingle_words=shingle_words), "long", text
    )


class _Search(NamedTuple):
    """The remaining search within a bucket: find pairs that differ in at most `budget` of the `open_bits`."""

    open_bits: tuple[int, ...]
    budget: int

    def signatures(self) -> list[tuple[int, int, "_Search"]]:
        """Return (mask of bits that must match, bit that must differ, remaining search) for each signature."""
        num_segments = self.budget // 2 + 1
        if len(self.open_bits) < num_segments:
            return []
        variants = []
        for segment_idx in range(num_segments):
            segment = self.open_bits[segment_idx::num_segments]
            remaining_bits = tuple(bit for bit in self.open_bits if bit not in segment)
            mask = sum(1 << bit for bit in segment)
            variants.append((mask, 0, _Search(remaining_bits, self.budget)))
            # With an even budget the last segment needs no wildcard variants: if all other
            # segments differ in two bits, it must match exactly.
            if 2 * segment_idx < self.budget:
                variants += [
                    (
                        mask ^ 1 << bit,
                        1 << bit,
                        _Search(remaining_bits, self.budget - 1),
                    )
                    for bit in segment
                ]
        return variants


def _to_signed(value: int) -> int:
    return value - (value >> (_BITS - 1) << _BITS)


def _refine_buckets(
    members_df: DataFrame, searches: list[_Search]
) -> tuple[DataFrame, list[_Search]]:
    """Split each bucket into sub-buckets. `search` indexes `searches` on input and the returned list on output."""
    plans = [search.signatures() for search in searches]
    next_searches = sorted({remaining for plan in plans for _, _, remaining in plan})
    variants = [
        [
            {
                "mask": _to_signed(mask),
                "wildcard": _to_signed(wildcard),
                "search": next_searches.index(remaining),
            }
            for mask, wildcard, remaining in plan
        ]
        for plan in plans
    ]
    variants_by_search = array_literal(
        variants, "array<array<struct<mask: bigint, wildcard: bigint, search: int>>>"
    )
    signatures_df = members_df.select(
        "fingerprint", "bucket", F.inline(variants_by_search[F.col("search")])
    )
    bucket = F.xxhash64(
        "bucket", "mask", "wildcard", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return signatures_df.withColumn("bucket", bucket).drop("mask"), next_searches


def _verified_pairs(signed: DataFrame, max_distance: int) -> DataFrame:
    signed = signed.select("bucket", "fingerprint", "wildcard")
    low = F.col("one.fingerprint")
    high = F.col("other.fingerprint")
    wildcard = F.col("one.wildcard")
    diff_bits = low.bitwiseXOR(high)
    return (
        signed.alias("one")
        .join(signed.alias("other").hint("merge"), "bucket")
        .filter((low < high) & (F.bit_count(diff_bits) <= max_distance))
        .filter(diff_bits.bitwiseAND(wildcard) == F.col("other.wildcard"))
        .select(low.alias("low"), high.alias("high"))
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return unique (`low`, `high`) pairs of distinct `fingerprint` values within Hamming distance `max_distance`."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - 1} bits")
    members_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("search")
    )
    searches, all_pairs_df = [_Search(tuple(range(_BITS)), max_distance)], None
    while True:
        signatures_df, searches = _refine_buckets(members_df, searches)
        splittable_ids = [i for i, search in enumerate(searches) if search.signatures()]
        sizes_df = (
            signatures_df.filter(F.col("search").isin(splittable_ids))
            .groupBy("bucket")
            .count()
        )
        oversized_df, metrics = materialize_with_metrics(
            sizes_df.filter(F.col("count") > bucket_size), buckets=F.count("*")
        )
        small_buckets_df = (
            signatures_df.join(oversized_df, "bucket", "anti")
            if metrics["buckets"]
            else signatures_df
        )
        pairs_df = _verified_pairs(small_buckets_df, max_distance)
        all_pairs_df = (
            pairs_df if all_pairs_df is None else all_pairs_df.union(pairs_df)
        )
        if not metrics["buckets"]:
            return all_pairs_df.distinct()
        members_df = materialize(
            signatures_df.join(oversized_df, "bucket", "semi").drop("wildcard")
        )


def _build_fingerprint_table(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(docs.select("doc_id", *document_key(), fingerprint))


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its connected component's `root` fingerprint."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *DOC_KEY_COLUMNS)
    )
    # Each row explodes into tens of signatures, so repartition explicitly to prevent partition coalescing.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint")
        .agg(first_doc.alias("first"))
        .repartition(num_partitions)
    )
    components_df = find_connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance, bucket_size)
    )
    clusters_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return clusters_df.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank
    texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved. Rows with
    a null id are also matched; `component_id` is null only if every id in the group is null. Other
    columns are not read. Empty input returns an empty result. `bucket_size` only affects performance.
    """
    fingerprints_df = _build_fingerprint_table(docs, shingle_words)
    clusters_df = materialize(
        _cluster_fingerprints(fingerprints_df, max_distance, bucket_size)
    )
    labeled_df = with_group_totals(
        clusters_df, "root", "fingerprint", component_id=(F.min, "first.doc_id")
    )
    return salted_join(
        fingerprints_df.select("doc_id", "fingerprint"),
        labeled_df.select("fingerprint", "component_id"),
        "fingerprint",
        find_hot_keys(fingerprints_df, "fingerprint"),
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, in each group from `find_near_duplicate_groups`.

    Null ids sort last and ties are broken by content, so exact duplicates collapse to one row. All null
    and blank texts belong to the same group. Empty input returns an empty result.
    """
    clusters_df = _cluster_fingerprints(
        _build_fingerprint_table(docs, shingle_words), max_distance, bucket_size
    )
    representatives_df = (
        clusters_df.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    matched_df = join_document_facts(
        docs, materialize(representatives_df.select(DOC_KEY_COLUMNS)), "semi"
    )
    dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return unwrap_row(
        matched_df.withColumn("repeat", F.row_number().over(dedup_window)).filter(
            F.col("repeat") == 1
        )
    )
