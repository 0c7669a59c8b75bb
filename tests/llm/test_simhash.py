import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadtally.llm import queries, simhash
from roadtally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(docs):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id in fingerprints
    )


def test_fingerprints_match_reference():
    texts = [
        None,
        "",
        " \t",
        "One",
        "one two",
        "ONE\x0btwo\r\nThree",
        "a b c d",
        "É\u00a0é 😀 x",
        "a a a a a b",
    ]
    texts.append(generate_text(1, 60_000))
    actual = collect_sorted_rows(
        documents(enumerate(texts)).select("doc_id", simhash.simhash(F.col("text")))
    )
    assert [value & ALL_BITS for _, value in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"),
    [(0, 128), (1, 1), (2, 128), (2, 3), (3, 12), (4, 40)],
)
def test_finds_all_pairs_with_skewed_buckets(max_distance, bucket_size, monkeypatch):
    rng, values = random.Random(max_distance), set()
    for center, bits in [
        (0, range(64)),
        (ALL_BITS, range(0, 16, 2)),
        (rng.getrandbits(64), range(54, 64)),
    ]:
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(120)
        }
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    original_verified_pairs = simhash._verified_pairs
    max_bucket_sizes = []

    def spy_verified_pairs(signatures, distance):
        max_bucket_sizes.append(
            signatures.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return original_verified_pairs(signatures, distance)

    monkeypatch.setattr(simhash, "_verified_pairs", spy_verified_pairs)
    pairs_df = find_near_duplicate_pairs(
        table("fingerprint bigint", zip(signed_values)), max_distance, bucket_size
    )
    expected = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    assert collect_sorted_rows(pairs_df) == expected
    assert max(max_bucket_sizes) <= max(bucket_size, 2**max_distance)


def test_clusters_and_drops_exact_and_near_duplicates(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    base_text = generate_text(0, 150)
    docs = [
        (n, f"{base_text} {generate_text(n, n % 4)}" if n % 3 else generate_text(n, 20))
        for n in range(1, 300)
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents(docs), bucket_size=8)
    )
    expected = reference_clusters(docs)
    assert [
        (doc_id, value & ALL_BITS, group) for doc_id, value, group in actual
    ] == expected
    assert len({value for _, value, group in expected if group == expected[3][2]}) > 20

    deduplicated_df = drop_near_duplicates(documents(docs))
    assert collect_sorted_rows(deduplicated_df) == [
        doc for doc, (doc_id, _, group) in zip(docs, expected) if doc_id == group
    ]


def test_handles_nulls_duplicate_ids_and_conflicting_columns():
    a, b, c = (generate_text(seed, 30) for seed in (1, 2, 3))
    docs = documents(
        [
            (5, a),
            (5, a),
            (None, a),
            (5, b),
            (None, c),
            (None, c),
            (7, None),
            (8, ""),
            (6, " "),
        ]
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(with_conflicting_columns(docs, "fingerprint")),
        "doc_id",
        "component_id",
    ) == [
        (5, 5),
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 6),
        (None, 5),
        (None, None),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert_columns_preserved(deduplicated_df)
    assert (
        set(collect_sorted_rows(deduplicated_df, "doc_id", "text"))
        == {(5, a), (5, b), (6, " "), (None, c)}
        and deduplicated_df.count() == 4
    )


def test_handles_empty_input():
    assert (
        find_near_duplicate_groups(documents([])).count()
        == drop_near_duplicates(documents([])).count()
        == 0
    )


def test_sample_corpus_matches_reference(spark, sample_tables):
    expected = reference_clusters(
        stored_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_tables)) == [
        (a, f"{b:016x}", c) for a, b, c in expected
    ]
