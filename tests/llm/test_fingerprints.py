import re

import pytest
from pyspark.sql import functions as F

from roadtally.llm import fingerprints
from roadtally.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    merge,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import plan_of, collect_sorted_rows, table


def shingles(text):
    words = re.findall(r"\S+", (text or "").lower(), re.ASCII)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_similarity(pairs):
    pairs_df = table(
        "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    sketches_df = pairs_df.select(
        "n", sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    estimates_df = sketches_df.select(
        "n",
        estimate_jaccard(a, b),
        estimate_containment(a, b),
        estimate_distinct_shingles(a),
    )
    return [row[1:] for row in collect_sorted_rows(estimates_df)]


def compute_exact_similarity(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_texts():
    text = generate_text(1, 40)
    pairs = [
        (text, text.upper().replace(" ", "\n\t ")),
        (text, f"{text} {generate_text(2, 30)}"),
        (f"{text} {text}", text),
        (text, generate_text(3, 40)),
        ("two words", "two  words "),
        ("two words", "two words more"),
        ("ab c", "a bc"),
        (None, " \n"),
        ("", text),
        (text, None),
    ]
    assert estimate_similarity(pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_long_texts():
    pairs = [
        (
            f"{generate_text(n, 300 * n)} {generate_text(100 + n, 2000)}",
            f"{generate_text(200 + n, 1500)} {generate_text(n, 300 * n)}",
        )
        for n in range(1, 30)
    ]
    errors = [
        (estimated[0] - exact[0], estimated[1] - exact[1], estimated[2] / exact[2] - 1)
        for estimated, exact in zip(
            estimate_similarity(pairs),
            (compute_exact_similarity(*pair) for pair in pairs),
        )
    ]
    for metric_errors in zip(*errors):
        assert max(map(abs, metric_errors)) < 3.5 / fingerprints.SKETCH_SIZE**0.5
        assert abs(sum(metric_errors) / len(metric_errors)) < 0.04


def test_sketch_weights_start_and_end_of_long_text_equally():
    prefix = generate_text(1, 100_000)
    suffix = generate_text(2, 100_000)
    ((jaccard, _, shingle_count),) = estimate_similarity(
        [(f"{prefix} {suffix}", suffix)]
    )
    assert jaccard == pytest.approx(0.5, abs=0.15) and shingle_count == pytest.approx(
        200_000, rel=0.3
    )


def test_merged_chunk_sketches_equal_full_text_sketch():
    words = generate_text(1, 3000).split()
    full_text, first_chunk, second_chunk = (
        F.lit(" ".join(part)) for part in (words, words[:1004], words[1000:])
    )
    ((full_sketch, merged_sketch),) = collect_sorted_rows(
        documents([(1, "")]).select(
            sketch(full_text), merge(sketch(first_chunk), sketch(second_chunk))
        )
    )
    assert merged_sketch == full_sketch and len(full_sketch) == fingerprints.SKETCH_SIZE

    chunks = [(None, " ".join(words[i : i + 104])) for i in range(0, 2996, 100)]
    merged_df = fingerprints.merge_sketches_by_key(
        with_fingerprints(documents([*chunks, *chunks[:3], (7, None)])), "doc_id"
    )
    assert collect_sorted_rows(merged_df) == [(7, []), (None, full_sketch)]


def test_handles_edge_case_rows_and_conflicting_columns():
    docs_df = documents([(1, "a b"), (1, "a b"), (None, "A  b"), (2, None)])
    result_df = with_fingerprints(
        with_conflicting_columns(docs_df, "sketch", "n_shingles")
    )
    assert_columns_preserved(result_df, "sketch", "n_shingles")
    assert collect_sorted_rows(result_df, "doc_id", "n_shingles") == [
        (1, 1),
        (1, 1),
        (2, 0),
        (None, 1),
    ]
    assert sorted(
        len(text)
        for (text,) in collect_sorted_rows(
            result_df.select(fingerprints.sketch_to_hex("sketch")).distinct()
        )
    ) == [0, 16]
    assert with_fingerprints(documents([])).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, sample_tables):
    plan = plan_of(
        with_fingerprints(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
