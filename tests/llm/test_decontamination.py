import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadtally.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from roadtally.llm.edit_search import find_closest_substring
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import plan_of, collect_sorted_rows, table

# Synthetic benchmark questions.
QUESTION = "Which of the four moons of the planet Orvane has the thickest atmosphere?"
BENCHMARK_ITEM = (
    f"{QUESTION}\nA) Tessaly\nB) Imbrel\nC) Korrowin\nD) None of them has one"
)


def benchmark(rows):
    return table("item_id bigint, text string", rows)


def edits(pattern, text, anywhere=True):
    """Compute the reference Levenshtein distance using dynamic programming.

    Compares `pattern` to the closest substring of `text` if `anywhere` is set, otherwise to all of `text`.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distance, start, end = find_closest_substring(pattern, text)
    assert (
        distance
        == edits(pattern, text)
        == edits(pattern, text[start:end], anywhere=False)
    )


@pytest.mark.parametrize(
    ("error_rate", "block_chars"),
    [(0, 10_000), (0.03, 10_000), (0.1, 300), (0.25, 10_000)],
)
def test_finds_exactly_the_matches_within_error_rate(error_rate, block_chars):
    rng = random.Random(7)

    def generate_letters(count):
        return "".join(rng.choices("abcж", k=count))

    def apply_random_edits(text):
        for _ in range(rng.randint(0, int(len(text) * error_rate) + 3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + generate_letters(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    items = [(n, generate_letters(rng.randint(20, 110))) for n in range(10)]
    docs = [
        (
            n,
            generate_letters(rng.choice([0, 15]))
            + apply_random_edits(rng.choice(items)[1])
            + generate_letters(rng.choice([0, 15])),
        )
        for n in range(100)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in docs
        for item_id, item in items
        if (distance := edits(item, text)) <= len(item) * error_rate + 1e-9
    ]
    leaks_df = find_leaks(
        documents(docs),
        benchmark(items),
        MatchConfig(error_rate, block_chars=block_chars),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "distance") == expected
    assert 30 < len(expected)


def test_ignores_case_accents_and_formatting_and_reports_code_point_spans():
    obfuscated = (
        BENCHMARK_ITEM.upper()
        .replace(" ", " | ")
        .replace("O", "Ó")
        .replace("\n", "\u200b\r\n")
    )
    docs_df = documents(
        [
            (1, f"😀 é… {obfuscated}!"),
            (2, generate_text(1, 50)),
            (3, BENCHMARK_ITEM.replace("thickest", "densest")),
        ]
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, benchmark([(9, BENCHMARK_ITEM)]))
    ) == [
        (1, 9, None, 0, 5, 5 + len(obfuscated)),
        (3, 9, None, 5, 0, len(BENCHMARK_ITEM) - 1),
    ]


def test_matches_long_item_lines_but_not_short_ones():
    docs_df = documents([(1, f"Quiz: {QUESTION}"), (2, "D) None of them has one")])
    items_df = benchmark([(9, BENCHMARK_ITEM)])
    assert collect_sorted_rows(find_leaks(docs_df, items_df), "doc_id", "line") == [
        (1, 0)
    ]
    assert find_leaks(docs_df, items_df, MatchConfig(min_line_chars=None)).count() == 0


def test_match_does_not_span_documents():
    halves_df = table(
        "doc_id bigint, text string", [(1, QUESTION[:37]), (2, QUESTION[37:])]
    ).coalesce(1)
    assert find_leaks(halves_df, benchmark([(9, QUESTION)])).count() == 0


def test_searches_long_and_repetitive_texts_in_full():
    docs_df = documents(
        [(1, f"{generate_text(1, 200_000)} {BENCHMARK_ITEM}"), (2, "ha " * 30_000)]
    )
    leaks_df = find_leaks(docs_df, benchmark([(8, "ha " * 40), (9, BENCHMARK_ITEM)]))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "distance") == [
        (1, 9, 0),
        (2, 8, 0),
    ]


@pytest.mark.parametrize("block_chars", [50, 10_000])
def test_handles_edge_case_rows_and_conflicting_columns(block_chars):
    docs_df = documents(
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (1, "yes"),
            (None, BENCHMARK_ITEM),
            (None, ""),
            (2, None),
            (2, None),
            (3, "?!"),
        ]
    )
    items_df = benchmark(
        [
            (9, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (None, QUESTION),
            (7, None),
            (6, ""),
            (5, "yes"),
            (4, "?" * 40),
        ]
    )
    config = MatchConfig(block_chars=block_chars)

    leaks_df = find_leaks(
        with_conflicting_columns(docs_df, "item_id"),
        with_conflicting_columns(items_df, "doc_id"),
        config,
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (1, 9),
        (1, 9),
        (1, None),
        (1, None),
        (None, 9),
        (None, None),
    ]
    clean_df = drop_contaminated(with_conflicting_columns(docs_df), items_df, config)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "yes"),
        (2, None),
        (2, None),
        (3, "?!"),
        (None, ""),
    ]
    assert_columns_preserved(clean_df)


def test_handles_empty_tables():
    assert find_leaks(documents([]), benchmark([(9, BENCHMARK_ITEM)])).count() == 0
    assert (
        drop_contaminated(documents([(1, BENCHMARK_ITEM)]), benchmark([])).count() == 1
    )


def test_documents_are_not_shuffled(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    assert "Exchange" not in plan_of(
        drop_contaminated(docs_df, benchmark([(9, BENCHMARK_ITEM)]))
    )
