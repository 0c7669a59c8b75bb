from roadtally.llm.line_dedup import drop_common_lines
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FOOTER = "Subscribe to our letter"


def test_keeps_common_line_only_in_last_document():
    docs_df = documents(
        [
            (1, f"first\n \t{FOOTER.upper()}\r\n\nlast\n"),
            (2, f"{FOOTER}\n{FOOTER}"),
            (3, f"{FOOTER}\nmine\n{FOOTER} "),
            (4, f"{FOOTER}!\n\u00a0{FOOTER}"),
        ]
    )
    assert collect_sorted_rows(drop_common_lines(docs_df)) == [
        (1, "first\n\nlast\n", 5, 1),
        (2, "", 2, 2),
        (3, f"{FOOTER}\nmine\n{FOOTER} ", 3, 0),
        (4, f"{FOOTER}!\n\u00a0{FOOTER}", 2, 0),
    ]


def test_measures_length_in_code_points_and_lowercases_only_ascii():
    short_line, long_line = "😀" * 19, "é" * 20
    docs_df = documents(
        [(n, f"  {short_line}  \n{long_line}") for n in (1, 2, 3)]
        + [(4, long_line.upper())]
    )
    assert collect_sorted_rows(drop_common_lines(docs_df), "doc_id", "n_dropped") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_counts_distinct_documents_not_lines_or_rows():
    docs_df = documents(
        [
            (1, f"{FOOTER}\n" * 5),
            (1, f"{FOOTER}\n" * 5),
            (None, FOOTER),
            (None, f"{FOOTER}\nx"),
        ]
    )
    assert collect_sorted_rows(drop_common_lines(docs_df), "n_dropped") == [(0,)] * 4


def test_handles_edge_case_rows_and_conflicting_columns():
    docs_df = documents(
        [
            (None, FOOTER),
            (1, FOOTER),
            (1, FOOTER),
            (1, "other"),
            (2, FOOTER),
            (3, None),
            (4, ""),
        ]
    )
    result_df = drop_common_lines(
        with_conflicting_columns(docs_df, "n_lines", "n_dropped")
    )
    assert_columns_preserved(result_df, "n_lines", "n_dropped")
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (1, "", 1, 1),
        (1, "", 1, 1),
        (1, "other", 1, 0),
        (2, FOOTER, 1, 0),
        (3, None, 1, 0),
        (4, "", 1, 0),
        (None, "", 1, 1),
    ]
    assert drop_common_lines(documents([])).count() == 0


def test_handles_skewed_line_and_very_long_text(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = [(0, f"{FOOTER}\nx\n" * 100_000)] + [
        (n, f"page {n}\n{FOOTER}") for n in range(1, 3000)
    ]
    expected = (
        [(0, "x\n" * 100_000)] + [(n, f"page {n}") for n in range(1, 2999)] + docs[-1:]
    )
    assert (
        collect_sorted_rows(drop_common_lines(documents(docs)), "doc_id", "text")
        == expected
    )
