"""Pipeline tests on a synthetic corpus in which "zorp" and "blixu" are the toxic terms."""

import pytest

import corpus_pipeline
from roadtally.llm import corpus, simhash, stages, toxicity
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import failing_call, collect_sorted_rows, table

FOOTER = "All rights reserved by nobody at all"
BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = {n: f"{generate_text(n, 40)} plain words" for n in range(40)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 40)} zorp plain blixu words" for n in range(40, 70)
}
DOCS_WITH_FOOTER = {n: f"{generate_text(n, 40)}\n{FOOTER}" for n in (70, 71, 72)}
DUPLICATE_DOCS = {
    73: CLEAN_DOCS[3].upper().replace("É", "é"),
    74: CLEAN_DOCS[4].replace(" ", "  "),
}
CONTAMINATED_DOCS = {
    75: f"{generate_text(75, 30)} {BENCHMARK_ITEM[:90]}x{BENCHMARK_ITEM[92:]}"
}
LONG_DOCS = {76: generate_text(76, 2000)}


@pytest.fixture(scope="module")
def small_corpus(tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DOCS_WITH_FOOTER
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | LONG_DOCS
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in range(65)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_applies_each_stage_and_resumes_after_failure(spark, small_corpus, folder):
    with failing_call(simhash, "drop_near_duplicates"), pytest.raises(OSError):
        corpus_pipeline.run(spark, small_corpus, folder)
    with failing_call(toxicity, "learn_lexicon"):
        pieces_df = corpus_pipeline.run(spark, small_corpus, folder)

    final_docs = (
        CLEAN_DOCS
        | LONG_DOCS
        | DOCS_WITH_FOOTER
        | {n: generate_text(n, 40) for n in (70, 71)}
    )
    expected = [
        CLEAN_DOCS | LONG_DOCS | DOCS_WITH_FOOTER | DUPLICATE_DOCS | CONTAMINATED_DOCS,
        final_docs | DUPLICATE_DOCS | CONTAMINATED_DOCS,
        final_docs | CONTAMINATED_DOCS,
        final_docs,
    ]
    for (name, _), texts in zip(corpus_pipeline.STAGES, expected):
        stage_rows = collect_sorted_rows(spark.read.parquet(f"{folder}/{name}"))
        assert stage_rows == sorted(
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        )
    assert collect_sorted_rows(pieces_df.filter("piece = 0"), "doc_id") == sorted(
        zip(final_docs)
    )
    assert collect_sorted_rows(pieces_df.filter("piece = 1"), "doc_id") == [(76,)]


def test_rejects_stale_stage_output_built_from_different_input(
    spark, small_corpus, tmp_path
):
    work_dir = str(tmp_path / "work")
    low_stage = ("low", lambda spark, docs, data_dir: docs.filter("doc_id < 4"))
    even_stage = ("even", lambda spark, docs, data_dir: docs.filter("doc_id % 2 = 0"))
    assert collect_sorted_rows(
        stages.run_stages(spark, [low_stage, even_stage], small_corpus, work_dir),
        "doc_id",
    ) == [(0,), (2,)]

    with pytest.raises(stages.StaleStageError, match="/low "):
        stages.run_stages(
            spark, [low_stage, even_stage], write_corpus(tmp_path / "other"), work_dir
        )
    with pytest.raises(stages.StaleStageError, match="/even "):
        stages.run_stages(spark, [even_stage], small_corpus, work_dir)
    assert collect_sorted_rows(
        stages.run_stages(spark, [low_stage, even_stage], f"{small_corpus}/", work_dir),
        "doc_id",
    ) == [(0,), (2,)]

    (tmp_path / "work/low").rename(tmp_path / "earlier")
    with pytest.raises(stages.StaleStageError, match="/even "):
        stages.run_stages(spark, [low_stage, even_stage], small_corpus, work_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_of_edge_case_rows(spark, small_corpus, name, stage):
    rows = [
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[1]),
        (None, CLEAN_DOCS[2]),
        (2, None),
        (3, ""),
        (4, generate_text(4, 60_000)),
    ]
    docs_df = with_conflicting_columns(
        table(corpus.DOCUMENTS_SCHEMA, rows),
        "score",
        "n_lines",
        "n_dropped",
        "fingerprint",
    )
    result_df = stage(spark, docs_df, small_corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert_columns_preserved(result_df)
    expected_df = (
        docs_df.filter("doc_id IS DISTINCT FROM 3").distinct()
        if name == "simhash_near_dedup"
        else docs_df
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_cli_handles_empty_corpus(tmp_path, capsys):
    corpus_pipeline.main([write_corpus(tmp_path / "corpus"), str(tmp_path / "work")])
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: 0 rows" for name, _ in corpus_pipeline.STAGES
    ]
