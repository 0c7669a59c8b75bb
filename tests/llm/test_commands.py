from pathlib import Path

import pytest

from roadtally.llm.__main__ import COMMANDS, main
from roadtally.llm.toxicity import EXCEPTIONS
from tests.llm.support import generate_text, write_corpus
from tests.support import collect_sorted_rows, table

# Output row counts for commands that do not write one row per document.
EXPECTED_ROW_COUNTS = {
    "find-leaks": 1,
    "drop-near-duplicates": 2,
    "pack": 1,
    "judge-urls": 1,
    "learn-lexicon": len(EXCEPTIONS),
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_output_and_is_documented_in_readme(command, tmp_path, capsys):
    docs = [
        (1, generate_text(1, 40)),
        (2, generate_text(1, 40)),
        (3, generate_text(2, 40)),
    ]
    corpus_dir = write_corpus(
        tmp_path / "corpus",
        documents=docs,
        benchmark=docs[2:],
        pages=[(1, "http://a.test/")],
    )
    table(
        "host string, path string, verdict string", [("test", "/", "block")]
    ).write.parquet(f"{tmp_path}/rules")

    main(
        [
            command,
            "--corpus",
            corpus_dir,
            "--rules",
            f"{tmp_path}/rules",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert (
        capsys.readouterr().out
        == f"{EXPECTED_ROW_COUNTS.get(command, len(docs))} rows written\n"
    )
    assert f"| `{command}` |" in (Path(__file__).parents[2] / "README.md").read_text()


def test_learned_lexicon_scores_unlabelled_corpus(spark, tmp_path):
    # "zorp" is a made-up toxic term.
    docs = [(n, generate_text(n, 40) + " zorp" * (n % 2)) for n in range(60)]
    labelled_dir = write_corpus(
        tmp_path / "labelled", documents=docs, labels=[(n, 1, n % 2) for n in range(60)]
    )
    unlabelled_dir = write_corpus(
        tmp_path / "unlabelled", documents=[(1, "what a z0rp"), (2, "what a day")]
    )

    main(["learn-lexicon", "--corpus", labelled_dir, "--out", f"{tmp_path}/lexicon"])
    main(
        [
            "score-toxicity",
            "--corpus",
            unlabelled_dir,
            "--lexicon",
            f"{tmp_path}/lexicon",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").filter("score >= 0.7"), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("arguments", "condition", "expected"),
    [
        ("drop-common-lines --min-documents 2", "n_dropped = 1", [1]),
        ("drop-repeated-passages --words 5", "n_removed = 7", [1, 2]),
        ("find-leaks --error-rate 0", "true", []),
        ("scan-secrets --owner lang", "secrets[0].status = 'shared'", [1, 2]),
    ],
)
def test_cli_option_is_passed_to_operator(
    spark, tmp_path, arguments, condition, expected
):
    # This is a dummy password, not a real credential.
    text = "log in to the machine with password=k3Jx9Qp2Lm"
    docs = [(1, text, "en", "web"), (2, text, "de", "web")]
    items = [(1, text.replace("machine", "machines"))]
    corpus_dir = write_corpus(tmp_path / "corpus", documents=docs, benchmark=items)

    main([*arguments.split(), "--corpus", corpus_dir, "--out", f"{tmp_path}/out"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").filter(condition), "doc_id"
    ) == list(zip(expected))
