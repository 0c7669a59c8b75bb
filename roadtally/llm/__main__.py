"""`python -m roadtally.llm`: apply one operator to a corpus and write the result to a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadtally.llm import (
    decontamination,
    fingerprints,
    line_dedup,
    packing,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from roadtally.llm.corpus import Corpus
from roadtally.llm.lexicon import Lexicon
from roadtally.session import build_session
from roadtally.sinks.parquet import write_table


def _learn_lexicon(corpus: Corpus, args: argparse.Namespace) -> Lexicon:
    if args.lexicon:
        return toxicity.read_lexicon(corpus.spark.read.parquet(args.lexicon))
    return toxicity.learn_lexicon(corpus.documents, corpus.training_labels)


def _find_leaks(corpus: Corpus, args: argparse.Namespace) -> DataFrame:
    return decontamination.find_leaks(
        corpus.documents, corpus.benchmark, decontamination.MatchConfig(args.error_rate)
    )


def _drop_common_lines(corpus: Corpus, args: argparse.Namespace) -> DataFrame:
    return line_dedup.drop_common_lines(
        corpus.documents, min_documents=args.min_documents
    )


def _drop_near_duplicates(corpus: Corpus, args: argparse.Namespace) -> DataFrame:
    return simhash.drop_near_duplicates(
        corpus.documents, max_distance=args.max_distance
    )


def _scan_secrets(corpus: Corpus, args: argparse.Namespace) -> DataFrame:
    ownership = secret_scan.Ownership(args.owner, args.repository)
    return secret_scan.scan_secrets(corpus.documents, ownership).select(
        "doc_id", "secrets"
    )


def _pack_sequences(corpus: Corpus, args: argparse.Namespace) -> DataFrame:
    pieces_df = packing.split_into_pieces(
        corpus.documents, args.tokenizer, args.capacity
    )
    return packing.assemble_sequences(packing.pack(pieces_df, args.capacity))


def _classify_urls(corpus: Corpus, args: argparse.Namespace) -> DataFrame:
    return url_filter.judge_urls(
        corpus.pages, url_filter.build_index(corpus.spark.read.parquet(args.rules))
    )


COMMAND_HANDLERS = {
    "fingerprint": lambda corpus, _: fingerprints.with_fingerprints(corpus.documents),
    "find-leaks": _find_leaks,
    "drop-common-lines": _drop_common_lines,
    "drop-repeated-passages": lambda corpus, args: substring_dedup.drop_repeated_passages(
        corpus.documents, args.words
    ),
    "learn-lexicon": lambda corpus, args: toxicity.lexicon_to_df(
        corpus.spark, _learn_lexicon(corpus, args)
    ),
    "score-toxicity": lambda corpus, args: toxicity.score_toxicity(
        corpus.documents, _learn_lexicon(corpus, args)
    ),
    "drop-near-duplicates": _drop_near_duplicates,
    "pack": _pack_sequences,
    "judge-urls": _classify_urls,
    "scan-secrets": _scan_secrets,
}
COMMANDS = [*COMMAND_HANDLERS, "shard"]

# Maps each command to its (flag, default, help text) tuples. Options without a default take a path.
_OPTIONS = {
    "find-leaks": [
        (
            "--error-rate",
            decontamination.MatchConfig.error_rate,
            "edits allowed per character of an item",
        )
    ],
    "drop-common-lines": [
        (
            "--min-documents",
            line_dedup.MIN_DOCUMENTS,
            "documents that make a line common",
        )
    ],
    "drop-repeated-passages": [
        ("--words", substring_dedup.WINDOW_WORDS, "length of the shortest repeat")
    ],
    "score-toxicity": [
        (
            "--lexicon",
            None,
            "Parquet table of term and weight; else learned from the labels",
        )
    ],
    "drop-near-duplicates": [
        (
            "--max-distance",
            simhash.MAX_DISTANCE,
            "bits in which linked fingerprints may differ",
        )
    ],
    "pack": [
        (
            "--tokenizer",
            None,
            "tokenizer file; else the standard one in $TOKENIZER_DIR",
        ),
        ("--capacity", packing.CAPACITY, "tokens per sequence"),
    ],
    "judge-urls": [("--rules", None, "Parquet table of host, path and verdict")],
    "scan-secrets": [
        (
            "--owner",
            secret_scan.Ownership.owner,
            "column that names a document's owner",
        ),
        (
            "--repository",
            secret_scan.Ownership.repository,
            "column that names its repository",
        ),
    ],
    "shard": [
        ("--shards", 16, "number of shards"),
        ("--seed", 0, "seed of the shuffle"),
    ],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "roadtally.llm", description="Apply one operator to a text corpus."
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "--corpus",
        metavar="DIR",
        required=True,
        help="folder of the corpus's Parquet tables",
    )
    parser.add_argument(
        "--out", metavar="DIR", required=True, help="new Parquet table for the result"
    )
    for command, options in _OPTIONS.items():
        group = parser.add_argument_group(f"for {command}")
        for flag, default, help_text in options:
            if default is None:
                group.add_argument(flag, metavar="PATH", help=help_text)
            else:
                group.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"{help_text}; default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "judge-urls" and not args.rules:
        parser.error("judge-urls needs --rules")

    corpus = Corpus(build_session(), args.corpus)
    if args.command == "shard":
        sharding.write_shards(corpus.documents, args.out, args.shards, args.seed)
    else:
        write_table(COMMAND_HANDLERS[args.command](corpus, args), args.out)
    print(
        f"{corpus.spark.read.schema('doc_id bigint').parquet(args.out).count()} rows written"
    )


if __name__ == "__main__":
    main()
