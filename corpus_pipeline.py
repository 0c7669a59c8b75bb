"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER WORK_FOLDER

Each stage writes a Parquet table named after the stage to the work directory. Rerun with the
same directories to resume after a failure.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadtally.llm import stages
from roadtally.session import build_session
from roadtally.workspace import new_scratch_path

STAGES = [
    ("toxicity", stages.without_toxic_documents),
    ("line_dedup", stages.without_common_lines),
    ("simhash_near_dedup", stages.without_near_duplicates),
    ("decontamination", stages.without_benchmark_leaks),
    ("best_fit_packing", stages.packed_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces of those that pass.

    If `work_dir` is omitted, stage outputs go to a new directory under `spark.checkpoint.dir`.
    """
    return stages.run_stages(
        spark, STAGES, sf_dir, work_dir or new_scratch_path(spark, "corpus")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "work", help="folder for the stages' tables, which all executors must share"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.corpus, args.work)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.work}/{name}').count()} rows")


if __name__ == "__main__":
    main()
