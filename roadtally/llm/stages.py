"""Pipeline stages that turn raw documents into training sequences, and a runner for them.

A stage is a function that takes a Spark session, the previous stage's output and the corpus directory.
All stages except `packed_sequences` preserve their input columns. Null ids, null texts, duplicate rows
and empty input are handled as in the underlying operators.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import decontamination, line_dedup, packing, simhash, toxicity
from roadtally.llm.corpus import Corpus
from roadtally.llm.documents import unwrap_row, wrap_row
from roadtally.sinks.folders import Folder
from roadtally.sinks.parquet import build_parquet_writer
from roadtally.workspace import eager_shuffle_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Sidecar file in each stage's table that records the table's `id` and that of its `input`. Parquet readers skip it.
_LINEAGE_FILE = "_origin.json"


class StaleStageError(RuntimeError):
    """Raised when a stage's stored output was not built from its current input."""


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus's training labels. Null texts are kept."""
    corpus = Corpus(spark, data_dir)
    return toxicity.drop_toxic(
        docs, toxicity.learn_lexicon(corpus.documents, corpus.training_labels)
    )


def without_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`. Documents are kept even if all their lines are removed."""
    cleaned_df = line_dedup.drop_common_lines(docs.select("doc_id", "text", wrap_row()))
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            F.col("n_dropped") > 0, F.length("text")
        ).otherwise(F.col("row.n_chars"))
    return unwrap_row(cleaned_df, **updated_columns)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group. Blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark. Null texts are kept."""
    return decontamination.drop_contaminated(docs, Corpus(spark, data_dir).benchmark)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, their checksum and its position in a sequence.

    Null or empty text produces one single-token chunk. Duplicate rows are packed separately.
    """
    return packing.pack(packing.split_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Run the stages in order on the corpus's documents and return the final output.

    Each stage writes a Parquet table to `work_dir` under its own name, which the next stage reads.
    Tables are published atomically, so rerunning after a failure resumes from the first stage with no
    output. If a table was built from a different corpus directory, or its upstream stage has since been
    rerun, `StaleStageError` is raised and the table is left untouched.
    """
    docs = Corpus(spark, data_dir).documents
    output_folder = Folder(spark, work_dir)
    input_id = str(data_dir).rstrip("/")
    for name, stage in stages:
        if not output_folder.has(name):
            with eager_shuffle_cleanup(spark), output_folder.staging() as staging:
                build_parquet_writer(stage(spark, docs, data_dir)).parquet(
                    f"{staging.path}/{name}"
                )
                staging.publish_text(
                    f"{name}/{_LINEAGE_FILE}",
                    json.dumps({"id": uuid.uuid4().hex, "input": input_id}),
                )
                output_folder.publish(f"{staging.path}/{name}", name)
        lineage = json.loads(output_folder.read_text(f"{name}/{_LINEAGE_FILE}"))
        if lineage["input"] != input_id:
            raise StaleStageError(
                f"{output_folder.path}/{name} was made from other documents; remove it and the later stages"
            )
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
        input_id = lineage["id"]
    return docs
