"""Line deduplication: remove boilerplate lines shared by many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.documents import (
    WHITESPACE_CHARS,
    DOC_KEY_COLUMNS,
    ascii_lower,
    document_key,
    let,
    unwrap_row,
    text_or_empty,
    join_document_facts,
    join_totals,
)
from roadtally.workspace import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and 128-bit hash of each normalized line with at least `min_chars` characters."""

    def hash_line(normalized: Column) -> Column:
        hash_pair = F.struct(
            F.xxhash64(normalized).alias("hash"),
            F.xxhash64(F.lit(1), normalized).alias("second_hash"),
        )
        return F.when(F.length(normalized) >= min_chars, hash_pair)

    line_hashes = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: let(
            ascii_lower(F.btrim(line, F.lit(WHITESPACE_CHARS))), hash_line
        ),
    )
    keyed_docs = docs.select("doc_id", "text", *document_key())
    exploded = keyed_docs.select(
        "doc_id", *DOC_KEY_COLUMNS, F.posexplode(line_hashes).alias("position", "line")
    )
    return exploded.filter(F.isnotnull("line")).select(
        "doc_id", *DOC_KEY_COLUMNS, "position", "line.*"
    )


def _find_common_lines(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return hashes found in at least `min_documents` documents. `keeper` is the doc id that retains the line."""
    return (
        line_hashes.select("hash", F.col("second_hash").alias("common_hash"), "doc_id")
        .distinct()
        .groupBy("hash", "common_hash")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove common lines from `text`, adding `n_lines` (the original line count) and `n_dropped`.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing A-Z. A line
    with at least `min_chars` code points that occurs in at least `min_documents` documents is kept
    only in the document with the largest id, which retains all its occurrences.

    Rows with the same id count as one document, as do all rows with a null id, which ranks lowest.
    Every input row is still returned. A null or empty text counts as one empty line and is unchanged.
    A text whose lines are all dropped becomes empty. Existing columns with the output names are
    overwritten. Empty input produces empty output. Runtime is linear in text length.

    Lines are shuffled as hashes, with hot keys salted. Full texts are shuffled only once.
    """
    line_hashes = materialize(_hash_lines(docs, min_chars))
    common_lines = materialize(_find_common_lines(line_hashes, min_documents))
    dropped_positions = (
        join_totals(line_hashes, common_lines, "hash")
        .filter(F.col("second_hash") == F.col("common_hash"))
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("position").alias("dropped"))
    )

    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    lines = F.split(text_or_empty("row.text"), "\n")
    return unwrap_row(
        join_document_facts(docs, materialize(dropped_positions)),
        text=F.when(F.isnull("dropped"), F.col("row.text")).otherwise(
            let(lines, rebuild_text)
        ),
        n_lines=F.size(lines).cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )
