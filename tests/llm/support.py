"""Helpers for building small synthetic corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm import corpus
from tests.support import build_arrow_table, table

DOCS_SCHEMA = "doc_id bigint, text string"
TABLE_SCHEMAS = {
    "documents": corpus.DOCUMENTS_SCHEMA,
    "labels": corpus.LABELS_SCHEMA,
    "benchmark": corpus.BENCHMARK_SCHEMA,
    "pages": corpus.PAGES_SCHEMA,
}

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key_id",
    "key_check",
    "key_0",
    "hash",
    "position",
    "count",
    "salt",
    "first",
    "words",
    "lead",
    "group",
    "number",
    "place",
    "ticket",
    "pool",
    "bucket",
    "root",
    "repeat",
    "dropped",
    "cut",
    "found",
    "entries",
    "a.b c",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic text of random words that is unique to `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghjkmnpqrstuvwé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return table(DOCS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and upper-cased `output_columns`, each with its own name as its value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*CONFLICTING_COLUMNS, *map(str.upper, output_columns)]
        ),
    )


def assert_columns_preserved(df: DataFrame, *output_columns: str) -> None:
    """Assert that the conflicting columns are unchanged and each of `output_columns` appears exactly once."""
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in df.collect()
    } == {tuple(CONFLICTING_COLUMNS)}
    assert [name for name in df.columns if name.lower() in output_columns] == list(
        output_columns
    )


def write_corpus(corpus_dir: Path, **tables: list) -> str:
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    corpus_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
