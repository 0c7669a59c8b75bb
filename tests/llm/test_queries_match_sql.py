"""Check that corpus queries return the same columns, types and rows as their SQL equivalents, where one exists."""

import random

import pytest

from roadtally.llm import queries
from tests.llm.support import generate_text, write_corpus
from tests.support import assert_same_rows, run_sql, arrow_to_tuples

QUERIES_WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    rng = random.Random(1)
    lines = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([0, 1, 3, 4, 4, 20, 20, 34, 35, 50])
    ]
    lines += (
        [f" {line.upper()}\r" for line in lines]
        + [line.replace(" ", "\x0b\t") for line in lines]
        + ["\u00a0😀"]
    )
    texts = [
        None,
        "",
        "\n",
        *("\n".join(rng.choices(lines, k=rng.randint(1, 5))) for _ in range(80)),
    ]
    url_parts = [
        ["http://", "://", ""],
        ["", "A.", "example.", "www.EXAMPLE.", "not"],
        ["org", "com", "É"],
    ]
    url_parts += [
        ["", "/", "/es", "/es/", "/en/12", "/fr/", "/de/ü", ":80/de/"],
        ["", "?/", "#x://com/de/"],
    ]
    urls = [None, *("".join(map(rng.choice, url_parts)) for _ in range(600))]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir, documents=list(enumerate(texts)), pages=list(enumerate(urls))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_tables", "awkward_corpus"])
def test_query_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    expected = run_sql(data_dir, getattr(queries, f"{name.upper()}_SQL"))

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
