import random

import pytest
from pyspark.errors import PySparkException

from roadtally.llm.url_filter import build_index, judge_urls
from tests.llm.support import assert_columns_preserved, with_conflicting_columns
from tests.support import plan_of, collect_sorted_rows, table

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/en/1", "block"),
    ("ads.test", None, "block"),
    ("é.test", "/ü", "block"),
]


def rules(rows):
    return table("host string, path string, verdict string", rows)


def pages(urls):
    return table("page_id bigint, url string", enumerate(urls))


def test_parses_host_and_path_and_applies_longest_matching_rule():
    expected = {
        "https://WWW.Example.ORG/en/17?x=/#/": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?/en/1": ("example.org", "", None, "allow"),
        "http://example.org.test/en/1": ("example.org.test", "/en/1", None, "allow"),
        "x://a..ads.test#top": ("a..ads.test", "", "ads.test", "block"),
        "http://a.test/go/http://ads.test/\n": (
            "a.test",
            "/go/http://ads.test/\n",
            None,
            "allow",
        ),
        "http://é.test/über": ("é.test", "/über", "é.test/ü", "block"),
        "http://É.test/über": ("É.test", "/über", None, "allow"),
        "file:///org/": ("", "/org/", None, "allow"),
        "example.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = judge_urls(pages(expected), build_index(rules(RULES)))
    assert {row[1]: row[2:] for row in collect_sorted_rows(result_df)} == expected
    assert plan_of(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(result_df)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_matches_reference_with_and_without_hash_collisions(digest_bits, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(2, max_labels))
        )
        return host, "".join(
            f"/{segment}"
            for segment in rng.choices(["x", "xy", "z"], k=rng.randint(0, max_depth))
        )

    rule_rows = [
        (*generate_host_and_path(4, 3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    url_parts = [generate_host_and_path(5, 4) for _ in range(500)]

    def reference_match(host, path):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rule_rows
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, "block", None))[1:]

    index = build_index(rules(rule_rows), digest_bits=digest_bits)
    result_df = judge_urls(
        pages(f"http://{host}{path}" for host, path in url_parts),
        index,
        default="block",
    )
    assert [
        row[1:] for row in collect_sorted_rows(result_df, "page_id", "verdict", "rule")
    ] == [reference_match(*parts) for parts in url_parts]
    assert len(index.files) > 1


def test_handles_nulls_duplicates_long_urls_and_conflicting_columns():
    long_url = f"http://{'a.' * 300_000}example.org/en/1{'/b' * 300_000}"
    pages_df = table(
        "page_id bigint, url string",
        [(None, "x://ads.test"), (1, long_url), (2, "x:///"), (2, "x:///")],
    )
    index = build_index(
        with_conflicting_columns(
            rules([*RULES, *RULES, (None, "/", "block"), ("", "", "block")])
        )
    )
    result_df = judge_urls(
        with_conflicting_columns(pages_df, "host", "path", "rule", "verdict"), index
    )
    assert_columns_preserved(result_df, "host", "path", "rule", "verdict")
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
        (2, "allow"),
        (None, "block"),
    ]


def test_handles_empty_inputs():
    assert judge_urls(pages([]), build_index(rules(RULES))).count() == 0
    assert collect_sorted_rows(
        judge_urls(pages(["http://a.org/"]), build_index(rules([]))), "rule", "verdict"
    ) == [(None, "allow")]


@pytest.mark.parametrize(
    "rule", [("a.org", "x", "block"), ("a.org/x", "", "block"), ("a.org", "/", None)]
)
def test_rejects_malformed_rule(rule):
    with pytest.raises(PySparkException, match="not a URL rule"):
        build_index(rules([rule]))


def test_rejects_index_larger_than_max_bytes():
    with pytest.raises(ValueError, match="on each executor"):
        build_index(rules(RULES), max_bytes=100)
