"""Test operators whose input tasks fail once and are retried, as happens when an executor is lost."""

import pytest

from roadtally.llm import packing, sharding
from roadtally.llm.line_dedup import drop_common_lines
from roadtally.llm.simhash import drop_near_duplicates
from roadtally.llm.substring_dedup import drop_repeated_passages
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows
from tests.test_task_failures import fail_first_task_attempt


def packed(docs):
    return packing.pack(packing.split_into_pieces(docs))


def sharded(docs):
    return sharding.assign_shards(docs, 3)


@pytest.mark.parametrize(
    "operator",
    [drop_common_lines, drop_repeated_passages, drop_near_duplicates, sharded, packed],
)
def test_task_retries_do_not_change_results(operator):
    docs = documents(
        (n, f"{generate_text(n % 17, 40)}\n{generate_text(100 + n % 2, 40)}")
        for n in range(20)
    )
    assert collect_sorted_rows(
        operator(fail_first_task_attempt(docs))
    ) == collect_sorted_rows(operator(docs))
