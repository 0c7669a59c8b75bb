import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadtally.llm import queries, tokens
from roadtally.llm.packing import assemble_sequences, best_fit, split_into_pieces, pack
from roadtally.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenizer_path
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

# Text fragments for which splitting into words could change the tokenization.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\u00a0",
    "\u0301",
    ".",
    ",",
    "...",
    "'",
    "'s",
    "'ll",
    "a",
    "word",
    "É",
    "İ",
    "Σ",
    "7",
    "😀",
    "漢",
    "♪",
    "\x00",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " J",
    "\u030c",
]


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))


def encode_token_ids(text, name=DEFAULT_TOKENIZER):
    return tokenizer(name)[0].encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths, capacity):
    """Yield each item's offset within its best-fit bin, using a linear scan over all bins."""
    loads = []
    for length in lengths:
        load = max((load for load in loads if load + length <= capacity), default=0)
        if load:
            loads.remove(load)
        loads.append(load + length)
        yield load


def count_sequences(packed_df, capacity):
    """Count the sequences, asserting that each is contiguous from offset 0 and within `capacity`."""
    loads = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert max(loads.values()) <= capacity
    return len(loads)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_full_text_tokenization(name, texts):
    ids, offsets = tokenizer(name)[1].encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = Encoder(tokenizer_path())
    for text in (generate_text(seed % 4, 30) for seed in range(12)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_token_ids(text)
        assert 30 <= len(encoder._known_words) <= 50


@given(st.lists(st.integers(1, 37), max_size=200))
def test_best_fit_matches_reference(lengths):
    assert [offset for _, offset in best_fit(lengths, 37)] == list(
        reference_best_fit(lengths, 37)
    )


def test_best_fit_rejects_oversized_piece():
    with pytest.raises(ValueError):
        list(best_fit([9], 8))


def test_pooled_packing_is_deterministic_and_nearly_as_dense_as_single_pass():
    rng = random.Random(1)
    rows = [(n, 0, min(200, int(rng.expovariate(1 / 60)) + 1)) for n in range(4000)]
    pieces_df = table("doc_id bigint, piece int, length bigint", rows)
    single_pass_count = list(
        reference_best_fit(sorted((row[2] for row in rows), reverse=True), 200)
    ).count(0)

    assert count_sequences(pack(pieces_df, 200), 200) == single_pass_count
    pooled_df = pack(pieces_df, 200, pool_size=1000)
    assert count_sequences(pooled_df, 200) <= single_pass_count + 4
    assert collect_sorted_rows(
        pack(pieces_df.repartition(5), 200, pool_size=1000)
    ) == collect_sorted_rows(pooled_df)


def test_edge_case_documents_round_trip_through_sequences():
    docs = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (None, "b"),
        (5, "c d"),
        (5, "c d"),
    ]
    docs.append((6, generate_text(1, 30_000)))
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(docs), "piece", "length"), capacity=16
    )
    packed_df = pack(
        with_conflicting_columns(pieces_df, "sequence_id", "offset"), capacity=16
    )
    assert_columns_preserved(packed_df, "sequence_id", "offset")
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 16)

    restored = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df, *pieces_df.columns[:4], "sequence_id", "offset"
    ):
        assert start == 16 * piece
        restored[doc_id].append(sequences[sequence_id][offset : offset + length])
    for doc_id, text in docs:
        ids = [*encode_token_ids(text), 0]
        expected[doc_id] += [ids[i : i + 16] for i in range(0, len(ids), 16)]
    assert restored == expected and [len(expected[doc_id]) for doc_id in (3, 4)] == [
        1,
        2,
    ]


def test_handles_empty_table():
    assert assemble_sequences(pack(split_into_pieces(documents([])))).count() == 0


def test_packs_sample_corpus(spark, sample_tables):
    expected = []
    for doc_id, text in sorted(
        stored_rows(sample_tables, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode_token_ids(text), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start:][:2048]),
                    zlib.crc32(ids[start:][:2048]),
                )
            )
    packed_df = queries.packed_pieces(spark, sample_tables)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_sequences(packed_df, 2048)
        <= 1.005 * sum(row[3] for row in expected) / 2048 + 1
    )
