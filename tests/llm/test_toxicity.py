"""Tests for toxicity scoring. The toxic texts and their obfuscated variants are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest

from roadtally.llm import queries, toxicity
from roadtally.llm.lexicon import Lexicon, fold
from roadtally.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    learn_lexicon,
    lexicon_to_df,
    read_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import plan_of, collect_sorted_rows, table

LEXICON = Lexicon(
    {"idiot": 6, "loser": 4, "stupid*": 3, "trash": 2, "shut up": 1},
    ["trash can", "useful idiot"],
)


def find_matched_terms(*texts):
    text_indices, term_indices, _ = LEXICON.matches(pa.array(texts))
    return [
        (int(text_index), list(LEXICON.weights)[term_index])
        for text_index, term_index in zip(text_indices, term_indices)
    ]


def labels(rows):
    return table("doc_id bigint, toxic int", rows)


@pytest.mark.parametrize(
    ("text", "term"),
    [
        ("You IDIOT!", "idiot"),
        ("1d10t", "idiot"),
        ("\u0456d\u0456\u03bft", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("𝐢𝐝𝐢𝐨𝐭", "idiot"),
        ("id\u200bi\u0336ot", "idiot"),
        ("@idiot$$$", "idiot"),
        ("id!ot", "idiot"),
        ("10$3r", "loser"),
        ("7r@5h", "trash"),
        ("$tupidity", "stupid*"),
        ("shut,\n up", "shut up"),
        ("the trash can holds trash", "trash"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert find_matched_terms(text) == [(0, term)]


def test_ignores_partial_words_exceptions_and_cross_document_phrases():
    assert (
        find_matched_terms(
            "closer idiotic", "a Trash-Can", "u5eful idiot", "shut", "up", ""
        )
        == []
    )
    assert fold(pa.array(["In 1337, $5 bought 3 caf\u00e9s!"])).to_pylist() == [
        "in 1337 5 bought 3 cafés"
    ]


def test_score_increases_with_weight_per_word():
    texts = [
        "idiot " * 3,
        "idiot",
        "trash",
        f"idiot {generate_text(1, 5000)}",
        generate_text(1, 10),
    ]
    scores = LEXICON.scores(pa.array(texts)).to_pylist()
    assert scores == sorted(set(scores), reverse=True)
    assert (
        scores[1] == pytest.approx(600 / 701)
        and scores[3] < THRESHOLD
        and scores[4] == 0
    )


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns():
    long_text = f"{generate_text(1, 200_000)} {'idiot ' * 3000}"
    docs = documents(
        [
            (1, "idiot"),
            (1, "idiot"),
            (None, "idiot"),
            (None, "fine"),
            (2, None),
            (3, ""),
            (4, long_text),
        ]
    )
    scored_df = score_toxicity(with_conflicting_columns(docs, "score"), LEXICON)
    assert_columns_preserved(scored_df, "score")
    assert collect_sorted_rows(scored_df.filter("score = 0"), "doc_id") == [
        (2,),
        (3,),
        (None,),
    ]
    assert collect_sorted_rows(drop_toxic(docs, LEXICON)) == [
        (2, None),
        (3, ""),
        (None, "fine"),
    ]
    assert score_toxicity(documents([]), LEXICON).count() == 0


def test_learns_toxic_terms_without_overfitting_to_near_duplicates():
    rng = random.Random(1)
    neutral_words = generate_text(0, 300).split()
    toxic_words = ["zorp", "blixu", "grolax", "grolar", "grolam"]

    def make_text(is_toxic):
        return " ".join(
            rng.choices(neutral_words, k=80) + rng.choices(toxic_words, k=3 * is_toxic)
        )

    rows = [(n, make_text(n % 4 == 0), int(n % 4 == 0)) for n in range(400)]
    rows += [
        (n, f"{generate_text(5, 80)} zorp blixu zorp copy{n}", 1)
        for n in range(400, 420)
    ]
    docs = documents(row[:2] for row in rows)
    labels_df = labels(row[::2] for row in rows)
    lexicon = learn_lexicon(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels_df, "text"),
    )

    unseen_texts = [
        make_text(True),
        f"{make_text(False)} grolad grolaz gr0lap",
        make_text(False),
        " ".join(generate_text(5, 80).split()[:10]),
    ]
    assert [
        score >= THRESHOLD
        for score in lexicon.scores(pa.array(unseen_texts)).to_pylist()
    ] == [True, True, False, False]


@pytest.mark.parametrize(
    "judged", [[], [(1, 1), (1, 0)], [(1, None), (None, 1), (2, 0), (9, 1)]]
)
def test_learns_empty_lexicon_without_both_classes(judged, caplog):
    docs = documents([(1, "idiot"), (2, None), (None, "x")])
    lexicon = learn_lexicon(docs, labels(judged))
    assert lexicon.weights == {} and drop_toxic(docs, lexicon).count() == 3
    assert "The lexicon has no terms" in caplog.text


@pytest.mark.parametrize("lexicon", [LEXICON, Lexicon({}, [])])
def test_lexicon_round_trips_through_dataframe(spark, lexicon):
    assert read_lexicon(lexicon_to_df(spark, lexicon)) == lexicon


def test_read_lexicon_tolerates_nulls_and_duplicates_but_rejects_too_many_terms(
    monkeypatch,
):
    rows = [
        ("zorp", 1),
        ("zorp", 4),
        ("zorp", 4),
        (None, 9),
        ("zorp can", None),
        ("zorp can", None),
    ]
    terms_df = with_conflicting_columns(table("term string, weight int", rows))
    assert read_lexicon(terms_df) == Lexicon({"zorp": 4}, ["zorp can"])
    monkeypatch.setattr(toxicity, "MAX_TERMS", 1)
    with pytest.raises(ValueError, match="at most"):
        read_lexicon(terms_df)


def test_held_out_precision_and_recall(spark, sample_tables):
    folder = sample_tables.replace("sf0.01", "sf0.1")
    true_labels = dict(stored_rows(folder, "labels", "doc_id", "toxic"))
    scored_df = queries.toxicity_scores(spark, folder)
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_df.collect()
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) > 0.9
        and true_positives / (true_positives + pairs.count((0, 1))) > 0.95
    )
    assert plan_of(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(scored_df)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    label_rows = stored_rows(sample_tables, "labels", "doc_id", "toxic")
    flipped_corpus = write_corpus(
        tmp_path,
        documents=stored_rows(sample_tables, "documents", "doc_id", "text"),
        labels=[
            (doc_id, 1, toxic ^ is_held_out(doc_id)) for doc_id, toxic in label_rows
        ],
    )
    scores = collect_sorted_rows(queries.toxicity_scores(spark, sample_tables))
    assert collect_sorted_rows(queries.toxicity_scores(spark, flipped_corpus)) == scores
    assert all(
        row[1] == is_held_out(row[0]) and row[3] == (row[2] >= 0.7) for row in scores
    )
