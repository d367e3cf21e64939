"""Test phrase counts against a naive longest-match parse, and language identification on held-out text."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from notifact.llm import language_id
from notifact.llm.cross_parsing import (
    CHUNK_BYTES,
    TextChunks,
    SuffixAutomaton,
    normalize_letters,
)
from notifact.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from notifact.llm.plans import predicted_languages, read_corpus_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_prose

SCHEMA = "doc_id long, text string, lang string"


def count_phrases_naively(text: str, reference: bytes) -> int:
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()}".encode())
    count = 0
    for start in range(0, len(data), CHUNK_BYTES):
        rest = data[start : start + CHUNK_BYTES]
        while rest:
            rest, count = (
                rest[
                    max(n for n in range(len(rest) + 1) if rest[:n] in reference) or 1 :
                ],
                count + 1,
            )
    return count


@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("aAbcé .", max_size=40), min_size=1, max_size=3),
)
def test_phrase_counts_match_naive_parse(reference, texts):
    texts.append(texts[0] * 20)
    counts = SuffixAutomaton(reference.encode()).phrase_counts(
        TextChunks(*normalize_letters(pa.array(texts)))
    )
    assert counts.tolist() == [
        count_phrases_naively(text, reference.encode()) for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Train a model on two languages with a 30:1 class imbalance, plus duplicate and unusable rows."""
    rows = [
        *((seed, make_prose(seed, 200), "north") for seed in range(30)),
        (30, make_prose(30, 200, "south"), "south"),
    ]
    rows += [rows[0], (40, None, "x"), (41, "12", "y"), (42, "abc", None)]
    return train_language_model(make_documents_df(spark, rows, SCHEMA))


def test_edge_case_rows_are_assigned_a_language_or_und(spark, model):
    labelled = [
        (1, make_prose(100, 8), "north"),
        (None, make_prose(101, 8, "south").upper(), "south"),
        (1, make_prose(100, 8), "north"),
    ]
    mostly_south = (
        2,
        f"{make_prose(102, 2000)} {make_prose(103, 50_000, 'south')}",
        "south",
    )
    edge_cases = [
        (10, text, None if re.search(r"[^\W\d]", text or "") else "und")
        for text in EDGE_CASE_TEXTS
    ]
    predictions = identify_languages(
        make_documents_df(spark, [*labelled, mostly_south, *edge_cases], SCHEMA), model
    ).collect()
    assert model.languages == ["north", "south"] and len(predictions) == 4 + len(
        edge_cases
    )
    for row in predictions:
        assert row.lang_pred in ([row.lang] if row.lang else model.languages)
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_filter_drops_only_unidentified_documents(spark):
    model = LanguageModel(
        {lang: make_prose(0, 3000, lang).encode()[:9000] for lang in ("north", "south")}
    )
    rows = [
        (1, make_prose(1, 20)),
        (1, make_prose(1, 20)),
        (2, make_prose(2, 20, "south")),
    ]
    rows += [(3, None), (4, "1 2 3"), (5, "чужое письмо")]
    filtered_df = drop_unidentified(make_documents_df(spark, rows), model)
    assert filtered_df.columns == make_documents_df(spark, rows).columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 2]


def test_unseen_script_scores_zero_despite_class_imbalance(model):
    assert model.predict(pa.array(["чужое письмо"])).to_pylist()[0]["score"] == 0


def test_ties_resolve_to_first_language_alphabetically():
    tied_model = LanguageModel({"b": b" same text", "a": b" same text"})
    assert tied_model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.0}
    ]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_documents_df(spark, [], SCHEMA))
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    assert (
        identify_languages(docs_df, empty_model).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert [
        row.doc_id for row in drop_unidentified(docs_df, empty_model).collect()
    ] == [1]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            make_documents_df(spark, [(1, "a", "x"), (2, "b", "y")], SCHEMA)
        )


def test_accuracy_on_held_out_documents(spark, medium_data):
    held_out_df = predicted_languages(spark, medium_data).filter("held_out")
    labelled_df = held_out_df.join(read_corpus_table(spark, medium_data), "doc_id")
    outcomes = Counter(
        row.lang == row.lang_pred
        for row in labelled_df.select("lang", "lang_pred").collect()
    )
    assert outcomes[True] >= 0.98 * outcomes.total() > 0
