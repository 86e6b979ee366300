"""Tests of language identification on held-out texts."""

import random

import pytest

from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.queries import language_predictions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    with_faulty_rows,
)
from tests.support import create_df

# Synthetic languages. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "ha ke ru sto ven øj",
    "sv": "ha ke ru sto ven äk",
    "es": "mi lo pa de qui ña",
    "pt": "mi lo pa de qui ão",
    "gl": "mi lo pa de qui xe",
    "unlisted": "жи ра ко ну",
}


def _generate_text(language: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def _labelled(spark, rows):
    return create_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, _generate_text(language, seed))
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [("da", _generate_text("da", seed)) for seed in range(30, 2000)]
    rows += [("es", _generate_text("es", 0))] * 1000
    rows += [(None, "no label"), ("nothing", None), ("digits", "123")]
    return fit_language_model(_labelled(spark, rows), max_training_texts=150)


def test_distinguishes_related_languages_despite_class_imbalance(spark, model):
    languages = [language for language in SYLLABLES for _ in range(20)] + ["pt"]
    texts = [
        _generate_text(language, -n) for n, language in enumerate(languages[:-1], 5000)
    ]
    rows = collect_sorted_by_id(
        identify_languages(
            make_corpus(spark, [*texts, _generate_text("pt", 9, 100_000)]), model
        )
    )
    assert [row["lang_pred"] for row in rows] == languages
    assert {row["family"] for row in rows} == {"germanic", "romance", "other"}


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 €"]
    rows = collect_sorted_by_id(
        identify_languages(
            with_faulty_rows(make_corpus(spark, texts), "score", "lang"), model
        )
    )
    assert len(rows) == 4 * len(texts)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("en", "word")], ("en", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(_labelled(spark, rows))
    (row,) = collect_sorted_by_id(identify_languages(make_corpus(spark, ["x"]), model))
    assert (row["lang_pred"], row["score"]) == expected


def test_empty_corpus_returns_no_rows(spark, model):
    assert collect_sorted_by_id(identify_languages(make_corpus(spark, []), model)) == []


def test_held_out_accuracy_on_input_documents(spark, exports):
    documents_df = spark.read.parquet(f"{exports['medium']}/documents.parquet")
    held_out_df = language_predictions(spark, exports["medium"]).filter("held_out")
    rows = collect_sorted_by_id(
        held_out_df.join(documents_df.select("doc_id", "lang"), "doc_id")
    )
    assert len(rows) > 200
    assert sum(row["lang_pred"] == row["lang"] for row in rows) > 0.95 * len(rows)
