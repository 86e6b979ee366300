"""Tests for the corpus pipeline stages, run in sequence. All texts are synthetic."""

import numpy as np

import corpus_pipeline
from starloom.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    library_ids,
    generate_prose,
    with_dummy_columns,
)
from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TO_CYRILLIC = str.maketrans("bdfgklmnprstvzaeiou", "бдфгклмнпрствзаеиоу")
TO_GEORGIAN = str.maketrans("bdfgklmnprstvzaeiouéü", "ბდფგკლმნპრსტვზაეიოუჱჲ")


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_prose(1, 60)
    clean_texts = {n: generate_prose(n, 120) for n in range(100, 110)}
    clean_texts |= {
        n: generate_prose(n, 120).translate(TO_CYRILLIC) for n in range(200, 210)
    }
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | clean_texts
    texts |= {
        110: f"Home | News | About\n{generate_prose(110, 80)}",
        111: clean_texts[100],
        112: f"{clean_texts[101]} More.",
        113: f"{generate_prose(113, 80)}\n{passage}",
        114: f"{passage}\n{generate_prose(114, 80)}",
        115: passage,
        300: generate_prose(300, 120).translate(TO_GEORGIAN),
    }
    languages = [None, "it", "ru", None]
    rows = [
        (n, text, languages[n // 100], None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_dummy_columns(
        create_df(spark, rows * 2, SCHEMA), "kept", "score", "component_id"
    )

    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows = result_df, collect_sorted_by_id(result_df)
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
        assert {(row["kept"], row["score"]) for row in rows} == {
            ("unrelated", "unrelated")
        }
        texts_by_stage[name] = {row["doc_id"]: row["text"] for row in rows}
    assert texts_by_stage["quality_rules"].keys() == {n for n in texts if n >= 100}
    assert texts_by_stage["quality_rules"].keys() - texts_by_stage[
        "language_id"
    ].keys() == {300}
    assert texts_by_stage["language_id"].keys() - texts_by_stage[
        "near_duplicates"
    ].keys() == {111, 112}
    modified_texts = {
        110: generate_prose(110, 80),
        113: texts[113],
        114: f"\n{generate_prose(114, 80)}",
    }
    assert texts_by_stage["repeated_passages"] == clean_texts | modified_texts

    segments = collect_sorted_by_id(
        corpus_pipeline.pack_sequences(spark, docs_df, "").orderBy("start")
    )
    for doc_id, text in texts_by_stage["repeated_passages"].items():
        ids = b"".join(
            segment["ids"] for segment in segments if segment["doc_id"] == doc_id
        )
        assert np.frombuffer(ids, "<u4").tolist() == [*library_ids(text), 0]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path))) == []
