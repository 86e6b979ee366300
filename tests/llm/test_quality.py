"""Tests for line rules, document filtering and quality metrics. All example lines are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm.quality import QualityRules, clean_lines
from starloom.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    read_input_texts,
    generate_prose,
    with_faulty_rows,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _brute_force_metrics(text: str | None) -> list:
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def test_each_rule_flags_expected_lines(spark):
    expected = {
        "A sentence ends here.": None,
        'She asked, "Does it?"\r': None,
        "これは文です。": None,
        "A long sentence with a stray word after it. stray": None,
        "Since a > b holds, we may stop.": None,
        " \t": None,
        generate_prose(0, 39)
        + " and the privacy policy was discussed at length.": None,
        "Heading without an end": "punctuation",
        "visit shop.example.com": "punctuation",
        "Buy$$$ now### and*** win.": "punctuation",
        "Home | News | About us.": "navigation",
        "Shop › Shoes › Boots": "navigation",
        "Copyright Example Ltd. All Rights Reserved.": "boilerplate",
    }
    violations_df = make_corpus(spark, expected).select(
        "text", QualityRules().broken_by(F.col("text"))
    )
    assert dict(violations_df.collect()) == expected


def test_rejects_document_when_over_half_its_text_is_removed(spark):
    valid_line = "One two three four five six seven eight nine ten."
    texts = [
        f"{valid_line}\n\n{valid_line[4:14]}.",
        *(f"{valid_line}\n{'x' * (len(valid_line) + n)}" for n in (1, 2)),
    ]
    rows = collect_sorted_by_id(clean_lines(make_corpus(spark, texts)))
    assert [row["kept"] for row in rows] == [True, True, False]
    assert [row["clean_text"] for row in rows] == [texts[0], valid_line, valid_line]


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "b\n"], k=n)) for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_prose(0, 20_000),
        generate_prose(1, 10_000) * 2,
    ]
    rows = collect_sorted_by_id(
        clean_lines(
            with_faulty_rows(make_corpus(spark, texts), "kept", "N_WORDS", "line")
        )
    )
    assert len(rows) == 4 * len(texts)
    for row in rows:
        assert [row[name] for name in METRIC_COLUMNS] == _brute_force_metrics(
            row["text"]
        )
        assert row["kept"] in ({False} if row["base_failed"] else {False, True})


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_by_id(clean_lines(make_corpus(spark, []))) == []


def test_quality_verdicts_agree_with_sample_labels(spark, exports):
    verdicts_df = quality_verdicts(spark, exports["medium"])
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
    rows = collect_sorted_by_id(verdicts_df)
    texts = read_input_texts(exports["medium"])
    for row, text in zip(rows, texts.values(), strict=True):
        assert [row[name] for name in METRIC_COLUMNS] == _brute_force_metrics(text)
    labels_df = spark.read.parquet(f"{exports['medium']}/labels.parquet")
    quality_labels = dict(labels_df.select("doc_id", "quality").collect())
    match_count = sum(row["kept"] == quality_labels.get(row["doc_id"]) for row in rows)
    assert match_count > 0.93 * len(quality_labels)
