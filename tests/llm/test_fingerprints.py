"""Tests that weighted MinHash fingerprints estimate the generalised Jaccard similarity."""

import random
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from starloom.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_terms,
    likeness,
    word_counts,
)
from tests.growth.watching import SHUFFLE_EXCHANGE, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_prose,
    with_faulty_rows,
)
from tests.support import create_df, collect_rows


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng, weights = random.Random(0), {}
    for case, max_weight in enumerate([0.5, 3, 3, 1000]):
        weights[case] = [
            [rng.choice([0, 1, 1]) * rng.uniform(0, max_weight) for _ in range(6)]
            for _ in range(2)
        ]
    weights |= {
        4: [[1.0], [4.0]],
        5: [[2.0, 0.0], [0.0, 2.0]],
        6: [[1.0, 7.0], [1.0, 7.0]],
    }
    rows = [
        (
            case,
            trial,
            side,
            [(f"{trial} {term}", weight) for term, weight in enumerate(vector)],
        )
        for case, vectors in weights.items()
        for side, vector in enumerate(vectors)
        for trial in range(300)
    ]
    schema = "case int, trial int, side int, terms array<struct<name: string, amount: double>>"
    keys = ["case", "trial", "side"]
    fingerprints_df = fingerprint_terms(
        create_df(spark, rows, schema), keys, F.col("terms")
    )
    pairs_df = fingerprints_df.groupBy("case", "trial").agg(
        likeness(F.min("fingerprint"), F.max("fingerprint")).alias("likeness")
    )
    for case, collision_rate in pairs_df.groupBy("case").avg("likeness").collect():
        expected = sum(map(min, *weights[case])) / sum(map(max, *weights[case]))
        assert collision_rate == pytest.approx(expected, abs=0.015)


def test_words_are_counted_per_row(spark):
    texts = ["", "b A a\nc a B", generate_prose(0, 20_000)]
    rows = collect_sorted_by_id(
        make_corpus(spark, texts).withColumn(
            "counts", word_counts(F.col("text")).weight
        )
    )
    expected = [sorted(Counter(text.lower().split()).values()) for text in texts]
    assert [sorted(row["counts"]) for row in rows] == expected


def test_same_words_give_same_fingerprint_despite_duplicate_and_null_rows(spark):
    documents_df = make_corpus(spark, [*EDGE_CASE_TEXTS, generate_prose(0, 20_000)])
    baseline_rows = collect_rows(fingerprint_documents(documents_df))
    fingerprints = [fingerprint for _, fingerprint in baseline_rows]
    assert all(
        re.fullmatch("[0-9a-f]{192}", fingerprint) for fingerprint in fingerprints
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints[:8]] == [
        0,
        0,
        0,
        0,
        4,
        4,
        6,
        7,
    ]
    conflicting_columns = "term", "weight", "key", "fingerprint"
    result_df = fingerprint_documents(
        with_faulty_rows(documents_df, *conflicting_columns)
    )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    (null_id, _), *remaining_rows = collect_rows(result_df)
    assert (null_id, remaining_rows) == (None, baseline_rows)


def test_input_partitioned_by_key_is_not_reshuffled(spark):
    documents_df = make_corpus(spark, EDGE_CASE_TEXTS).withColumn(
        "term", F.expr("nullif(doc_id % 2, 0)")
    )
    keys = ["doc_id", "term"]
    fingerprints_df = fingerprint_documents(
        documents_df.union(documents_df).repartition(4, "doc_id"), keys
    )
    assert get_query_plan(fingerprints_df).count(SHUFFLE_EXCHANGE) == 1
    assert fingerprints_df.columns == [*keys, "fingerprint"]
    assert collect_rows(fingerprints_df) == collect_rows(
        fingerprint_documents(documents_df, keys)
    )


def test_similarity_is_high_for_near_duplicates_and_low_for_unrelated_texts(spark):
    texts = [
        generate_prose(seed, 300) + suffix
        for seed in range(20)
        for suffix in ("", generate_prose(99, 30))
    ]
    fingerprints = [
        value
        for _, value in collect_rows(fingerprint_documents(make_corpus(spark, texts)))
    ]
    pairs_df = create_df(
        spark,
        zip(range(40), fingerprints, fingerprints[1:]),
        "doc_id int, a string, b string",
    )
    similarities = [
        value
        for _, value in collect_rows(pairs_df.select("doc_id", likeness("a", "b")))
    ]
    assert mean(similarities[::2]) == pytest.approx(0.9, abs=0.04)
    assert max(similarities[1::2]) < 0.3


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(fingerprint_documents(make_corpus(spark, []))) == []
