"""Tests for suffix arrays and repeated passage removal against brute-force implementations."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import flatten_bytes
from starloom.llm.queries import repeated_passages
from starloom.llm.repeats import remove_repeats
from starloom.llm.suffix_array import suffix_arrays
from starloom.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    read_input_texts,
    generate_prose,
    with_faulty_rows,
)
from tests.support import collect_rows


def _brute_force_remove_repeats(texts, length: int) -> list[tuple[list[dict], bytes]]:
    """Return the removed spans and retained bytes for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def _collect_results(df) -> list[tuple[list[dict], bytes]]:
    return [
        (row["removed_spans"], row["kept_bytes"]) for row in collect_sorted_by_id(df)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.binary() | st.lists(st.sampled_from(b"\0ab\xff")).map(bytes), max_size=5
    )
)
def test_suffix_arrays_are_sorted_lexicographically(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    assert suffix_arrays(data, offsets).tolist() == [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]


@pytest.mark.parametrize("passages_per_array", [2, 32])
def test_remove_repeats_matches_brute_force(spark, passages_per_array):
    passage = generate_prose(1, 60)
    long_text = generate_prose(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[5000:9000] + long_text[100:3000],
        *(
            f"{generate_prose(n, n % 30)} {passage} {generate_prose(n + 100, n % 7)}"
            for n in range(10, 70)
        ),
        *[generate_prose(3, 100)] * 40,
        *("x" * size for size in (99, 100, 100, 101)),
        passage[:60],
        passage[60:],
        "abcdefg" * 100,
        generate_prose(4, 12) * 5,
    ]
    conflicting_columns = "start", "data", "removed_spans", "kept_bytes"
    docs_df = with_faulty_rows(make_corpus(spark, texts), *conflicting_columns)
    assert _collect_results(
        remove_repeats(docs_df, 100, passages_per_array)
    ) == _brute_force_remove_repeats(texts, 100)


@pytest.mark.parametrize("length", [1, 12])
def test_dense_overlaps_across_small_batches(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(40)]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert _collect_results(
            remove_repeats(make_corpus(spark, texts), length)
        ) == _brute_force_remove_repeats(texts, length)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    _, second_row = collect_sorted_by_id(
        remove_repeats(make_corpus(spark, ["abcdé", "-abcdè!"]), length=4)
    )
    assert (second_row["kept_bytes"], second_row["kept_text"]) == (b"-\xa8!", "-!")


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_by_id(remove_repeats(make_corpus(spark, []))) == []


def test_repeated_passages_report_on_sample_corpus(spark, exports):
    texts = read_input_texts(exports["small"])
    sizes = [len(text.encode()) for text in texts.values()]
    assert collect_rows(repeated_passages(spark, exports["small"])) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(
            texts, sizes, _brute_force_remove_repeats(texts.values(), 100)
        )
    ]
