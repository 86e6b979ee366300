"""Tests for token counts and the NumPy BPE codec against the tokenizer libraries."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm.bpe import BytePairCodec, decode_ids, encode_texts
from starloom.llm.queries import bpe_round_trip, token_counts
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokenizing import (
    ID_TYPE,
    TextEncoder,
    ids_to_array,
    load_encoder_factory,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    read_input_texts,
    library_ids,
    library_tokenizer,
    generate_prose,
    with_faulty_rows,
)
from tests.support import create_df, collect_rows

TEXTS = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000)]
FRAGMENTS = [
    *" \n\t'.,aesZ1=",
    "  ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "ll",
    "é",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec()


@pytest.fixture(scope="module", params=["library", "numpy"])
def encoder(request, codec) -> TextEncoder:
    if request.param == "numpy":
        return TextEncoder(codec.encode, batch_bytes=16)
    return load_encoder_factory(None, batch_bytes=16)()


@settings(max_examples=400, deadline=None)
@given(texts=tricky_texts)
def test_splitting_and_batching_preserve_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoded == list(map(library_ids, texts))
    assert (
        encoder.lengths(pa.array(texts, pa.string())).tolist()
        == np.diff(offsets).tolist()
    )


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("starloom.llm.tokenizing._REMEMBERED_BYTES", 200)
    text = generate_prose(2, 2000)
    assert load_encoder_factory(None, 500)().encode(pa.array([text]))[
        0
    ].tolist() == library_ids(text)


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_arbitrary_ids_matches_library(codec, ids):
    expected = library_tokenizer().decode(ids, skip_special_tokens=False)
    assert codec.decode(np.array(ids, ID_TYPE), np.array([0, len(ids)])) == [expected]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_library(spark, name):
    path = str(resolve_tokenizer_path(None).with_name(name))
    texts = [text or "" for text in TEXTS]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    expected = dict(zip(TEXTS, map(len, encoded)))
    rows = collect_sorted_by_id(
        count_tokens(
            with_faulty_rows(make_corpus(spark, TEXTS, 1), "n_tokens"), path, 10_000
        )
    )
    assert len(rows) == 4 * len(TEXTS)
    assert [row["n_tokens"] for row in rows] == [expected[row["text"]] for row in rows]


def test_encode_decode_round_trip_preserves_all_rows(spark, codec):
    docs_df = with_faulty_rows(make_corpus(spark, TEXTS, 1), "ids", "decoded")
    round_trip_df = decode_ids(encode_texts(docs_df, codec), codec)
    rows = collect_sorted_by_id(round_trip_df.withColumn("ids", ids_to_array("ids")))
    assert len(rows) == 4 * len(TEXTS)
    for row in rows:
        assert (row["ids"], row["decoded"]) == (
            library_ids(row["text"]),
            row["text"] or "",
        )


def test_null_ids_decode_to_empty_string(spark, codec):
    assert collect_rows(
        decode_ids(create_df(spark, [(None,)], "ids binary"), codec), "decoded"
    ) == [("",)]


def test_empty_corpus_returns_no_rows(spark, codec):
    assert (
        collect_sorted_by_id(
            decode_ids(encode_texts(count_tokens(make_corpus(spark, [])), codec), codec)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(str(resolve_tokenizer_path(None).with_name("word_bpe_49k.json")))


def test_token_reports_on_sample_corpus(spark, exports):
    reports = (
        collect_sorted_by_id(report(spark, exports["small"]))
        for report in (token_counts, bpe_round_trip)
    )
    for (doc_id, text), count_row, round_trip_row in zip(
        read_input_texts(exports["small"]).items(), *reports, strict=True
    ):
        ids, data = np.array(library_ids(text), "<u4"), text.encode()
        assert list(count_row.values()) == [doc_id, len(data), len(ids), len(ids) > 512]
        digests = [hashlib.sha256(value).hexdigest() for value in (ids, data)]
        assert list(round_trip_row.values()) == [doc_id, len(ids), *digests]
