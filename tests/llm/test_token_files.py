"""Tests for directly addressable codes (DACs) and DAC-encoded token files."""

import zlib
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.direct_codes import (
    ArrayReader,
    DirectCodes,
    optimal_chunk_widths,
    encode_numbers,
)
from starloom.llm.queries import token_file_round_trip
from starloom.llm.token_files import TokenFiles, TokenShard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    read_input_texts,
    library_ids,
    generate_prose,
    with_faulty_rows,
)
from tests.support import create_df, collect_rows


def _make_direct_codes(numbers) -> DirectCodes:
    return DirectCodes(ArrayReader(encode_numbers(np.array(numbers, np.uint32))))


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=600,
    )
)
def test_direct_codes_support_random_access(numbers):
    assert (
        _make_direct_codes(numbers).at(np.arange(len(numbers))[::-1]).tolist()
        == numbers[::-1]
    )


def test_skewed_values_use_multiple_levels_with_minimal_encoded_size():
    rng = np.random.default_rng(0)
    numbers = rng.zipf(1.3, 200_000).clip(max=50_000).astype(np.uint32)
    positions = rng.integers(0, len(numbers), 50_000)
    assert len(optimal_chunk_widths(numbers)) > 2
    counts_by_bit = [
        len(numbers),
        *((numbers >> bit > 0).sum() for bit in range(1, 16)),
    ]
    layouts = (
        [0, *splits, 16] for n in range(16) for splits in combinations(range(1, 16), n)
    )
    min_bits = min(
        sum(
            counts_by_bit[low] * (high - low + 1.25 * (high < 16))
            for low, high in pairwise(boundaries)
        )
        for boundaries in layouts
    )
    assert len(encode_numbers(numbers)) == pytest.approx(min_bits / 8, abs=256)
    assert (_make_direct_codes(numbers).at(positions) == numbers[positions]).all()


@pytest.mark.parametrize("position", [-1, 3])
def test_out_of_range_position_raises_index_error(position):
    with pytest.raises(IndexError):
        _make_direct_codes([1, 2, 3]).at([position])


def test_token_files_store_corpus_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(seed, 150) for seed in range(20)),
    ]
    expected = [[*library_ids(text), 7] for text in texts]
    stream = [token for ids in expected for token in ids]
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        with_faulty_rows(make_corpus(spark, texts), "content", "start"), None, 7, 1500
    )

    rows = collect_sorted_by_id(files.documents())
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected[:-1]))]

    valid_positions = [*range(0, len(stream) - 1, 97), len(stream) - 1]
    positions_df = create_df(
        spark, zip([*valid_positions, 0, None, -1, len(stream)]), "position long"
    )
    assert collect_rows(files.tokens_at(positions_df)) == [
        (pos, stream[pos]) for pos in valid_positions
    ]

    index = files.index().collect()
    assert len(index) > 5
    for position, shard_count in ((0, 1), (-1, 0)):
        tokens_df = files.tokens_at(create_df(spark, [(position,)], "position long"))
        assert (
            sum("/shards/" in path for path in tokens_df.inputFiles())
            == tokens_df.count()
            == shard_count
        )
    for entry in index:
        shard = TokenShard(np.memmap(tmp_path / "shards" / entry.file, mode="r"))
        assert len(shard.tokens) <= 1500 or len(shard.doc_ids) == 1
        assert (
            shard.tokens.at([entry.n_tokens // 2])
            == stream[entry.start + entry.n_tokens // 2]
        )


def test_preserves_signed_doc_id_order_across_shards(spark, tmp_path):
    doc_ids = [-(2**63), -256, -1, 0, 255, 2**63 - 1]
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        create_df(spark, zip(doc_ids, "abcdef"), "doc_id long, text string"),
        shard_tokens=2,
    )
    assert collect_rows(files.documents(), "doc_id", "start") == list(
        zip(doc_ids, range(0, 12, 2))
    )


def test_empty_corpus_has_no_tokens(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(make_corpus(spark, []))
    assert collect_sorted_by_id(files.documents()) == []
    assert (
        collect_rows(files.tokens_at(create_df(spark, [(0,)], "position long"))) == []
    )


def test_rejects_invalid_shard_format():
    with pytest.raises(ValueError, match="not a token shard"):
        TokenShard(bytes(64))


def test_round_trip_report_on_sample_corpus(spark, exports):
    expected, start = [], 0
    for doc_id, text in read_input_texts(exports["small"]).items():
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_rows(token_file_round_trip(spark, exports["small"])) == expected
