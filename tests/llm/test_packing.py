"""Tests of the cutting-stock solver and the sequence packing built on it."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.cutting_stock import solve_cutting_stock, solve_relaxation
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    library_ids,
    generate_prose,
    with_faulty_rows,
)


def _make_histogram(counts: dict[int, int]) -> np.ndarray:
    return np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T


def _group_contiguous_pieces(
    pieces: list[dict], group_key: str, offset_key: str
) -> dict[int, list[dict]]:
    """Group pieces by `group_key`, asserting that each group is contiguous from `offset_key` 0."""
    groups = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece[group_key], piece[offset_key])
    ):
        groups[piece[group_key]].append(piece)
    for group in groups.values():
        end_offsets = accumulate(piece["length"] for piece in group[:-1])
        assert [piece[offset_key] for piece in group] == [0, *end_offsets]
    return groups


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_meets_demand_exactly_within_capacity(counts):
    lengths, demand = _make_histogram(counts)
    plan = solve_cutting_stock(lengths, demand, 64)
    assert (plan.uses @ plan.patterns == demand).all()
    assert (plan.patterns @ lengths <= 64).all()


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(3, 12), st.integers(1, 100), min_size=1, max_size=3))
def test_lp_relaxation_matches_best_basic_feasible_solution(counts):
    lengths, demand = _make_histogram(counts)
    patterns = [
        p for p in product(range(5), repeat=len(lengths)) if 0 < lengths @ p <= 12
    ]
    bases = (np.array(basis).T for basis in combinations(patterns, len(lengths)))
    solutions = (
        np.linalg.solve(b, demand) for b in bases if abs(np.linalg.det(b)) > 0.5
    )
    optimum = min(solution.sum() for solution in solutions if solution.min() > -1e-9)
    assert solve_relaxation(
        lengths, demand, 12, tolerance=0
    ).uses.sum() == pytest.approx(optimum)


def test_column_generation_outperforms_longest_first_heuristic():
    lengths, demand = _make_histogram({23: 12_000, 26: 6_000, 27: 6_000, 51: 6_000})
    assert solve_relaxation(
        lengths, demand, 100, pricings=0
    ).uses.sum() == pytest.approx(11_000)
    assert solve_cutting_stock(lengths, demand, 100).uses.sum() == 9_000


@pytest.mark.parametrize("capacity", [64, 3001])
def test_every_token_is_packed_into_exactly_one_sequence(spark, capacity):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 5000),
        *(generate_prose(n, n % 37) for n in range(80)),
        *["same"] * 50,
    ]
    documents_df = with_faulty_rows(
        make_corpus(spark, texts), "start", "length", "ids", "rank", "units"
    )
    packed_df = pack_documents(documents_df, capacity, end_id=9)
    pieces = collect_sorted_by_id(packed_df)
    for text, doc_pieces in zip(
        texts, _group_contiguous_pieces(pieces, "doc_id", "start").values(), strict=True
    ):
        token_ids = np.array([*library_ids(text), 9], "<u4")
        assert b"".join(piece["ids"] for piece in doc_pieces) == token_ids.tobytes()
        assert len(doc_pieces) == -(-len(token_ids) // capacity)
        assert {piece["doc_tokens"] for piece in doc_pieces} == {len(token_ids)}
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)

    sequences = _group_contiguous_pieces(pieces, "sequence_id", "offset")
    assert list(sequences) == list(range(len(sequences)))
    for row in assemble_sequences(packed_df, capacity, pad_id=5).collect():
        token_ids = b"".join(piece["ids"] for piece in sequences.pop(row.sequence_id))
        assert (
            row.ids
            == token_ids + np.full(capacity - len(token_ids) // 4, 5, "<u4").tobytes()
        )
    assert not sequences


def test_empty_corpus_returns_no_pieces(spark):
    assert collect_sorted_by_id(pack_documents(make_corpus(spark, []))) == []


def test_padding_is_under_one_percent_on_input_documents(spark, exports):
    pieces = collect_sorted_by_id(packed_pieces(spark, exports["medium"]))
    sequences = _group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    sequence_lengths = [
        sum(piece["length"] for piece in sequence) for sequence in sequences
    ]
    assert max(sequence_lengths) <= 1024
    assert sum(sequence_lengths) > 0.99 * 1024 * len(sequence_lengths)
