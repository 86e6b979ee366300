"""Tests of the inverted index search and similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jaccard_join
from starloom.llm.arrays import flatten_lists
from starloom.llm.divide_skip import InvertedIndex
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    read_input_texts,
    generate_prose,
    with_faulty_rows,
)
from tests.support import collect_rows


def _shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def _find_similar_pairs(sets: list[frozenset], threshold: Fraction) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, overlap, union_size)
        for a, b, overlap, union_size in candidates
        if overlap >= threshold * union_size
    ]


def _find_connected_components(
    texts, shingle_size: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    sets = [_shingles(text, shingle_size) for text in texts]
    roots = list(range(len(sets)))
    for a, b, _, _ in _find_similar_pairs(sets, threshold):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = [min_root if root == max_root else root for root in roots]
    return list(zip(range(len(sets)), map(len, sets), roots))


def _perturb_text(text: str, seed: int) -> str:
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1),
    st.integers(1, 10),
    st.data(),
)
def test_search_returns_exactly_the_candidates_meeting_min_overlap(
    sets, min_overlap, data
):
    candidate_mask = bytearray(data.draw(st.booleans()) for _ in sets)
    index = InvertedIndex(
        *flatten_lists(pa.array(map(list, sets), pa.list_(pa.int64())))
    )
    overlaps = enumerate(len(sets[0] & other) for other in sets)
    expected = [
        (n, overlap)
        for n, overlap in overlaps
        if candidate_mask[n] and overlap >= min_overlap
    ]
    assert list(index.search(0, min_overlap, candidate_mask)) == expected


@pytest.mark.parametrize("block_shingles", [1500, 200_000])
def test_components_match_brute_force_for_duplicates_chains_and_edge_cases(
    spark, block_shingles
):
    base_text = generate_prose(1, 70)
    chain_words = generate_prose(2, 400).split()
    long_text = generate_prose(3, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(_perturb_text(base_text, seed) for seed in range(40)),
        *(
            " ".join(chain_words[n : n + 100])
            for n in random.Random(0).sample(range(300), 40)
        ),
        *(
            f"{generate_prose(seed, 20)} {generate_prose(4, 40)}"
            for seed in range(100, 120)
        ),
        *[generate_prose(5, 30)] * 20,
        long_text,
        _perturb_text(long_text, 0),
        *("Few\tWORDS here", "few words  here\n", "few words", "É b", "é b"),
        *("1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "p q r s t u", "p q r s t u v"),
    ]
    documents_df = with_faulty_rows(
        make_corpus(spark, texts), "shingles", "cell", "component_id"
    )
    components_df = JaccardJoin(block_shingles=block_shingles).components(documents_df)
    assert collect_rows(components_df) == _find_connected_components(texts)


def test_finds_all_similar_pairs_in_dense_corpus(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 8))) for _ in range(150)
    ]
    join = JaccardJoin(0.6, 1, 1000)
    sets = [_shingles(text, 1) for text in texts]
    members_df, pairs_df = join.pairs(make_corpus(spark, texts))
    representative_ids = [sets.index(shingle_set) for shingle_set in sets]
    assert collect_rows(members_df) == list(
        zip(range(len(sets)), map(len, sets), representative_ids)
    )
    expected = _find_similar_pairs(sets, Fraction(3, 5))
    assert collect_rows(pairs_df) == [
        pair
        for pair in expected
        if pair[0] in representative_ids and pair[1] in representative_ids
    ]
    assert collect_rows(
        join.components(make_corpus(spark, texts))
    ) == _find_connected_components(texts, 1, Fraction(3, 5))


def test_large_near_duplicate_cluster_skips_cross_block_search(spark, monkeypatch):
    monkeypatch.delattr(jaccard_join, "_tiles_across_blocks")
    texts = [_perturb_text(generate_prose(1, 120), seed) for seed in range(1500)]
    components_df = JaccardJoin(block_shingles=20_000).components(
        make_corpus(spark, texts)
    )
    assert collect_rows(components_df, "component_id") == [(0,)] * len(texts)


def test_only_dissimilar_cell_representative_searches_across_blocks(spark, monkeypatch):
    def check_probes_and_build_tiles(cells_df, probes_df):
        assert collect_rows(probes_df, "doc_id") == [(0,)]
        return original(cells_df, probes_df)

    original = jaccard_join._tiles_across_blocks
    monkeypatch.setattr(
        jaccard_join, "_tiles_across_blocks", check_probes_and_build_tiles
    )
    texts = [
        f"{generate_prose(1, 120)} {generate_prose(2, 38)}",
        *(f"{generate_prose(1, 120)} {n} {n}" for n in range(1500)),
    ]
    components_df = JaccardJoin(block_shingles=20_000).components(
        make_corpus(spark, texts)
    )
    assert collect_rows(components_df, "component_id") == [(0,), *[(1,)] * 1500]


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(JaccardJoin().components(make_corpus(spark, []))) == []


def test_near_duplicate_report_matches_brute_force_on_input_documents(spark, exports):
    texts = read_input_texts(exports["small"])
    doc_ids = list(texts)
    expected = [
        (doc_ids[n], size, doc_ids[root])
        for n, size, root in _find_connected_components(texts.values())
    ]
    assert collect_rows(near_duplicate_components(spark, exports["small"])) == expected
