"""Compute each text's set of word n-grams (shingles) as 64-bit hashes."""

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    GOLDEN_RATIO,
    balanced_slices,
    flatten_bytes,
    is_whitespace,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int64)
_BYTES_PER_BATCH = 1 << 15


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words produces one shingle, and a null or blank text produces none.
    """
    hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text to complete short shingles and keep shingles from crossing text boundaries.
    padded_hashes = np.insert(hashes, word_offsets[1:].repeat(shingle_size), 0)
    rolling_hashes = np.zeros(max(len(padded_hashes) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded_hashes[i : i + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = word_offsets[:-1] + shingle_size * np.arange(len(word_counts))
    shingles = rolling_hashes[concat_ranges(starts, shingle_counts)].view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)

    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_idx = is_first_occurrence[:-1].nonzero()[0]
    return shingles[distinct_idx], distinct_idx.searchsorted(offsets)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, computed by summing (position, byte) hashes, and the per-text offsets."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    boundaries = np.diff(is_whitespace(data)).nonzero()[0] + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = np.empty(len(starts), np.uint64)
    byte_offsets = lengths_to_offsets(lengths)
    for chunk in balanced_slices(byte_offsets, _BYTES_PER_BATCH):
        positions = concat_ranges(starts[chunk], lengths[chunk])
        positions_in_word = positions - starts[chunk].repeat(lengths[chunk])
        byte_hashes = mix_hashes(
            (positions_in_word << 8 | _LOWER_CASE.take(data[positions])).view(np.uint64)
        )
        hashes[chunk] = np.add.reduceat(
            byte_hashes, byte_offsets[chunk] - byte_offsets[chunk.start]
        )
    return mix_hashes(hashes), starts.searchsorted(offsets)
