"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): a variable-length integer
encoding that supports random access without decoding neighbouring values.

Each value is split into chunks, low bits first, and chunk n is stored in level n. Each level also
has a bitmap marking the values that continue. A value's *rank*, the number of set bits before it,
is its position in the next level. A directory of partial counts gives the rank in constant time.

Layout, little-endian, each array padded to 8 bytes:

    uint64           number of levels
    per level:
      uint64 x 2     bits per chunk, number of chunks
      bytes          bit-packed chunks, plus 8 padding bytes
      except on the last level:
        uint64[]     continuation bitmap
        uint32[]     set bits before each block of four words
        uint8[]      set bits before each word, within its block
"""

from dataclasses import dataclass

import numpy as np

_WORDS_PER_BLOCK = 4
# Per-chunk overhead: one continuation bit plus the amortised cost of the rank directory.
_OVERHEAD_BITS = 1.25
_NUMBERS_PER_BATCH = 1 << 15


def padded(array: np.ndarray) -> bytes:
    """Return the array's bytes, zero-padded to a multiple of 8."""
    return array.tobytes() + bytes(-array.nbytes % 8)


class ArrayReader:
    """Reads consecutive `padded` arrays from a buffer as zero-copy views."""

    def __init__(self, buffer, offset: int = 0):
        self._buffer = buffer
        self._offset = offset

    def take(self, dtype: str, count: int) -> np.ndarray:
        array = np.frombuffer(self._buffer, dtype, count, self._offset)
        self._offset += array.nbytes + -array.nbytes % 8
        return array


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast unsigned integers to the smallest little-endian dtype that fits them."""
    return values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<"), copy=False
    )


def encode_numbers(values: np.ndarray) -> bytes:
    """Encode uint32 values in the layout above, using the chunk widths that minimise size."""
    values = downcast_unsigned(values)
    widths = optimal_chunk_widths(values)
    arrays = [np.array([len(widths)], "<u8")]
    for level, width in enumerate(widths, 1):
        arrays += [np.array([width, len(values)], "<u8"), _pack_low_bits(values, width)]
        if level < len(widths):
            high_bits = values >> width
            has_next_chunk = high_bits > 0
            arrays += _build_rank_bitmap(has_next_chunk)
            values = high_bits[has_next_chunk]
    return b"".join(map(padded, arrays))


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Choose each level's chunk width in bits by dynamic programming over level boundaries."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best_by_start = {n_bits: (0, [])}
    for low in reversed(range(n_bits)):
        count = counts[low]
        best_by_start[low] = min(
            (
                count * (high - low + _OVERHEAD_BITS * (high < n_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_start.items()
        )
    return best_by_start[0][1]


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    parts = []
    for start in range(0, len(values), _NUMBERS_PER_BATCH):
        batch = values[start : start + _NUMBERS_PER_BATCH]
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
            len(batch), -1
        )
        parts.append(np.packbits(bits[:, :width], bitorder="little"))
    return np.concatenate([*parts, np.zeros(8, np.uint8)])


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    bitmap = np.frombuffer(padded(np.packbits(flags, bitorder="little")), "<u8")
    popcounts = np.bitwise_count(bitmap)
    ranks = popcounts.cumsum(dtype=np.int64) - popcounts
    block_ranks = ranks[::_WORDS_PER_BLOCK]
    word_ranks = ranks - block_ranks.repeat(_WORDS_PER_BLOCK)[: len(ranks)]
    return [bitmap, block_ranks.astype("<u4"), word_ranks.astype(np.uint8)]


@dataclass(frozen=True)
class _ContinuationBitmap:
    bitmap: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `positions` that continue, and their next-level positions."""
        # Shift each position's bit to the top, leaving only that bit and those before it.
        prefix_bits = self.bitmap[positions >> 6] << (~positions & 63).view(np.uint64)
        continuing = (prefix_bits.view(np.int64) < 0).nonzero()[0]
        word_indices = positions[continuing] >> 6
        ranks = (
            self.block_ranks[word_indices // _WORDS_PER_BLOCK]
            + self.word_ranks[word_indices]
        )
        return continuing, (
            ranks + np.bitwise_count(prefix_bits[continuing]) - 1
        ).astype(np.int64)


class DirectCodes:
    """A zero-copy, random-access reader for the output of `encode_numbers`."""

    def __init__(self, reader: ArrayReader):
        self._levels = []
        self._continuations = []
        self._counts = []
        for remaining_levels in reversed(range(int(reader.take("<u8", 1)[0]))):
            width, count = map(int, reader.take("<u8", 2))
            chunks = reader.take("u1", -(-count * width // 8) + 8)
            unaligned_words = np.ndarray(len(chunks) - 7, "<i8", chunks, strides=1)
            self._levels.append((width, unaligned_words))
            self._counts.append(count)
            if remaining_levels:
                n_words = -(-count // 64)
                sizes = {
                    "<u8": n_words,
                    "<u4": -(-n_words // _WORDS_PER_BLOCK),
                    "u1": n_words,
                }
                self._continuations.append(
                    _ContinuationBitmap(*map(reader.take, sizes, sizes.values()))
                )

    def __len__(self) -> int:
        return self._counts[0]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at `positions`. Each costs one read and one rank query per level."""
        positions = np.asarray(positions, np.int64)
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"positions must lie in [0, {len(self)})")
        values = np.empty(len(positions), "<u4")
        for start in range(0, len(positions), _NUMBERS_PER_BATCH):
            batch = slice(start, start + _NUMBERS_PER_BATCH)
            values[batch] = self._from_level(0, positions[batch])
        return values

    def _from_level(self, level: int, positions: np.ndarray) -> np.ndarray:
        width, unaligned_words = self._levels[level]
        bit_offsets = positions * width
        values = (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1
        )
        if level < len(self._continuations):
            continuing, next_positions = self._continuations[level].follow(positions)
            values[continuing] |= self._from_level(level + 1, next_positions) << width
        return values
