"""Byte-level BPE encoding and decoding in numpy, matching the tokenizers library's token ids.

The symbols of many words are stored in one flat array. Each iteration merges the lowest-ranked pair
in every word, then looks up the ranks of new pairs by binary search over the sorted merge keys.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from starloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from starloom.llm.corpus import configure_text_session
from starloom.llm.tokenizing import (
    ID_TYPE,
    Encoded,
    TextEncoder,
    is_byte_level_bpe,
    pack_ids,
    strings_of,
    token_bytes,
    resolve_tokenizer_path,
    unpack_ids,
)

# The byte-level pre-tokenization regex; the placeholders are character classes.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """A byte-level BPE encoder and decoder that stores its merges and vocabulary as arrays."""

    def __init__(self, tokenizer_path: str | None = None):
        file = resolve_tokenizer_path(tokenizer_path)
        config = json.loads(file.read_bytes())
        if not is_byte_level_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        tokens = token_bytes(config)
        self._tokens = pa.array(tokens, pa.large_binary())
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )

        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64
        )
        self._merged_ids = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(keys.argsort(), _NO_MERGE).astype(np.int32)

        self._added_ids = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word = _word_pattern()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode texts as token ids. Added tokens found in a text map directly to their ids."""
        words_per_text = list(map(self._words, strings_of(texts)))
        words = list(chain.from_iterable(words_per_text))
        data, offsets = flatten_bytes(pa.array(words, pa.large_string()))
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        for index in (i for i, word in enumerate(words) if word in self._added_ids):
            symbols[offsets[index]], lengths[index] = self._added_ids[words[index]], 1

        positions = self._merge(
            symbols, concat_ranges(offsets[:-1], lengths), segment_ids(lengths)
        )
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, words_per_text), np.int64)
        )
        return symbols[positions].astype(ID_TYPE), positions.searchsorted(
            offsets[text_offsets]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token id sequences. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        data, starts = flatten_bytes(
            self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        )
        bounds = starts[offsets]
        return [
            data[a:b].tobytes().decode(errors="replace")
            for a, b in zip(bounds, bounds[1:])
        ]

    def _words(self, text: str) -> list[str]:
        first, *rest = self._added.split(text)
        words = self._word.findall(first)
        for added_token, segment in zip(rest[::2], rest[1::2]):
            words += [added_token, *self._word.findall(segment)]
        return words

    def _merge(
        self, symbols: np.ndarray, positions: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Merge the `symbols` at `positions` in place, and return the remaining positions."""
        is_final = np.zeros(len(symbols), bool)
        ranks = np.full(len(positions), _NO_MERGE, np.int32)
        stale = np.arange(len(positions) - 1)
        while len(positions):
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            ranks[stale] = self._ranks_of(
                symbols[positions[stale]], symbols[positions[stale + 1]]
            )
            starts, lengths = runs(word_ids)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(lengths)
            is_active = min_ranks != _NO_MERGE
            is_final[positions[~is_active]] = True

            pair_starts = _drop_overlapping_pairs(
                (is_active & (ranks == min_ranks)).nonzero()[0]
            )
            symbols[positions[pair_starts]] = self._merged_ids[ranks[pair_starts]]
            ranks[pair_starts], is_active[pair_starts + 1] = _NO_MERGE, False
            active = is_active.nonzero()[0]
            positions = positions[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            merged = is_active.cumsum()[pair_starts] - 1
            stale = np.concatenate(
                [merged[merged > 0] - 1, merged[merged < len(active) - 1]]
            )
        return is_final.nonzero()[0]

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = self._pair_keys.searchsorted(keys)
        ranks = np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_MERGE
        )
        return ranks[pairs.indices.to_numpy()]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run, as in `aaaa`, starting with the leftmost."""
    run_starts, run_lengths = runs(pair_starts - np.arange(len(pair_starts)))
    return pair_starts[concat_ranges(np.zeros_like(run_starts), run_lengths) & 1 == 0]


def _word_pattern() -> re.Pattern:
    """Compile the pre-tokenization regex.

    Regex engines differ in Unicode version, so the character classes come from `tokenizers`.
    """
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    chunks = [characters[i : i + 0x10000] for i in range(0, len(characters), 0x10000)]

    def expand_char_class(name: str) -> str:
        find_runs = Split(Regex(f"{name}+"), "removed", invert=True).pre_tokenize_str
        return "".join(
            f"{run[0]}-{run[-1]}" for chunk in chunks for run, _ in find_runs(chunk)
        )

    letter, number, space = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(_WORD_PATTERN.format(letter=letter, number=number, space=space))


def encode_texts(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize `text` into `ids`, packed as little-endian 32-bit integers, without a shuffle.

    Rows are not deduplicated. A null text yields no ids, and an existing `ids` column is replaced.
    """
    configure_text_session(documents.sparkSession)

    @F.arrow_udf("binary")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(codec.encode)
        for texts in batches:
            yield pack_ids(*encoder.encode(texts))

    return documents.withColumn("ids", bpe_encode("text"))


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace `decoded`: the text of `ids`, special tokens included; empty for null."""
    configure_text_session(df.sparkSession)

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            yield pa.array(codec.decode(*unpack_ids(packed_ids)), pa.string())

    return df.withColumn("decoded", bpe_decode("ids"))
