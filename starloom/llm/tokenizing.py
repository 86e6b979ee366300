"""Tokenizing Arrow arrays of texts in batches of even size, each distinct word only once.

A byte-level BPE tokenizer never lets a token run from a word into the white space, full stop or
comma after it. Those places are *safe boundaries*: cutting a text there changes none of its ids.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    balanced_slices,
    binary_array,
    flatten_bytes,
    is_whitespace,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.llm.corpus import BATCH_BYTES

# A column of token ids holds binary values of numbers of this type, as training code reads them.
ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The white space of Unicode beyond ASCII.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_REMEMBERED_BYTES = 8 << 20
_WORDS_PER_STRING = 64
# The library returns about a hundred bytes per token, so it gets little text at a time.
_BYTES_PER_CALL = 1 << 15

# The ids of some texts, end to end, and their offsets.
Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(path: str | None) -> Path:
    """The given file, or else the default one in the folder that `TOKENIZER_DIR` names."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def is_byte_level_bpe(definition: dict) -> bool:
    """Whether a tokenizer's JSON definition is plain byte-level BPE, which has safe boundaries."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    variations = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, variations))
        and definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and all(map(_is_boundary_safe, definition["added_tokens"]))
    )


def _is_boundary_safe(added_token: dict) -> bool:
    looks_around = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return not looks_around and not re.search(r"[\s.,]", added_token["content"])


def safe_boundaries(data: np.ndarray) -> np.ndarray:
    """For each offset into UTF-8 bytes, the end included: whether it is a safe boundary."""
    blank = is_whitespace(data)
    is_safe = np.zeros(len(data) + 1, bool)
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    stop = (data == ord(".")) | (data == ord(","))
    is_safe[1:-1] = blank[1:] & ~blank[:-1] | stop[1:] & letter[:-1]
    leads = ((data == 0xC2) | (data - np.uint8(0xE1) < 3)).nonzero()[0]
    for space in (chr(point).encode() for point in _UNICODE_SPACES):
        found = leads[leads + len(space) <= len(data)]
        for place, byte in enumerate(space):
            found = found[data[found + place] == byte]
        is_safe[found + len(space)] = False
    return is_safe


class TextEncoder:
    """Cuts texts into pieces, and has `encode_pieces` encode those that it does not remember.

    The pieces are the words between safe boundaries, or whole texts if `may_cut` is false. They go
    in batches of about `batch_bytes`, so one long text takes several batches.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], Encoded],
        may_cut: bool = True,
        batch_bytes: int = BATCH_BYTES,
    ):
        self._encode_pieces = encode_pieces
        self._may_cut = may_cut
        self._batch_bytes = batch_bytes
        self._known = pa.array([], pa.large_binary())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text."""
        batches, first_pieces = self._cut(texts)
        counts = [self._look_up(batch)[1] for batch in batches]
        return np.diff(
            lengths_to_offsets(_concat_arrays(counts, np.int64))[first_pieces]
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """The ids of each text, followed by `end_id` if there is one."""
        batches, first_pieces = self._cut(texts)
        ids, counts = [], []
        for starts, lengths in map(self._look_up, batches):
            ids.append(self._ids[concat_ranges(starts, lengths)])
            counts.append(lengths)
        ids = _concat_arrays(ids, ID_TYPE)
        offsets = lengths_to_offsets(_concat_arrays(counts, np.int64))[first_pieces]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cut(self, texts: pa.Array) -> tuple[Iterator[pa.Array], np.ndarray]:
        """Batches of pieces, and the offsets of the texts counted in pieces."""
        data, offsets = flatten_bytes(texts)
        is_cut = (
            safe_boundaries(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_cut[offsets] = True
        cuts = is_cut.nonzero()[0]
        pieces = binary_array(data, cuts)
        batches = (pieces[batch] for batch in balanced_slices(cuts, self._batch_bytes))
        return batches, cuts.searchsorted(offsets)

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's ids start among the remembered ones, and how many there are."""
        self._forget_latest()
        coded = pieces.dictionary_encode()
        # Searching for the remembered pieces among the batch's keeps the hash table small.
        places = pc.index_in(self._known, coded.dictionary)
        numbers = np.full(len(coded.dictionary), -1)
        numbers[places.drop_null().to_numpy()] = pc.indices_nonzero(
            places.is_valid()
        ).to_numpy()
        unknown = (numbers < 0).nonzero()[0]
        numbers[unknown] = len(self._known) + np.arange(len(unknown))
        self._remember(coded.dictionary.take(unknown))

        starts = self._offsets[numbers]
        which = coded.indices.to_numpy()
        return starts.take(which), (self._offsets[numbers + 1] - starts).take(which)

    def _remember(self, pieces: pa.Array) -> None:
        ids, offsets = self._encode_pieces(pieces)
        self._known = pa.concat_arrays([self._known, pieces])
        self._offsets = np.append(self._offsets, offsets[1:] + len(self._ids))
        self._ids = np.append(self._ids, ids)

    def _forget_latest(self) -> None:
        """Bound the memory. Frequent words tend to be met first, so the earliest ones stay."""
        kept = (
            int(flatten_bytes(self._known)[1].searchsorted(_REMEMBERED_BYTES, "right"))
            - 1
        )
        self._known, self._offsets = self._known[:kept], self._offsets[: kept + 1]
        self._ids = self._ids[: self._offsets[-1]]


def load_encoder_factory(
    path: str | None, batch_bytes: int = BATCH_BYTES
) -> Callable[[], TextEncoder]:
    """Read a `.json` file of tokenizers or a `.model` of sentencepiece, for tasks to start from.

    Tokenizers other than byte-level BPE are given whole texts, as no cut is known to be safe.
    """
    file = resolve_tokenizer_path(path)
    content = file.read_bytes()
    if file.suffix == ".model":
        return lambda: TextEncoder(
            _load_sentencepiece_encoder(content), False, batch_bytes
        )
    definition = json.loads(content)
    if not is_byte_level_bpe(definition):
        return lambda: TextEncoder(
            _load_tokenizers_encoder(content), False, batch_bytes
        )
    sizes = np.array([len(token) for token in token_bytes(definition)])
    return lambda: TextEncoder(
        _with_word_batching(_load_tokenizers_encoder(content), sizes), True, batch_bytes
    )


def token_bytes(definition: dict) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    # The file spells a printable byte as itself, and the other bytes in turn from U+0100.
    stand_ins = dict(enumerate(sorted(set(range(256)).difference(printable)), 0x100))
    spelled = definition["model"]["vocab"].items()
    tokens = {
        number: token.translate(stand_ins).encode("latin-1")
        for token, number in spelled
    }
    tokens |= {
        added["id"]: added["content"].encode() for added in definition["added_tokens"]
    }
    return [tokens.get(number, b"") for number in range(max(tokens) + 1)]


def _load_sentencepiece_encoder(content: bytes) -> Callable[[pa.Array], Encoded]:
    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: _flatten_ids(
        processor.encode(strings_of(texts), num_threads=1)
    )


def _load_tokenizers_encoder(content: bytes) -> Callable[[pa.Array], Encoded]:
    # A task has one core, however many its machine has.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> Encoded:
        calls = (
            texts[some]
            for some in balanced_slices(flatten_bytes(texts)[1], _BYTES_PER_CALL)
        )
        return _flatten_ids(
            encoding.ids
            for strings in map(strings_of, calls)
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        )

    return encode


def _with_word_batching(
    encode: Callable[[pa.Array], Encoded], token_sizes: np.ndarray
) -> Callable[[pa.Array], Encoded]:
    """Spare the library's cost per string by joining words where they meet at a safe boundary."""

    def encode_words(words: pa.Array) -> Encoded:
        data, offsets = flatten_bytes(words)
        is_edge = ~safe_boundaries(data)[offsets]
        is_edge[::_WORDS_PER_STRING] = True
        ids, _ = encode(binary_array(data, offsets[is_edge]))
        return ids, lengths_to_offsets(token_sizes[ids]).searchsorted(offsets)

    return encode_words


def strings_of(texts: pa.Array) -> list[str]:
    """An Arrow array of UTF-8 values as Python strings."""
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _flatten_ids(lists: Iterable[list[int]]) -> Encoded:
    arrays = [np.array(ids, ID_TYPE) for ids in lists]
    return _concat_arrays(arrays, ID_TYPE), lengths_to_offsets(
        np.fromiter(map(len, arrays), np.int64)
    )


def _concat_arrays(parts: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *parts])


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Sequences of ids as the binary values of an id column."""
    data = ids.astype(ID_TYPE, copy=False).view(np.uint8)
    return binary_array(data, offsets * ID_TYPE.itemsize).cast(pa.binary())


def unpack_ids(values: pa.Array) -> Encoded:
    """The inverse of `packed_ids`. Null counts as no ids."""
    data, offsets = flatten_bytes(values)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def ids_to_array(ids: Column | str) -> Column:
    """An id column as arrays of numbers, for use in SQL."""

    @F.arrow_udf("array<long>")
    def unpack(values: pa.Array) -> pa.Array:
        numbers, offsets = unpack_ids(values)
        return list_array(numbers.astype(np.int64), offsets)

    return unpack(ids)
