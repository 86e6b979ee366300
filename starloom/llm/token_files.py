"""Binary storage for a tokenized corpus, with random access to tokens and no block decoding.

Documents are concatenated into one token stream in ascending `doc_id` order. The `shards` folder
stores that stream in files split at document boundaries, and the `index` Parquet table records each
file's start offset in the stream. The index is written last, so it also marks the output complete.

Shard layout (little-endian):

    8 bytes      SHARD_MAGIC
    int64        number of tokens
    int64        number of documents, n
    int64[n]     document ids
    int64[n+1]   document offsets into the shard's tokens
    ...          the tokens as directly addressable codes (see `direct_codes`)
    1 byte       a line feed
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import balanced_slices, lengths_to_offsets
from starloom.llm.corpus import (
    deduplicate_by_doc_id,
    configure_text_session,
    working_space,
)
from starloom.llm.direct_codes import (
    ArrayReader,
    DirectCodes,
    encode_numbers,
    downcast_unsigned,
    padded,
)
from starloom.llm.tokenizing import TextEncoder, load_encoder_factory, pack_ids
from starloom.operators.ordered import SlicedGroups
from starloom.sources.scratch import materialize

SHARD_MAGIC = b"TOKDAC01"

# Byte offsets of the shard header fields that become index columns.
_HEADER_OFFSETS = {"first_doc_id": 24, "n_tokens": 8}
_TOKENS_PER_BATCH = 1 << 19
_LOOKUP_BLOCK_BITS = 20


class TokenShard:
    """A shard backed by a buffer, such as `numpy.memmap(path, mode="r")` in a training job."""

    def __init__(self, buffer):
        reader = ArrayReader(buffer)
        if reader.take("u1", len(SHARD_MAGIC)).tobytes() != SHARD_MAGIC:
            raise ValueError("not a token shard")
        _, num_docs = reader.take("<i8", 2).tolist()
        self.doc_ids = reader.take("<i8", num_docs)
        self.offsets = reader.take("<i8", num_docs + 1)
        self.tokens = DirectCodes(reader)

    @staticmethod
    def encode(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
        """Serialize tokenized documents in the shard format."""
        header = np.concatenate(
            [[len(ids), len(doc_ids)], doc_ids, lengths_to_offsets(lengths)]
        )
        return SHARD_MAGIC + padded(header.astype("<i8")) + encode_numbers(ids)


class TokenFiles:
    """Reads and writes the token files in `folder`, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = configure_text_session(spark)
        self._shards = f"{folder}/shards"
        self._index = f"{folder}/index"

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str | None = None,
        end_id: int = 0,
        shard_tokens: int = 1 << 22,
    ) -> None:
        """Tokenize a corpus into a new folder, appending `end_id` to each document.

        A shard holds up to `shard_tokens` tokens, or one longer document. A null text is encoded as
        just `end_id`, and an empty corpus produces an empty index. Null and duplicate ids are
        handled as in `deduplicate_by_doc_id`. Columns other than `doc_id` and `text` are ignored.
        """
        encoder_factory = load_encoder_factory(tokenizer_path)

        def encode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for parts in _shard_parts(batches, encoder_factory(), end_id, shard_tokens):
                content = TokenShard.encode(*map(np.concatenate, zip(*parts)))
                yield pa.record_batch({"content": [content]})

        with working_space(self._spark):
            sorted_docs = deduplicate_by_doc_id(
                documents.select("doc_id", "text")
            ).orderBy("doc_id")
            shards = sorted_docs.mapInArrow(encode_shards, "content binary")
            # The text writer preserves raw bytes and commits each task atomically.
            writer = shards.select(F.col("content").cast("string")).write
            writer.option("maxRecordsPerFile", 1).text(self._shards, compression="none")

            fields = (
                _read_int64(offset).alias(name)
                for name, offset in _HEADER_OFFSETS.items()
            )
            headers = materialize(self._contents(self._shards).select("file", *fields))
            stream = SlicedGroups(headers, [], ["first_doc_id"])
            stream.add_running_sum("end", F.col("n_tokens"))
            start = (F.col("end") - F.col("n_tokens")).alias("start")
            stream.rows.select(*headers.columns, start).hint("rebalance").write.parquet(
                self._index
            )

    def index(self) -> DataFrame:
        """Return each shard's `file`, `first_doc_id`, `n_tokens` and `start` in the stream."""
        return self._spark.read.parquet(self._index)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` in the stream, `n_tokens` and `ids`."""
        shards = self._contents(self._shards).join(
            self.index().select("file", "start"), "file"
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return shards.mapInArrow(_read_documents, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token` at each distinct `position`, skipping null and out-of-range positions.

        Only shards that contain a requested position are read, and only their file names are
        collected to the driver.
        """
        position = F.col("position")
        start = F.col("start")
        last = start + F.col("n_tokens") - 1
        first_block, last_block, block = (
            F.shiftright(offset, _LOOKUP_BLOCK_BITS)
            for offset in (start, last, position)
        )
        blocks = self.index().withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        shard_positions = materialize(
            positions.select(position.cast("long"))
            .distinct()
            .join(blocks, (block == F.col("block")) & position.between(start, last))
            .groupBy("file", "start")
            .agg(F.collect_list(position).alias("positions"))
        )
        paths = [
            f"{self._shards}/{row.file}"
            for row in shard_positions.select("file").collect()
        ]
        shards = self._contents(paths).join(shard_positions, "file")
        return shards.mapInArrow(_read_positions, "position long, token long")

    def _contents(self, paths: str | list[str]) -> DataFrame:
        files = self._spark.read.format("binaryFile").load(paths).filter("length > 0")
        return files.select(F.col("_metadata.file_name").alias("file"), "content")


def _read_int64(offset: int) -> Column:
    """Read the little-endian int64 at a byte offset in a shard's `content`."""
    hex_bytes = F.regexp_extract_all(
        F.hex(F.substring("content", offset + 1, 8)), F.lit(".."), 0
    )
    return F.conv(F.array_join(F.reverse(hex_bytes), ""), 16, -10).cast("long")


def _shard_parts(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Tokenize the batches and yield a list of (doc ids, lengths, tokens) chunks per shard."""
    parts, buffered_tokens = [], 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"], end_id)
        doc_ids = batch["doc_id"].to_numpy().copy()
        lengths = np.diff(offsets)
        for chunk in balanced_slices(offsets, min(shard_tokens, _TOKENS_PER_BATCH)):
            tokens = downcast_unsigned(ids[offsets[chunk.start] : offsets[chunk.stop]])
            if parts and buffered_tokens + len(tokens) > shard_tokens:
                yield parts
                parts, buffered_tokens = [], 0
            parts.append((doc_ids[chunk], lengths[chunk], tokens))
            buffered_tokens += len(tokens)
    if parts:
        yield parts


def _open_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, TokenShard]]:
    for batch in batches:
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            yield row, TokenShard(content.as_py())


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, shard in _open_shards(batches):
        for chunk in balanced_slices(shard.offsets, _TOKENS_PER_BATCH):
            offsets = shard.offsets[chunk.start : chunk.stop + 1]
            ids = shard.tokens.at(np.arange(offsets[0], offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[chunk],
                    "start": row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_ids(ids, offsets - offsets[0]),
                }
            )


def _read_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, shard in _open_shards(batches):
        positions = np.array(row["positions"], np.int64)
        tokens = shard.tokens.at(positions - row["start"])
        yield pa.record_batch({"position": positions, "token": tokens.astype(np.int64)})
