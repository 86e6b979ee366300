"""Pack tokenized documents into fixed-length sequences with minimal splitting and padding.

Only documents longer than one sequence are split. A cutting-stock solver computes packing patterns
from the histogram of piece lengths. Pieces are then ranked by length and assigned to pattern slots.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, concat_ranges
from starloom.llm.corpus import deduplicate_by_doc_id, working_space
from starloom.llm.cutting_stock import solve_cutting_stock
from starloom.llm.tokenizing import ID_TYPE, load_encoder_factory, pack_ids
from starloom.operators.keys import number_rows

# Longer sequences use coarser length buckets, which bounds the size of the linear program.
_MAX_LENGTH_CLASSES = 1024


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per document piece, with columns `doc_id`, `start` (token offset in the
    document), `length`, `doc_tokens`, `ids`, `ids_crc32` (checksum of `ids`), `sequence_id`
    (zero-based) and `offset` (token offset in the sequence).

    `end_id` is appended to every document, so a null text yields one token. Null and duplicate IDs
    are handled by `deduplicate_by_doc_id`. Other columns are ignored, and an empty corpus returns
    no rows.
    """
    encoder_factory = load_encoder_factory(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            piece_offsets = np.append(
                offsets[:-1].repeat(piece_counts) + starts, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].to_numpy().repeat(piece_counts),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": token_counts.repeat(piece_counts),
                    "ids": pack_ids(ids, piece_offsets),
                }
            )

    with working_space(documents.sparkSession) as materialize_result:
        texts = deduplicate_by_doc_id(documents.select("doc_id", "text"))
        schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
        pieces = materialize_result(
            texts.mapInArrow(tokenize_and_split, schema).withColumn(
                "ids_crc32", F.crc32("ids")
            )
        )
        assignments = materialize_result(place_pieces(pieces, capacity))
    return pieces.join(assignments, ["doc_id", "start"])


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (`doc_id`, `start`) piece based on its `length`.

    Ties in length are broken by `doc_id` and `start`, so the result is independent of partitioning.
    """
    bucket_width = -(-capacity // _MAX_LENGTH_CLASSES)
    units = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
    )
    bucketed = pieces.select("doc_id", "start", "length", units.alias("units"))
    histogram = np.array(
        sorted(bucketed.groupBy("units").count().collect()), np.int64
    ).reshape(-1, 2)
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(*histogram.T, capacity // bucket_width)
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "doc_id", "start"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    return (
        number_rows(bucketed, "rank", ["units", "doc_id", "start"], after=-1)
        .join(F.broadcast(slots), "units")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % sequences")
        )
        .select("doc_id", "start", "sequence_id", offset.alias("offset"))
    )


def _build_slot_table(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> pa.Table:
    """Map a range of piece ranks to a range of sequences for each (length, pattern) pair.

    There are at most a few patterns per length bucket, regardless of corpus size.
    """
    plan = solve_cutting_stock(lengths, demand, capacity)
    length_idx, pattern_idx = plan.patterns.T.nonzero()
    rank_offsets = lengths_to_offsets(
        plan.patterns[pattern_idx, length_idx] * plan.uses[pattern_idx]
    )
    return pa.table(
        {
            "units": lengths[length_idx],
            "first_rank": rank_offsets[:-1],
            "end_rank": rank_offsets[1:],
            "first_sequence": lengths_to_offsets(plan.uses)[pattern_idx],
            "sequences": plan.uses[pattern_idx],
        }
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `doc_ids`, `lengths` and `ids` padded to `capacity`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )
