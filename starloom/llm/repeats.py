"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is a `length`-byte substring of a document. It is a repeat if the same bytes also occur
in a document with a smaller ID, or earlier in the same document.

A suffix array of a large corpus does not fit on one machine, so windows are first partitioned to
co-locate identical ones. The partition key is the window's *anchor* (minimizer), the minimum hash
of its byte n-grams. Adjacent windows with the same anchor form a *passage*. Identical windows have
the same anchor, so passages whose anchor occurs once contain no repeats, and the rest need one
suffix array per anchor. Anchors only select candidates; the suffix arrays compare the actual bytes.

Documents are deduplicated by SHA-256, and only the first copy is searched. An anchor that still has
too many passages for one array is a *hot key*, and its passages are deduplicated too. If it remains
hot, its passages are repartitioned using longer n-grams, and finally by whole-window hashes, where
a hot key can only contain identical passages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN_RATIO,
    balanced_slices,
    flatten_bytes,
    segment_ids,
    concat_ranges,
    runs,
    align_batches_to_groups,
)
from starloom.llm.corpus import (
    deduplicate_by_doc_id,
    let,
    disable_broadcast,
    text_or_empty,
    working_space,
)
from starloom.llm.suffix_array import suffix_arrays
from starloom.operators.frames import union_all
from starloom.operators.skew import lookup
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

# Sized so that intermediate arrays fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 17
_MIN_ARRAYS_PER_BATCH = 100


def remove_repeats(
    documents: DataFrame, length: int = 100, passages_per_array: int = 32
) -> DataFrame:
    """Remove every byte covered by a repeated window of `length` UTF-8 bytes.

    Adds `removed_spans` (the maximal `[start, end)` byte ranges removed), `kept_bytes` (the
    remaining bytes) and `kept_text` (the remaining text, dropping characters split by a span
    boundary). Windows are matched against the original input and may overlap, so the first
    occurrence of a passage is always preserved.

    A null text is treated as empty. Null and duplicate IDs are handled by `deduplicate_by_doc_id`.
    Existing columns with the output names are replaced.
    """

    @F.arrow_udf("binary")
    def extract_kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _segments_outside_spans(texts, spans)), pa.binary()
        )

    @F.arrow_udf("string")
    def extract_kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = (
            [segment.decode(errors="ignore") for segment in segments]
            for segments in _segments_outside_spans(texts, spans)
        )
        return pa.array(map("".join, decoded), pa.string())

    documents = deduplicate_by_doc_id(documents).drop("removed_spans")
    spans = _repeated_spans(documents, length, passages_per_array)
    return (
        documents.join(disable_broadcast(spans), "doc_id", "left")
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn("kept_bytes", extract_kept_bytes(text_or_empty(), "removed_spans"))
        .withColumn("kept_text", extract_kept_text(text_or_empty(), "removed_spans"))
    )


def _repeated_spans(
    documents: DataFrame, length: int, passages_per_array: int
) -> DataFrame:
    """Return `removed_spans` for each `doc_id` that contains repeats."""
    data = F.col("text").cast("binary").alias("data")
    texts = documents.select("doc_id", F.lit(0).cast("long").alias("start"), data)
    is_hot_key = F.col("occurrences") > passages_per_array
    with working_space(documents.sparkSession) as materialize_result:
        duplicate_spans = _duplicate_document_spans(
            texts.filter(F.length("data") >= length)
        )
        spans, texts_to_search = [duplicate_spans], texts
        if not duplicate_spans.isEmpty():
            texts_to_search = texts.join(
                disable_broadcast(duplicate_spans), "doc_id", "left_anti"
            )
        for gram in (length - 2 * length // 3, length - length // 6, length):
            passages = _extract_passages(
                texts, _find_candidate_positions(texts_to_search, length, gram)
            )
            distinct_passages, duplicate_spans = _split_duplicate_passages(
                passages.filter(is_hot_key), length
            )
            non_skewed_passages = passages.unionByName(distinct_passages).filter(
                ~is_hot_key
            )
            spans += [
                duplicate_spans,
                _find_suffix_array_repeats(non_skewed_passages, length),
            ]
            texts_to_search = texts = distinct_passages.filter(is_hot_key).select(
                "doc_id", "start", "data"
            )
            if texts.isEmpty():
                break
        merged_spans = let(_collect_sorted_spans(), _merge_spans).alias("removed_spans")
        return materialize_result(union_all(spans).groupBy("doc_id").agg(merged_spans))


def _span_columns() -> list[Column | str]:
    return ["doc_id", "start", (F.col("start") + F.length("data")).alias("end")]


def _collect_sorted_spans() -> Column:
    return F.sort_array(F.collect_list(F.struct("start", "end")))


def _duplicate_document_spans(texts: DataFrame) -> DataFrame:
    """Return the full span of each document that duplicates one with a smaller ID."""
    spans = materialize(
        texts.select(*_span_columns(), F.unhex(F.sha2("data", 256)).alias("digest"))
    )
    first_occurrences = spans.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return materialize(
        spans.drop("digest").join(first_occurrences, "doc_id", "left_anti")
    )


def _find_candidate_positions(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return each text's candidate passage positions as `places`, without shuffling the bytes."""
    schema = (
        "doc_id long, start long, offset int, size int, anchor long, recurs boolean"
    )
    anchors = materialize(
        texts.mapInArrow(partial(_find_anchors, length, gram), schema)
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum(1 + F.col("recurs").cast("int")).alias("occurrences"))
        .filter("occurrences > 1")
    )
    return materialize(
        lookup(anchors, materialize(repeated_anchors), "anchor", "inner")
        .groupBy("doc_id", "start")
        .agg(
            F.collect_list(F.struct("offset", "size", "anchor", "occurrences")).alias(
                "places"
            )
        )
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the candidate passages, each with its anchor and the anchor's `occurrences` count."""

    def build_passage(data: Column, position: Column) -> Column:
        return F.struct(
            (F.col("start") + position["offset"]).alias("start"),
            F.substring(data, position["offset"] + 1, position["size"]).alias("data"),
            position["anchor"].alias("anchor"),
            position["occurrences"].alias("occurrences"),
        )

    passages = let(
        F.col("data"),
        lambda data: F.transform(
            "places", lambda position: build_passage(data, position)
        ),
    )
    texts_with_positions = texts.join(
        disable_broadcast(candidates), ["doc_id", "start"]
    )
    return materialize(texts_with_positions.select("doc_id", F.inline(passages)))


def _split_duplicate_passages(
    passages: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Return first occurrences with updated anchor counts, and the spans of their duplicates."""
    first_occurrences = materialize(
        passages.groupBy("anchor", "data")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select("first.*", "data", "anchor")
    )
    anchor_counts = first_occurrences.groupBy("anchor").agg(
        F.count("*").alias("occurrences")
    )

    def merge_duplicate_spans(spans: Column) -> Column:
        """Drop first occurrences (listed twice in the union) and merge consecutive passages."""

        def appears_once(span: Column, i: Column) -> Column:
            return ~span.eqNullSafe(F.get(spans, i - 1)) & ~span.eqNullSafe(
                F.get(spans, i + 1)
            )

        return let(
            F.filter(spans, appears_once), partial(_merge_spans, overlap=length - 1)
        )

    all_spans = union_all(
        df.select(_span_columns()) for df in (passages, first_occurrences)
    )
    duplicate_spans = all_spans.groupBy("doc_id").agg(
        let(_collect_sorted_spans(), merge_duplicate_spans).alias("runs")
    )
    return materialize(
        lookup(first_occurrences, anchor_counts, "anchor")
    ), duplicate_spans.select("doc_id", F.inline("runs"))


def _find_suffix_array_repeats(passages: DataFrame, length: int) -> DataFrame:
    """Find repeated spans within each anchor's passages, batching suffix arrays of similar size."""
    return materialize(
        passages.repartition(get_shuffle_partitions(passages.sparkSession), "anchor")
        .sortWithinPartitions("occurrences", "anchor", "doc_id", "start")
        .mapInArrow(
            partial(_search_suffix_arrays, length), "doc_id long, start long, end long"
        )
    )


def _merge_spans(spans: Column, overlap: int = 0) -> Column:
    """Merge sorted spans that overlap by at least `overlap` bytes. Spans must not be nested."""

    def is_boundary(prev_span: Column, next_span: Column) -> Column:
        return F.coalesce(prev_span.end - overlap < next_span.start, F.lit(True))

    first_spans = F.filter(
        spans, lambda span, i: is_boundary(F.get(spans, i - 1), span)
    )
    last_spans = F.filter(spans, lambda span, i: is_boundary(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _segments_outside_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte segments of each text that are not covered by its spans."""
    for data, removed_spans in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist()
    ):
        boundaries = [
            0,
            *(span[field] for span in removed_spans for field in ("start", "end")),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _find_anchors(
    length: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per passage.

    `recurs` flags passages that contain their anchor more than once and may have internal repeats.
    """
    max_windows = length - gram + 1
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        start_limits = offsets[1:] - length + 1
        if not (start_limits > offsets[:-1]).any():
            continue
        anchors, starts_with_anchor = _window_anchors(data, length, gram)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[np.concatenate([offsets, start_limits]).clip(0, len(anchors))] = (
            True
        )
        boundaries = is_boundary.nonzero()[0]
        # Periodic text keeps the same anchor indefinitely, so cap passages at `max_windows`.
        passage_counts = -(-np.diff(boundaries) // max_windows)
        passage_starts = (
            boundaries[:-1].repeat(passage_counts)
            + concat_ranges(np.zeros_like(passage_counts), passage_counts) * max_windows
        )
        window_counts = np.diff(passage_starts, append=len(anchors))
        starts_with_anchor[passage_starts + window_counts - 1] = False

        text_idx = offsets.searchsorted(passage_starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "start": batch["start"].take(text_idx),
                "offset": (passage_starts - offsets[text_idx]).astype(np.int32),
                "size": (window_counts + length - 1).astype(np.int32),
                "anchor": anchors[passage_starts].view(np.int64),
                "recurs": np.logical_or.reduceat(starts_with_anchor, passage_starts),
            }
        ).filter(passage_starts < start_limits[text_idx])


def _window_anchors(
    data: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum `gram`-byte hash and whether its first n-gram has that hash."""
    anchors = np.empty(len(data) - length + 1, np.uint64)
    starts_with_anchor = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _BYTES_PER_BATCH):
        hashes = data[start : start + _BYTES_PER_BATCH + length - 1] * GOLDEN_RATIO
        for step in _doubling_steps(gram):
            left, right = hashes[:-step], hashes[step:]
            hashes = (left ^ left >> 29) * (GOLDEN_RATIO + 2 * step) + right
        min_hashes = hashes
        for step in _doubling_steps(length - gram + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        anchors[start : start + len(min_hashes)] = min_hashes
        starts_with_anchor[start : start + len(min_hashes)] = (
            min_hashes == hashes[: len(min_hashes)]
        )
    return anchors, starts_with_anchor


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield shifts that grow a rolling window from 1 to `width`, at most doubling it each step."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def _search_suffix_arrays(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans. Passages must be grouped by anchor, each group in corpus order."""
    for batch in align_batches_to_groups(batches, "anchor"):
        group_offsets = np.append(runs(batch["anchor"].to_numpy())[0], len(batch))
        byte_offsets = flatten_bytes(batch["data"])[1][group_offsets]
        batch_bytes = max(
            _BYTES_PER_BATCH, _MIN_ARRAYS_PER_BATCH * int(np.diff(byte_offsets).max())
        )
        for chunk in balanced_slices(byte_offsets, batch_bytes):
            row_offsets = group_offsets[chunk.start : chunk.stop + 1]
            yield _find_passage_repeats(
                batch[row_offsets[0] : row_offsets[-1]],
                row_offsets - row_offsets[0],
                length,
            )


def _find_passage_repeats(
    passages: pa.RecordBatch, group_offsets: np.ndarray, length: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(passages["data"])
    passage_ids = segment_ids(np.diff(offsets))
    suffixes = suffix_arrays(data, offsets[group_offsets])
    windows = suffixes.compress(suffixes + length <= offsets[1:][passage_ids[suffixes]])

    # Identical windows are adjacent in a suffix array. All but the earliest occurrence are repeats.
    window_bytes = np.ndarray(len(data) - length + 1, f"V{length}", data, strides=1)
    starts, sizes = runs(window_bytes[windows])
    repeats = np.sort(
        windows[windows != np.minimum.reduceat(windows, starts).repeat(sizes)]
    )

    starts, sizes = runs(repeats - np.arange(len(repeats)) + passage_ids[repeats])
    row_idx = passage_ids[repeats[starts]]
    start = passages["start"].to_numpy()[row_idx] + repeats[starts] - offsets[row_idx]
    return pa.record_batch(
        {
            "doc_id": passages["doc_id"].take(row_idx),
            "start": start,
            "end": start + sizes + length - 1,
        }
    )
