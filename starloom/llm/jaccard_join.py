"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, using the lowest id as the canonical document.
2. Drop shingles that occur in only one document, since they cannot contribute to an overlap. Then
   prune documents with too few shingles left to reach the threshold, which is most of a corpus.
3. Apply prefix filtering: similar sets must share one of their rarest shingles. The lowest document
   id with that shingle in its prefix identifies a candidate group, or *cell*, so each set is
   shuffled to a few cells rather than once per shingle.
4. Search each cell with an inverted index (`divide_skip`). Large cells are split into blocks, which
   are first searched independently. Only members left outside the cell's largest component then
   query the other blocks, so a large cluster of near-duplicates takes linear work.

Shingles are compared by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    flatten_lists,
    list_array,
    runs,
    mix_hashes,
    align_batches_to_groups,
)
from starloom.llm.corpus import deduplicate_by_doc_id, disable_broadcast, working_space
from starloom.llm.divide_skip import InvertedIndex
from starloom.llm.shingles import shingle_sets
from starloom.operators.components import connected_components
from starloom.operators.skew import lookup
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

_TEXT_BYTES_PER_BUCKET = 8 << 20
# Fixed cost per set, added to its shingle count to limit the number of tiny sets in a block.
_SET_OVERHEAD = 100
_BRIDGES_PER_CELL = 4
_LINK_COLUMNS = ("doc_id", "other_id", "intersection", "union")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `words`-word shingle sets have a similarity of at least `threshold`.

    Each task searches about `block_shingles` shingles at a time. This affects the execution plan
    but not the result. Null or blank texts have an empty set and no links. Null and duplicate ids
    are handled by `deduplicate_by_doc_id`. Columns other than `doc_id` and `text` are ignored.
    """

    threshold: float = 0.75
    words: int = 5
    block_shingles: int = 200_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `n_shingles` and `component_id` (the lowest connected id) for each `doc_id`."""
        with working_space(documents.sparkSession) as persist_result:
            members, sets, cells = self._candidates(documents)
            canonical_ids = members.filter("doc_id = first_copy").select("doc_id")

            def find_components(links: DataFrame) -> DataFrame:
                labels = connected_components(
                    canonical_ids, links.select("doc_id", "other_id")
                )
                return materialize(
                    labels.selectExpr("node AS doc_id", "component AS component_id")
                )

            links = self._search(_tiles_within_blocks(cells), sets, every_link=False)
            labels = find_components(links)
            queries = materialize(
                _outside_largest_component(cells.filter("blocks > 1"), labels)
            )
            if not queries.isEmpty():
                tiles = _tiles_across_blocks(cells, self._in_blocks(queries))
                labels = find_components(
                    links.union(self._search(tiles, sets, every_link=False))
                )
            labels = labels.withColumnRenamed("doc_id", "first_copy")
            return persist_result(
                lookup(members, labels, "first_copy").drop("first_copy")
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the complete join result as two DataFrames, without expanding exact duplicates.

        The first has `n_shingles` and `first_copy` (the lowest id with the same set) per `doc_id`.
        The second has every link `doc_id` < `other_id` between canonical documents, with their
        `intersection` and `union` sizes. It grows quadratically with near-duplicate cluster size.
        """
        with working_space(documents.sparkSession) as persist_result:
            members, sets, cells = self._candidates(documents)
            links = self._search(
                _tiles_across_blocks(cells, cells), sets, every_link=True
            )
            return persist_result(members), persist_result(links.distinct())

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _candidates(
        self, documents: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the canonical id mapping, the candidates' shared shingles, and their cells."""
        texts = deduplicate_by_doc_id(documents.select("doc_id", "text"))
        members = materialize(_find_canonical_docs(texts, self.words))
        numerator, denominator = self._ratio.as_integer_ratio()
        min_overlap = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        sets = materialize(
            materialize(_shared_postings(texts, self.words))
            .join(members.filter("doc_id = first_copy"), "doc_id")
            .groupBy("doc_id", "n_shingles")
            .agg(F.collect_list("shingle").alias("shingles"))
            .withColumn("prefix", F.size("shingles") - min_overlap + 1)
            .filter("prefix > 0")
        )
        return (
            members,
            sets,
            materialize(self._in_blocks(materialize(_assign_cells(sets)))),
        )

    def _search(self, tiles: DataFrame, sets: DataFrame, every_link: bool) -> DataFrame:
        schema = ", ".join(f"`{name}` long" for name in _LINK_COLUMNS)
        return materialize(
            disable_broadcast(tiles)
            .join(sets.drop("prefix"), "doc_id")
            .repartition(get_shuffle_partitions(sets.sparkSession), "tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(partial(_search_tiles, self._ratio, every_link), schema)
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each cell member a `block` by hash and add its cell's block count, `blocks`."""
        members = members.select("cell", "doc_id", "cost")
        num_blocks = F.ceil(F.sum("cost") / self.block_shingles)
        counts = members.groupBy("cell").agg(
            F.least(num_blocks, F.count("*")).alias("blocks")
        )
        block = F.pmod(F.xxhash64("doc_id"), "blocks")
        return lookup(members, counts, "cell").withColumn("block", block)


def _find_canonical_docs(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return `n_shingles` and `first_copy` per `doc_id`. Empty sets never count as duplicates."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = shingle_sets(batch["text"], shingle_size)
            digests = [
                hashlib.sha256(shingles[a:b]).digest()
                for a, b in zip(offsets, offsets[1:])
            ]
            columns = batch["doc_id"], np.diff(offsets), pa.array(digests, pa.binary())
            yield pa.record_batch(
                list(columns), names=["doc_id", "n_shingles", "digest"]
            )

    schema = "doc_id long, n_shingles long, digest binary"
    hashed = materialize(texts.mapInArrow(compute_digests, schema))
    min_ids = (
        hashed.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least"))
    )
    canonical_id = F.coalesce("least", "doc_id").alias("first_copy")
    return lookup(hashed, min_ids, "digest").select(
        "doc_id", "n_shingles", canonical_id
    )


def _shared_postings(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return (`doc_id`, `shingle`) rows for shingles that occur in more than one document.

    Postings are shuffled as arrays into fixed-size buckets. A shingle repeated within a batch is
    known to be shared, so only its first posting goes to its bucket and the rest are salted.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = num_partitions * (
        1 + text_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET)
    )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = shingle_sets(batch["text"], shingle_size)
            doc_ids = batch["doc_id"].to_numpy().repeat(np.diff(offsets))
            is_shared, needs_salt = _duplicate_masks(shingles)
            bucket = (
                mix_hashes((shingles + needs_salt * doc_ids).view(np.uint64))
                % num_buckets
            )
            keys = (2 * bucket + is_shared).astype(np.min_scalar_type(2 * num_buckets))
            order = keys.argsort(kind="stable")
            starts, _ = runs(keys[order])
            bounds = np.append(starts, len(order))
            keys = keys[order[starts]].astype(np.int32)
            yield pa.record_batch(
                {
                    "bucket": keys >> 1,
                    "is_shared": keys & 1 == 1,
                    "doc_ids": list_array(doc_ids[order], bounds),
                    "shingles": list_array(shingles[order], bounds),
                }
            )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        doc_ids, offsets = flatten_lists(bucket["doc_ids"].combine_chunks())
        shingles, _ = flatten_lists(bucket["shingles"].combine_chunks())
        is_shared = (
            bucket["is_shared"].to_numpy().repeat(np.diff(offsets))
            | _duplicate_masks(shingles)[0]
        )
        return pa.table({"doc_id": doc_ids[is_shared], "shingle": shingles[is_shared]})

    schema = "bucket int, is_shared boolean, doc_ids array<long>, shingles array<long>"
    # Sort so that a retried task builds the same batches, keeping bucket assignment deterministic.
    return (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(bucket_postings, schema)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_shared, "doc_id long, shingle long")
    )


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicated values: one including first occurrences, one excluding."""
    order = values.argsort()
    starts, sizes = runs(values[order])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[(sizes > 1).repeat(sizes)]] = True
    is_non_first = is_duplicate.copy()
    duplicates = is_duplicate.nonzero()[0]
    is_non_first[duplicates[np.unique(values[duplicates], return_index=True)[1]]] = (
        False
    )
    return is_duplicate, is_non_first


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Return (`cell`, `doc_id`, `cost`) rows such that any two similar sets share a cell."""
    cost = (F.size("shingles") + _SET_OVERHEAD).alias("cost")
    postings = sets.select("doc_id", "prefix", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count()
    frequency_window = Window.partitionBy("doc_id").orderBy("count", "shingle")
    prefixes = materialize(
        lookup(postings, frequencies, "shingle")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place <= prefix AND count > 1")
        .select("shingle", "doc_id")
    )
    cell = F.min("doc_id").alias("cell")
    cells = prefixes.groupBy("shingle").agg(cell, F.count("*").alias("sets"))
    members = lookup(prefixes, cells.filter("sets > 1"), "shingle", "inner").select(
        "cell", "doc_id"
    )
    return members.distinct().join(sets.select("doc_id", cost), "doc_id")


def _assign_tile(
    df: DataFrame, is_query: bool, is_target: bool, *block_cols: str
) -> DataFrame:
    """Assign each set a tile, within which queries (`asks`) are matched to targets (`listed`)."""
    tile = F.xxhash64("cell", *block_cols).alias("tile")
    return df.select(
        tile, "doc_id", F.lit(is_query).alias("asks"), F.lit(is_target).alias("listed")
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _tiles_within_blocks(cells: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a few hash-sampled members to connect the blocks."""
    sample_keys = (
        F.xxhash64("cell", "doc_id", F.lit(seed)) for seed in range(_BRIDGES_PER_CELL)
    )
    bridges = (
        cells.filter("blocks > 1")
        .groupBy("cell", "blocks")
        .agg(F.array(*(F.min_by("doc_id", key) for key in sample_keys)).alias("drawn"))
        .withColumn("doc_id", F.explode("drawn"))
        .select("cell", "doc_id", _explode_range("blocks").alias("block"))
    )
    return _assign_tile(
        cells.select(bridges.columns).union(bridges).distinct(), True, True, "block"
    )


def _outside_largest_component(
    cells: DataFrame, component_labels: DataFrame
) -> DataFrame:
    """Return the members of each cell that are not yet known to be in its largest component."""
    members = materialize(cells.join(component_labels, "doc_id"))
    sizes = members.groupBy("cell", "component_id").count()
    largest = sizes.groupBy("cell").agg(
        F.max(F.struct("count", "component_id")).alias("largest")
    )
    return lookup(members, largest, "cell").filter(
        "component_id != largest.component_id"
    )


def _tiles_across_blocks(cells: DataFrame, askers: DataFrame) -> DataFrame:
    """Build one tile for each pair of a query block (`askers`) and a target block in its cell."""
    askers = askers.selectExpr("cell", "doc_id", "block AS turn", "blocks AS turns")
    queries = lookup(askers, cells.select("cell", "blocks").distinct(), "cell", "inner")
    targets = lookup(cells, askers.select("cell", "turns").distinct(), "cell", "inner")
    queries = _assign_tile(
        queries.withColumn("block", _explode_range("blocks")),
        True,
        False,
        "turn",
        "block",
    )
    targets = _assign_tile(
        targets.withColumn("turn", _explode_range("turns")),
        False,
        True,
        "turn",
        "block",
    )
    return queries.union(targets)


def _search_tiles(
    threshold: Fraction, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "tile"):
        tiles = map(batch.slice, *runs(batch["tile"].to_numpy()))
        links = (
            link
            for tile in tiles
            for link in _find_tile_links(tile, threshold, every_link)
        )
        columns = np.fromiter(links, (np.int64, len(_LINK_COLUMNS))).T
        yield pa.record_batch(list(columns), names=_LINK_COLUMNS)


def _find_tile_links(
    tile: pa.RecordBatch, threshold: Fraction, every_link: bool
) -> Iterator[tuple]:
    """Yield all links in a tile if `every_link`, otherwise only enough to preserve connectivity."""
    doc_ids, sizes, is_query, is_target = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "n_shingles", "asks", "listed")
    )
    numerator, denominator = threshold.as_integer_ratio()
    shingles, offsets = flatten_lists(tile["shingles"])
    index = InvertedIndex(shingles, offsets)
    n_shared = np.diff(offsets)
    eligible = bytearray(len(tile))
    is_eligible = np.frombuffer(eligible, bool)
    roots = doc_ids.copy()
    for query in is_query.nonzero()[0]:
        min_overlap = -(
            -numerator * (sizes + sizes[query]) // (numerator + denominator)
        )
        is_other = np.where(
            is_query, doc_ids < doc_ids[query], doc_ids != doc_ids[query]
        )
        is_eligible[:] = (
            is_target
            & is_other
            & (min_overlap <= np.minimum(n_shared, n_shared[query]))
        )
        if not is_eligible.any():
            continue
        for other, overlap in index.search(
            query, int(min_overlap[is_eligible].min()), eligible
        ):
            if overlap < min_overlap[other]:
                continue
            yield *sorted(doc_ids[[query, other]]), overlap, sizes[query] + sizes[
                other
            ] - overlap
            if not every_link:
                in_component = (roots == roots[query]) | (roots == roots[other])
                roots[in_component], is_eligible[in_component] = roots[query], False
