"""Bitmap filters that select a small subset of a table without shuffling the remaining rows.

A list of keys or rows quickly becomes too large to broadcast, and joining with it then shuffles the
whole table. A bitmap of the list is much smaller and can be checked during the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize

# A block holds 64 words of 64 bits, so the block limit caps the broadcast at 64 MB.
_WORD_SHIFT, _BLOCK_SHIFT, _LAST_OF_64 = 6, 12, 63
_MOST_BROADCAST_BLOCKS = 2**17
_BITS_PER_KEY = 16
_LEAST_HASH_BITS, _MOST_HASH_BITS = 2**16, 2**28


class Bitmap:
    """A bitmap of non-negative `number` values for each group of the `within` columns."""

    def __init__(self, df: DataFrame, number: Column, within: Sequence[str] = ()):
        self._keys = [*within, "_block"]
        block, word, bit = _bit_address(F.col("_number"))
        word_map = F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
            "_filled"
        )
        words = F.transform(
            F.sequence(F.lit(0), F.lit(_LAST_OF_64)),
            lambda i: F.try_element_at("_filled", i),
        )
        blocks = materialize(
            df.select(*within, number.alias("_number"))
            .select(*within, block.alias("_block"), F.col("_number") % 2**_BLOCK_SHIFT)
            .toDF(*self._keys, "_number")
            .repartition(*self._keys)
            .groupBy(*self._keys, word.alias("_word"))
            .agg(
                F.bit_or(
                    F.call_function("shiftleft", F.lit(1).cast("long"), bit)
                ).alias("_bits")
            )
            .groupBy(*self._keys)
            .agg(word_map)
            .select(*self._keys, words.alias("_words"))
        )
        self._blocks = (
            F.broadcast(blocks) if blocks.count() <= _MOST_BROADCAST_BLOCKS else blocks
        )

    def split(self, df: DataFrame, number: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (matched, unmatched) rows by whether `number` is in the bitmap."""
        block, word, bit = _bit_address(number)
        joined = df.withColumn("_block", block).join(self._blocks, self._keys, "left")
        is_set = F.coalesce(F.bit_get(F.get("_words", word), bit), F.lit(0)) == 1
        return tuple(
            joined.filter(cond).drop("_block", "_words") for cond in (is_set, ~is_set)
        )


def _bit_address(number: Column) -> tuple[Column, Column, Column]:
    """Return a number's block index, word index within the block and bit offset within the word."""
    word = F.shiftright(number, _WORD_SHIFT).bitwiseAND(_LAST_OF_64).cast("int")
    return (
        F.shiftright(number, _BLOCK_SHIFT),
        word,
        number.bitwiseAND(_LAST_OF_64).cast("int"),
    )


class KeySet:
    """The materialized distinct values of a column, with a single-hash Bloom filter over them."""

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.values = materialize(df.select(key).distinct())
        target_bits = self.values.count() * _BITS_PER_KEY
        self._bits = min(max(target_bits, _LEAST_HASH_BITS), _MOST_HASH_BITS)
        self._hashes = Bitmap(self.values, self._slot())

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches (including false positives) and definite non-matches."""
        return self._hashes.split(df, self._slot())

    def rows_in(self, df: DataFrame, *, nulls_match: bool = False) -> DataFrame:
        """Return exactly the rows whose key is in the set, dropping most others before the join."""
        key = F.col(self.key)
        lookup_key = F.col("_wanted")
        join_cond = key.eqNullSafe(lookup_key) if nulls_match else key == lookup_key
        # Use an inner join because Spark would push a semi-join down below the bitmap filter.
        return (
            self.sift(df)[0]
            .join(self.values.toDF("_wanted"), join_cond)
            .drop("_wanted")
        )

    def _slot(self) -> Column:
        key = F.col(self.key).cast(self.values.schema[0].dataType)
        return F.pmod(F.xxhash64(key), F.lit(self._bits))
