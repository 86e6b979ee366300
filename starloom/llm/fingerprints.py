"""Document fingerprints by consistent weighted sampling (Ioffe, ICDM 2010), in built-in functions.

Two fingerprints agree in each sample with a probability equal to the generalised Jaccard similarity
of their weighted terms: the sum of the lesser weights over the sum of the greater ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import let, text_or_empty, split_words

# A sample is kept as this many hex digits, so unequal samples agree once in 65,536 times.
_DIGITS = 4


def fingerprint_documents(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 48
) -> DataFrame:
    """The `fingerprint` of each document's lower-cased words, weighted by their counts.

    Null, empty and blank texts all have the same fingerprint. See `fingerprint_terms` for the rest.
    """
    return fingerprint_terms(documents, keys, word_counts(text_or_empty()), samples)


def fingerprint_terms(
    rows: DataFrame, keys: Sequence[str], terms: Column, samples: int = 48
) -> DataFrame:
    """One row per value of `keys`, null included, with a `fingerprint` of `samples` samples in hex.

    `terms` is an array of structs, each a term and its weight. Terms without a positive weight are
    ignored. Rows that share their keys count as one, in which each term has its greatest weight, so
    repeated rows change nothing. Other columns are ignored. Only the samples are shuffled, and not
    even those if the rows are already partitioned by some of the keys.
    """
    names = rows.select(*keys).columns
    # The keys stay separate columns, since a struct of them would hide their partitioning.
    aliases = [f"key_{n}" for n in range(len(names))]
    weighted = rows.select(*keys, F.inline_outer(terms)).toDF(
        *aliases, "term", "weight"
    )
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    hashed = weighted.select(
        *aliases, F.xxhash64("term").alias("term"), weight.alias("weight")
    )
    # The least draw depends on nothing but its term and level, so it stands for both.
    winners = F.expr(
        f"array({', '.join(f'min({_sample_draw_sql(sample)})' for sample in range(samples))})"
    )
    digits = F.transform(
        winners, lambda draw: F.lpad(F.hex(F.xxhash64(draw)), 16, "0")[1:_DIGITS]
    )
    fingerprint = F.lower(F.array_join(digits, "")).alias("fingerprint")
    return hashed.groupBy(*aliases).agg(fingerprint).toDF(*names, "fingerprint")


def _sample_draw_sql(sample: int) -> str:
    """SQL for the draw `c / exp(r * (t + 1 - b))`, at its level `t = floor(ln(weight) / r + b)`.

    From four uniform numbers, `r = -ln(u * v)` and `c = -ln(x * y)` are Gamma(2, 1), and
    `b = ln(v) / ln(u * v)` is uniform and independent of `r`. The draw is then
    `c * u * (u * v) ^ t`, and the level is 0 for `v <= weight < 1 / u`, which spares most terms two
    logarithms.
    """
    hashes = [f"xxhash64(term ^ {2 * sample + half}L)" for half in (0, 1)]
    halves = [
        f"(shiftright({one}, {shift}) & {2**32 - 1})"
        for one in hashes
        for shift in (0, 32)
    ]
    u, v, x, y = (f"(({bits} + 0.5D) * {2.0**-32}D)" for bits in halves)
    level = f"floor(ln({v} / weight) / ln({u} * {v}))"
    power = f"if(weight * {u} < 1 AND {v} <= weight, 1D, pow({u} * {v}, {level}))"
    return f"-ln({x} * {y}) * {u} * {power}"


def word_counts(text: Column) -> Column:
    """An array with the hash and the count of each distinct lower-cased word."""

    def counted(ordered: Column) -> Column:
        places = F.transform(ordered, lambda _, n: n)
        lasts = F.filter(
            places, lambda n: ~ordered[n].eqNullSafe(F.get(ordered, n + 1))
        )

        def run(ends: Column, end: Column, n: Column) -> Column:
            count = end - F.coalesce(F.get(ends, n - 1), F.lit(-1))
            return F.struct(ordered[end].alias("term"), count.alias("weight"))

        return let(
            lasts, lambda ends: F.transform(ends, lambda end, n: run(ends, end, n))
        )

    hashes = F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word))
    return let(F.sort_array(hashes), counted)


def likeness(first: Column | str, second: Column | str) -> Column:
    """The share of samples in which two fingerprints agree; null if either is null."""
    a, b = (
        F.regexp_extract_all(one, F.lit("." * _DIGITS), 0) for one in (first, second)
    )
    agreeing = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda agrees: agrees)
    return F.array_size(agreeing) * _DIGITS / F.length(first)
