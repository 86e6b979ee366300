"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.tokenizing import resolve_tokenizer_path
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "a",
    "It's they'll  WE'VE 'tis 12,345.67   end  ",
    "one <|endoftext|> two\n <|endoftext|><|endoftext|>three <|endoftext",
    "no  break    wide　 \n  \x85 next\x1c \x1f line \n\nend",
    "日本語のテキスト、句読点。 한국어 текст ελληνικά",
    "👩‍👩‍👧 é é ß İ \x00 nul ﻿ � \U0010ffff ࢏x",
    "a" * 1001,
    "= " * 300 + "." * 257,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences from random syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]

    def generate_word(index: int) -> str:
        separator = ".\n" if index % 40 == 39 else ". " if index % 10 == 9 else " "
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + separator

    return "".join(map(generate_word, range(num_words))).strip()


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of the texts with sequential IDs from 0, in no particular row order."""
    return create_df(spark, enumerate(texts), "doc_id long, text string").repartition(
        num_partitions
    )


def with_faulty_rows(documents_df: DataFrame, *conflicting_columns: str) -> DataFrame:
    """Add a duplicate, a null-text copy and a null-ID copy of every row, plus extra columns."""
    null_col = F.lit(None)
    faulty_df = documents_df.union(documents_df).union(
        documents_df.select("doc_id", null_col)
    )
    faulty_df = faulty_df.union(documents_df.select(null_col, "text"))
    return with_dummy_columns(faulty_df, *conflicting_columns).withColumn(
        "odd. name", F.expr("map('a', 1)")
    )


def with_dummy_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in names})


def read_input_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(None)))


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
