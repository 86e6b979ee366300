"""Count tokens per document for token budgets, data mixtures and length limits."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import BATCH_BYTES, configure_text_session
from starloom.llm.tokenizing import load_encoder_factory


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count without special tokens or truncation.

    Texts are encoded in batches of `batch_bytes`, and long texts are split at safe boundaries. Only
    the counts are returned from the Python workers, and no shuffle is needed.

    All rows are preserved, including duplicates. A null text has zero tokens, and an existing
    `n_tokens` column is replaced.
    """
    configure_text_session(documents.sparkSession)
    encoder_factory = load_encoder_factory(tokenizer_path, batch_bytes)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_factory()
        for texts in batches:
            yield pa.array(encoder.lengths(texts))

    return documents.withColumn("n_tokens", token_count("text"))
