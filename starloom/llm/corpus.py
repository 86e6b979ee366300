"""The corpus schema, session settings and scratch space shared by the text operators.

A corpus is a DataFrame with a string column `text`. Cross-document operators also need an integer
column `doc_id`.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import configure_session, overriding
from starloom.sources.scratch import materialize, create_scratch_folder, scratch_scope

BATCH_BYTES = 4 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Configure a session for text, where Arrow batches must be capped by bytes, not rows."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return configure_session(spark)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus stored as `documents.parquet` in a folder."""
    return configure_text_session(spark).read.parquet(f"{folder}/documents.parquet")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, dropping null ids and keeping the row whose text sorts last.

    The duplicate check reads only the ids, so a corpus with unique ids is not shuffled.
    """
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    valid_df = valid_df.withColumn("doc_id", F.col("doc_id").cast("long"))
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    max_row = F.max_by(F.struct("*"), F.struct("text", F.struct("*").cast("string")))
    return materialize(
        valid_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope for an operator, yielding a function that saves results beyond it.

    Shuffle files are cleaned up after each step, and scratch tables when the block exits.
    """
    results_dir = create_scratch_folder(configure_text_session(spark), "results")

    def save_result(df: DataFrame) -> DataFrame:
        path = f"{results_dir}/{uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with scratch_scope(), overriding(spark, _SHUFFLE_CLEANUP_CONF):
        yield save_result


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a smaller join side that still grows with the corpus.

    This keeps the query plan the same at every corpus size.
    """
    return df.hint("shuffle_hash")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda in `body` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
