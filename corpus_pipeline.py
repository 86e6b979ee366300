"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import deduplicate_by_doc_id, disable_broadcast, read_documents
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.packing import pack_documents
from starloom.llm.quality import clean_lines
from starloom.llm.repeats import remove_repeats
from starloom.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.25


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return _unpack_columns(
        clean_lines(_pack_columns(docs)).filter("kept"), "clean_text"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    An unlabelled corpus has no reference languages and is returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.members:
        return docs
    predictions = identify_languages(_pack_columns(docs), model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = JaccardJoin().components(docs).filter("doc_id != component_id")
    return (
        _pack_columns(docs)
        .join(disable_broadcast(duplicates), "doc_id", "left_anti")
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents left empty."""
    deduplicated = remove_repeats(_pack_columns(docs))
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    should_keep = (removed_bytes == 0) | (removed_bytes < F.octet_length("text"))
    return _unpack_columns(deduplicated.filter(should_keep), "kept_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their IDs, into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in a folder, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a struct that protects all columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unpack_columns(df: DataFrame, text_col: str) -> DataFrame:
    """Restore the packed columns, deriving `text` and `n_chars` from `text_col`."""
    overrides = {"text": F.col(text_col), "n_chars": F.length(text_col).cast("long")}
    names = df.schema["row"].dataType.names
    return df.select(
        *(overrides.get(name, F.col("row")[name]).alias(name) for name in names)
    )
