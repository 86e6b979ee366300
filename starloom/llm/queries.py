"""Reports that apply one operator each to the `documents.parquet` of a folder.

They return sizes and checksums rather than texts and ids, which makes two runs cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import BytePairCodec, decode_ids, encode_texts
from starloom.llm.corpus import read_documents, text_or_empty
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.packing import pack_documents
from starloom.llm.quality import clean_lines
from starloom.llm.repeats import remove_repeats
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_files import TokenFiles
from starloom.llm.tokenizing import ID_TYPE
from starloom.sources.scratch import create_scratch_folder


def _size(value: Column | str) -> Column:
    return F.octet_length(value).cast("long")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the minimum ID in its near-duplicate component."""
    return JaccardJoin().components(read_documents(spark, folder))


def token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    return count_tokens(read_documents(spark, folder)).select(
        "doc_id",
        _size(text_or_empty()).alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_documents(spark, folder).withColumn("held_out", held_out)
    model = fit_language_model(documents.filter("NOT held_out"))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, filter flags and length after cleaning."""
    return clean_lines(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's BPE token IDs and decoded text."""
    codec = BytePairCodec()
    return decode_ids(encode_texts(read_documents(spark, folder), codec), codec).select(
        "doc_id",
        (_size("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    files = TokenFiles(spark, create_scratch_folder(spark, "tokens"))
    files.write(read_documents(spark, folder))
    return files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return pack_documents(read_documents(spark, folder)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal counts for 100-byte repeats and a digest of the remainder."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        _size(text_or_empty()).alias("n_bytes"),
        (_size(text_or_empty()) - _size("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
