"""Read CSV files with headers as strings, in parallel even within a single large file.

Spark's CSV reader cannot split a file across tasks in multiline mode, applies one header to all
files, and does not distinguish missing fields from empty ones. This module instead reads the files
as splittable text and reassembles multiline records.

The first pass records only where quotes open and close. The second extracts and materializes the
headers and multiline records. All other records are parsed directly from the source files.

A *block* is a Spark input split. Only a few statistics per block and one header per file are
collected to the driver, comparable in size to the file listing Spark holds to plan the scan.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.frames import create_local_df, union_all
from starloom.sources.landing import Files, is_hidden, extract_file_name
from starloom.sources.scratch import materialize

# Strings that represent null in spreadsheet and DataFrame exports.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Quoting begins only at the start of a field and ends at the closing quote. Elsewhere, quotes are literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_RECORD_END_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"[^,]*+(?:,{_FIELD_PATTERN})*+\z'

_QUOTE_FLAGS = ("opens", "closes")
_MASK_BITS = 64
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33
_BLOCK_KEY = ["path", "block_start", "block_length"]
_MOST_BROADCAST_BLOCKS = 1_000_000
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field."""


@dataclass(frozen=True)
class CsvFiles:
    """The result of a CSV scan, before column selection."""

    summaries: DataFrame
    """One row per file: `file_name`, `header` (empty for a blank file) and `record_count`."""
    groups: Mapping[str, DataFrame]
    """The `records` of each file group. Each group can be read without scanning the others."""

    @property
    def records(self) -> DataFrame:
        """One row per data record: `file_name`, `header`, `text` and `fields`."""
        return union_all(self.groups.values())


class _Block(NamedTuple):
    """A block's position in its file. `entry` is 1 if it starts inside quotes, otherwise 0."""

    path: str
    block_start: int
    block_length: int
    file_name: str
    first: int
    last: int
    to_line_no: int
    entry: int
    header_line_no: int | None


_BLOCK_SCHEMA = """path string, block_start long, block_length long, file_name string, first long,
    last long, to_line_no long, entry int, header_line_no long"""
_SPAN_SCHEMA = "file_name string, start long, end long"
_SUMMARY_SCHEMA = "file_name string, header array<string>, record_count long"


def has_missing_fields() -> Column:
    """Check whether a record has fewer fields than its file's header."""
    return F.size("fields") < F.size("header")


def has_extra_fields() -> Column:
    """Check whether a record has more fields than its file's header."""
    # Counting commas rules out nearly every record without splitting it.
    comma_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(",")))
    return (comma_count >= F.size("header")) & (F.size("fields") > F.size("header"))


def parse_fields() -> Column:
    """Parse a record's fields, treating only unquoted empty fields as null."""
    return F.transform(
        _split_raw_fields(F.col("text")), lambda x: F.when(x != "", _unquote(x))
    )


def field_at(index: Column | int, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Return the field at a zero-based index, or null if it is missing or a null token."""
    text = F.get("fields", index)
    return F.when(~text.isin(*null_tokens), text) if null_tokens else text


def select_columns(
    records_df: DataFrame,
    column_mapping: Mapping[str, str],
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Select string columns by header name, alias them per the mapping and add `_source_file`.

    A value is null if the file lacks the column, the record is too short, or it is a null token.
    """

    def get_field(name: str) -> Column:
        return field_at((F.array_position("header", name) - 1).cast("int"), null_tokens)

    columns = (get_field(name).alias(alias) for name, alias in column_mapping.items())
    return records_df.select(*columns, F.col("file_name").alias("_source_file"))


def scan_csv(
    spark: SparkSession, files: Files, group_key: Callable[[str], str] = lambda name: ""
) -> CsvFiles:
    """Parse files into records and fields, grouped by applying `group_key` to each file name.

    Empty lines between records are skipped and values are not trimmed. Raises `UnclosedQuoteError`
    if a file ends inside a quoted field.
    """
    if hidden_files := [name for name, path in files.items() if is_hidden(path)]:
        raise ValueError(
            f"Spark cannot open {', '.join(hidden_files)}; rename such files"
        )
    # Every pass must produce the same input splits, even if the executor count changes.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    paths = defaultdict(list)
    for name, path in files.items():
        paths[group_key(name)].append(path)
    line_dfs = {
        group: _read_lines(spark, paths[group]) for group in list(paths) or [""]
    }

    masks_df = materialize(_build_quote_masks(union_all(line_dfs.values())))
    candidate_spans_df = _find_candidate_spans(masks_df)
    block_stats = _summarize_blocks(masks_df, candidate_spans_df).collect()
    blocks, cross_block_spans = _resolve_block_positions(block_stats)
    maybe_broadcast = (
        F.broadcast if len(blocks) <= _MOST_BROADCAST_BLOCKS else lambda df: df
    )
    blocks_df = maybe_broadcast(create_local_df(spark, blocks, _BLOCK_SCHEMA))

    line_dfs = {
        group: _assign_line_numbers(df, blocks_df) for group, df in line_dfs.items()
    }
    if multiline_groups := {
        group_key(block.file_name) for block in block_stats if block.any_opens
    }:
        spans_df = create_local_df(spark, cross_block_spans, _SPAN_SCHEMA)
        spans_df = spans_df.union(
            _find_intra_block_spans(blocks_df, candidate_spans_df)
        )
        line_no = F.explode(F.sequence("start", "end")).alias("line_no")
        span_lines_df = materialize(spans_df.select("file_name", "start", line_no))
    for group, df in line_dfs.items():
        if group in multiline_groups:
            line_dfs[group] = df.join(span_lines_df, ["file_name", "line_no"], "left")
        else:
            line_dfs[group] = df.withColumn("start", F.lit(None).cast("long"))

    needs_assembly = F.col("is_header") | F.col("start").isNotNull()
    assembled_df = materialize(
        _assemble_records(union_all(line_dfs.values()).filter(needs_assembly))
    )
    summaries_df = _summarize_files(files, block_stats, assembled_df)
    text = _strip_carriage_return()
    fields = _fields(F.col("text")).alias("fields")

    def build_records(group: str) -> DataFrame:
        names = [name for name in files if group_key(name) == group]
        multiline_df = assembled_df.filter(
            ~F.col("is_header") & F.col("file_name").isin(names)
        )
        single_line_df = line_dfs[group].filter(~needs_assembly & ~_is_empty_line())
        return (
            union_all(
                df.select("file_name", text) for df in (single_line_df, multiline_df)
            )
            .join(maybe_broadcast(summaries_df), "file_name", "left")
            .select("file_name", "header", "text", fields)
        )

    return CsvFiles(summaries_df, {group: build_records(group) for group in line_dfs})


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line as `text`, with line IDs that are consecutive within each block."""
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
        "_metadata.file_block_length AS block_length",
        f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1} AS line_id",
        "value AS text",
    )


def _is_empty_line() -> Column:
    return F.col("text").isin("", "\r")


def _strip_carriage_return() -> Column:
    return F.expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
    )


def _build_quote_masks(lines_df: DataFrame) -> DataFrame:
    """Count each block's lines and build flag bitmasks per chunk (`stretch`) with flagged lines.

    `opens` means the line ends inside quotes when parsed from the start of a record. `closes` means
    it ends the record when parsed from inside quotes. Which case applies is resolved later.
    """
    text, line_id = F.col("text"), F.col("line_id")
    flags = {
        "opens": text.contains('"') & ~text.rlike(_COMPLETE_RECORD_PATTERN),
        "closes": text.contains('"') & text.rlike(_RECORD_END_PATTERN),
    }
    chunk_start = F.when(
        F.col("opens") | F.col("closes"), line_id - line_id % _MASK_BITS
    )
    line_bit = F.expr(f"shiftleft(1L, int(line_id % {_MASK_BITS}))")
    return (
        lines_df.withColumns(flags)
        .groupBy(*_BLOCK_KEY, chunk_start.alias("stretch"))
        .agg(
            F.min(line_id).alias("first"),
            F.max(line_id).alias("last"),
            F.min(F.when(~_is_empty_line(), line_id)).alias("first_filled"),
            F.count_if(~_is_empty_line()).alias("filled"),
            *(
                F.bit_or(F.when(F.col(flag), line_bit).otherwise(0)).alias(flag)
                for flag in _QUOTE_FLAGS
            ),
        )
    )


def _find_candidate_spans(masks_df: DataFrame) -> DataFrame:
    """Find `start` and `end` line IDs of each block's multiline records for both `entry` states.

    A boundary in another block is null. A line that only opens or only closes resets the quote
    state regardless of its previous value, while a line with both flags toggles it. The state after
    any line is therefore determined by the latest reset and the number of toggles since.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY, "entry").orderBy("line_id")
    transition_no = F.col("turn")
    entry_state = F.col("entry")
    last_reset = F.max(F.expr("if(opens != closes, turn - int(opens), NULL)")).over(
        block_window
    )
    return (
        _find_quote_transitions(masks_df)
        .withColumn("entry", F.explode(F.lit([0, 1])))
        .withColumn("turn", F.row_number().over(block_window))
        .withColumn("state", (transition_no - F.coalesce(last_reset, -entry_state)) % 2)
        .withColumn(
            "before", F.coalesce(F.lag("state").over(block_window), entry_state)
        )
        .filter("state != before")
        .withColumn("edge", F.row_number().over(block_window))
        .withColumn("next", F.lead("line_id").over(block_window))
        .filter("state = 1 OR edge = 1")
        .selectExpr(
            *_BLOCK_KEY,
            "entry",
            "if(state = 1, line_id, NULL) AS start",
            "if(state = 1, next, line_id) AS end",
        )
    )


def _summarize_blocks(masks_df: DataFrame, candidate_spans_df: DataFrame) -> DataFrame:
    """Aggregate line statistics and candidate cross-block record boundaries for each block."""
    start, end = F.col("start"), F.col("end")
    unclosed_starts = (
        F.max(F.when(end.isNull() & (F.col("entry") == state), start))
        for state in (0, 1)
    )
    return (
        masks_df.unionByName(candidate_spans_df, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("first_filled").alias("first_filled"),
            F.sum("filled").alias("filled"),
            F.bool_or(F.col("opens") != 0).alias("any_opens"),
            F.max(F.when(start.isNull(), end)).alias("first_end"),
            F.array(*unclosed_starts).alias("left_open"),
        )
        .withColumn("file_name", extract_file_name(F.col("path")))
    )


def _resolve_block_positions(
    block_stats: list[Row],
) -> tuple[list[_Block], list[tuple[str, int, int]]]:
    """Resolve each block's line offset and quote state, and list the cross-block record spans."""
    line_counts = Counter()
    header_line_nos = {}
    unclosed_starts = {}
    blocks, cross_block_spans = [], []
    for block in sorted(
        block_stats, key=lambda block: (len(block.path), block.path, block.block_start)
    ):
        name = block.file_name
        offset = line_counts[name] + 1 - block.first
        entry_state = int(name in unclosed_starts)
        line_counts[name] = block.last + offset
        if block.first_filled is not None:
            header_line_nos.setdefault(name, block.first_filled + offset)
        if entry_state and block.first_end is not None:
            cross_block_spans.append(
                (name, unclosed_starts.pop(name), block.first_end + offset)
            )
        if block.left_open[entry_state] is not None:
            unclosed_starts[name] = block.left_open[entry_state] + offset
        extent = (
            block[column] for column in (*_BLOCK_KEY, "file_name", "first", "last")
        )
        blocks.append(_Block(*extent, offset, entry_state, header_line_nos.get(name)))
    if unclosed_starts:
        name = min(unclosed_starts)
        raise UnclosedQuoteError(
            f"{name}: unclosed quote from line {unclosed_starts[name]}"
        )
    return blocks, cross_block_spans


def _find_intra_block_spans(
    blocks_df: DataFrame, candidate_spans_df: DataFrame
) -> DataFrame:
    """Find the `start` and `end` line numbers of multiline records contained in a single block."""
    return (
        candidate_spans_df.dropna(subset=["start", "end"])
        .join(blocks_df, [*_BLOCK_KEY, "entry"])
        .selectExpr(
            "file_name", "start + to_line_no AS start", "end + to_line_no AS end"
        )
    )


def _assign_line_numbers(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return `file_name`, `line_no`, `text` and `is_header`. Splits must match the first pass."""
    line_no = """if(line_id BETWEEN first AND last, line_id + to_line_no,
        raise_error(path || ' changed while it was being read'))"""
    return lines_df.join(blocks_df, _BLOCK_KEY, "left").selectExpr(
        "file_name",
        f"{line_no} AS line_no",
        "text",
        f"{line_no} <=> header_line_no AS is_header",
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records, each with its `text` and non-empty line count (`filled`)."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    return lines_df.groupBy(
        "file_name", F.coalesce("start", "line_no").alias("start")
    ).agg(
        F.bool_or("is_header").alias("is_header"),
        F.array_join(sorted_lines["text"], "\n").alias("text"),
        F.count_if(~_is_empty_line()).alias("filled"),
    )


def _summarize_files(
    files: Files, block_stats: list[Row], assembled_df: DataFrame
) -> DataFrame:
    """Return each file's header and record count, using line counts to avoid parsing records."""
    header = F.max(F.when(F.col("is_header"), _fields(F.col("text"))))
    extra_lines = F.sum(F.expr("if(is_header, filled, filled - 1)"))
    by_file = assembled_df.withColumn("text", _strip_carriage_return()).groupBy(
        "file_name"
    )
    headers, record_counts = {}, Counter()
    for block in block_stats:
        record_counts[block.file_name] += block.filled
    for name, column_names, extra_line_count in by_file.agg(
        header, extra_lines
    ).collect():
        headers[name] = column_names
        record_counts[name] -= extra_line_count
    summaries = [(name, headers.get(name, []), record_counts[name]) for name in files]
    return create_local_df(assembled_df.sparkSession, summaries, _SUMMARY_SCHEMA)


def _find_quote_transitions(masks_df: DataFrame) -> DataFrame:
    """Find the lines that may change the parser's quote state.

    In a fully quoted file, every line has `closes` set, but the flag has no effect directly after a
    line that only closes. The bitmasks filter out these lines without sorting the file.
    """
    bit_index = F.col("place")
    opens, closes = F.col("opens"), F.col("closes")
    already_closed = F.shiftleft(closes.bitwiseAND(F.bitwise_not(opens)), 1)
    transition_mask = opens.bitwiseOR(closes.bitwiseAND(F.bitwise_not(already_closed)))
    return (
        masks_df.filter(transition_mask != 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1))))
        .filter(F.bit_get(transition_mask, bit_index) == 1)
        .select(
            *_BLOCK_KEY,
            (F.col("stretch") + bit_index).alias("line_id"),
            *((F.bit_get(flag, bit_index) == 1).alias(flag) for flag in _QUOTE_FLAGS),
        )
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    content = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _fields(record: Column) -> Column:
    """Split a record into values, with fast paths for unquoted and fully quoted records."""
    quote, separator = F.lit('"'), F.lit('","')
    content = F.substring(record, 2, F.length(record) - 2)
    is_enclosed = record.startswith('"') & record.endswith('"') & (record != '"')
    is_simply_quoted = is_enclosed & ~F.replace(content, separator).contains('"')
    # Splitting on a single character avoids regex matching.
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(is_simply_quoted, F.split(F.replace(content, separator, quote), '"'))
        .otherwise(F.transform(_split_raw_fields(record), _unquote))
    )
