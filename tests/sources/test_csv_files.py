"""Tests for the parallel CSV reader. All malformed input here is synthetic."""

import csv
import io
from pathlib import Path
from random import Random

import pytest

from starloom.session import overriding
from starloom.sources.csv_files import UnclosedQuoteError, select_columns, scan_csv
from starloom.sources.landing import list_landed_files, unpack_files
from starloom.sources.scratch import create_scratch_folder
from tests.brute_force import parse_csv_records
from tests.support import assert_same_rows, create_df, collect_rows, write_files

TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}


def generate_edge_case_csv(seed, quoting=csv.QUOTE_MINIMAL):
    """Generate CSV text with quoted line breaks and commas, escaped quotes and stray quotes."""
    rng, buffer = Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
    tokens = ["a", "é", " ", ",", '"', '""', "\n", "\n\n", "\\"]
    for _ in range(150):
        fields = range(rng.randrange(4))
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in fields
        )
        buffer.write(rng.choice(["", "", "", '5" nail,x\n', '"a"b",c\n']))
    return buffer.getvalue()


def scan(spark, folder):
    return scan_csv(spark, list_landed_files(spark, folder))


def assert_matches_python_csv(scan_result, texts):
    parsed = {
        name: list(map(tuple, parse_csv_records(text))) or [()]
        for name, text in texts.items()
    }
    assert {
        name: (tuple(header), count)
        for name, header, count in collect_rows(scan_result.summaries)
    } == {name: (records[0], len(records) - 1) for name, records in parsed.items()}
    assert_same_rows(
        (
            (name, tuple(fields))
            for name, fields in collect_rows(scan_result.records, "file_name", "fields")
        ),
        ((name, record) for name, records in parsed.items() for record in records[1:]),
    )


def test_handles_arbitrary_split_boundaries(either_plan, tmp_path):
    texts = {
        "awkward.csv": generate_edge_case_csv(1),
        "a b+c%20.csv": generate_edge_case_csv(2),
        "all quoted.csv": generate_edge_case_csv(4, csv.QUOTE_ALL),
        "rarely spanning.csv": ('"a",""\n' * 60 + '"b\n""c"",""d""\ne","f"\n') * 5,
        "plain.csv": "\n\na,b\n" + "1,2\n" * 200 + "3,4",
        "windows.csv": 'a,b\r\n1,"x\r\ny"\r\n\r\n2,z\r\n',
        "header.csv": '"a\nb",c\n',
        "blank.csv": "\n",
        "nothing [1].CSV": "",
        "no {ending}*": "a\n1\n",
    }
    with overriding(either_plan, TINY_SPLIT_SETTINGS):
        assert_matches_python_csv(
            scan(either_plan, write_files(tmp_path, texts)), texts
        )


def test_multiline_record_can_span_splits_containing_no_quotes(either_plan, tmp_path):
    long_field = '"' + "a,b\n\n" * 400 + '"'
    texts = {
        "body.csv": f"a,b\n1,{long_field}\n{long_field},{long_field}\n2,3\n",
        "late header.csv": "\n" * 1000 + f"{long_field},b\n1,2\n",
    }
    with overriding(either_plan, TINY_SPLIT_SETTINGS):
        assert_matches_python_csv(
            scan(either_plan, write_files(tmp_path, texts)), texts
        )


def test_file_group_with_single_line_records_is_not_shuffled(either_plan, tmp_path):
    folder = write_files(
        tmp_path, {"plain": 'a,b\n"1,2",3\n', "spanning": 'a\n"1\n2"\n'}
    )
    records_df = scan_csv(
        either_plan, list_landed_files(either_plan, folder), str
    ).groups["plain"]
    assert (
        "hashpartitioning"
        not in records_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [record.fields for record in records_df.collect()] == [["1,2", "3"]]


def test_archived_file_is_unpacked_into_parts_and_read_as_one_file(spark):
    text = generate_edge_case_csv(3)
    lines = [
        ("_a b/+%41_1.txt", n, line) for n, line in enumerate(text.split("\n")[:-1], 1)
    ]
    archive_df = create_df(
        spark, lines[::-1], "file_name string, line_no long, line_text string"
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        folder = unpack_files(archive_df)
    assert len(list(Path(folder).glob("*/part-*"))) > 4
    assert_matches_python_csv(scan(spark, folder), {"_a b/+%41_1.txt": text})


def test_preserves_values_except_exact_null_tokens(spark, tmp_path):
    text = '\ufeffzip,city\n01234,NA\n"null", NA\nna,"a ""b"", c"\n7\n'
    records_df = scan(spark, write_files(tmp_path, {"a.csv": text})).records
    names = ["zip", "city", "state"]
    assert collect_rows(
        select_columns(records_df, dict(zip(names, names))), *names
    ) == [
        (None, " NA", None),
        ("01234", None, None),
        ("7", None, None),
        ("na", 'a "b", c', None),
    ]


def test_unclosed_quote_raises_unless_file_is_excluded(spark, tmp_path):
    folder = write_files(
        tmp_path, {"good.csv": "a\n1\n", "bad.csv": 'a\n"1\n2"\n"3\n4\n'}
    )
    with pytest.raises(UnclosedQuoteError, match="bad.csv: unclosed quote from line 4"):
        scan(spark, folder)
    assert scan_csv(spark, {"good.csv": f"{folder}/good.csv"}).records.count() == 1


def test_multiline_record_does_not_checkpoint_entire_file(spark, tmp_path):
    rng = Random(0)
    scratch_dir = create_scratch_folder(spark, "measured")
    text = 'a\n"b\nc"\n' + "".join(f"{rng.getrandbits(256)}\n" for _ in range(20_000))
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", scratch_dir)
    assert (
        scan(session, write_files(tmp_path, {"big.csv": text})).records.count()
        == 20_001
    )
    assert (
        0
        < sum(part.stat().st_size for part in Path(scratch_dir).rglob("part-*"))
        < len(text) / 20
    )


def test_read_fails_if_split_boundaries_change_after_scan(spark, tmp_path):
    scan_result = scan(
        spark, write_files(tmp_path, {"a.csv": generate_edge_case_csv(1)})
    )
    with overriding(spark, TINY_SPLIT_SETTINGS), pytest.raises(
        Exception, match="changed while"
    ):
        scan_result.records.count()
