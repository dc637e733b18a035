"""Tests that record framing is independent of input split boundaries. All inputs are synthetic test data."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campusmart.sources.framing import FramedText
from campusmart.sources.scanners import CSV_RECORDS, SQL_STATEMENTS, Scanner
from tests.support import session_with_split_size, measured_work, collect_sorted_tuples

CSV_FRAGMENTS = [b"a", b",", b'"', b'""', b"\n", b"\r\n", b"\r", b" "]
SQL_FRAGMENTS = b"a ; ; ' '' \" E' \\ $$ $f$ /* */ -- - / \\.".split() + [
    b" ",
    b"\n",
    b"\n",
    b" stdin;\n",
    b"\n\\.\n",
]


def text_strategy(fragments: list[bytes]):
    return st.lists(st.sampled_from(fragments), max_size=40).map(
        lambda sampled: b"".join(sampled) + b"\n"
    )


def scan_line_by_line(scanner: Scanner, text: bytes) -> tuple[list[bytes], int]:
    records, state = [b""], 0
    for line in text.split(b"\n")[:-1]:
        (first, *rest), state = scanner.cut(line + b"\n", state)
        records[-1:] = [records[-1] + first, *rest]
    return records, state


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(text_strategy(CSV_FRAGMENTS))
def test_csv_record_boundaries_match_python_csv_reader(text):
    records, _ = scan_result = CSV_RECORDS.cut(text, 0)
    assert scan_line_by_line(CSV_RECORDS, text) == scan_result
    expected = list(filter(None, csv.reader(io.StringIO(text.decode(), newline=""))))
    assert [
        next(csv.reader([record.decode()])) for record in records if record
    ] == expected


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(text_strategy(SQL_FRAGMENTS))
def test_sql_line_by_line_scan_matches_full_scan(text):
    (expected, expected_state), (actual, actual_state) = SQL_STATEMENTS.cut(
        text, 0
    ), scan_line_by_line(SQL_STATEMENTS, text)
    assert expected_state == actual_state and list(map(bytes.split, expected)) == list(
        map(bytes.split, actual)
    )


@pytest.mark.parametrize("split_bytes", ["97", "1000"])
def test_shuffles_only_records_spanning_splits_and_preserves_order(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    values = [
        "".join(rng.choices(["x", ";", "\n", "''", "--", "/*", '"'], k=k))
        for k in [*range(60), 400, 1, 1]
    ]
    statements = [f"SELECT '{value}'" for value in values]
    for name in ("a.sql", "b.sql"):
        file_size = (tmp_path / name).write_text(";\n".join([*statements, ""]))
    session = session_with_split_size(spark, split_bytes)
    framed_text = FramedText(session, str(tmp_path), SQL_STATEMENTS)

    session.conf.set("spark.sql.files.maxPartitionBytes", "53")
    with measured_work(spark) as metrics:
        records = collect_sorted_tuples(framed_text.records())
    assert [(file_no, record) for file_no, _, record in records] == [
        (n, statement) for n in (0, 1) for statement in statements
    ]
    assert 0 < metrics["shuffled"] <= 4 * file_size / int(split_bytes)
