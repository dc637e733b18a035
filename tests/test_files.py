"""Tests for CSV files, workbooks and SQL dumps. All edge-case strings are synthetic test data."""

import random
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campusmart.schemas import BOOLEAN, DATE, INT, LONG, TEXT, schema
from campusmart.sources.catalog import Sources, read_wage_lines
from campusmart.sources.csv_files import (
    export_csv,
    get_latest_export_path,
    read_csv,
    read_export,
    write_csv,
)
from campusmart.sources.wages import store_wage_history
from campusmart.sources.workbooks import read_workbooks
from tests.support import read_csv_rows, session_with_split_size, collect_sorted_tuples
from tests.workbooks import build_inline_rows_xml, write_workbook

SPARK_ERROR = PySparkException, Py4JJavaError
TEXT_FRAGMENTS = [
    "a",
    '"',
    "'",
    ",",
    "\\",
    " ",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "🎓",
]
TEXT_FRAGMENTS += ["NULL", "true", "::", ");", "VALUES ("]


def make_edge_case_rows(fragments: list[str]) -> list[tuple]:
    rng = random.Random(7)
    texts = [
        None,
        "'" * 30_000,
        *("".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3_000)),
    ]
    return [(text, row_id, rng.choice(texts)) for row_id, text in enumerate(texts)]


def test_csv_round_trip_preserves_arbitrary_strings(spark, frame, tmp_path):
    csv_schema = schema(a=TEXT, id=LONG, b=TEXT)
    df = frame(csv_schema, *make_edge_case_rows([*TEXT_FRAGMENTS, "\n", "\r", "\r\n"]))
    write_csv(df, f"{tmp_path}/out")
    assert collect_sorted_tuples(
        read_export(spark, f"{tmp_path}/out", csv_schema)
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        read_csv(spark, f"{tmp_path}/out", csv_schema)
    ) == collect_sorted_tuples(df.replace("", None))


@pytest.mark.parametrize(
    "breaks",
    [[], ["\n"], ["\r"]],
    ids=["one line each", "line feeds", "carriage returns"],
)
def test_large_csv_is_split_across_partitions_even_with_multiline_values(
    spark, frame, tmp_path, breaks
):
    csv_schema = schema(a=TEXT, id=LONG, b=TEXT)
    source_df = frame(csv_schema, *make_edge_case_rows([*TEXT_FRAGMENTS, *breaks]))
    write_csv(source_df.coalesce(1), f"{tmp_path}/out")
    result_df = read_csv(
        session_with_split_size(spark, "16k"), f"{tmp_path}/out", csv_schema
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        source_df.replace("", None)
    )
    assert result_df.select(F.spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize("split_bytes", ["7", "1g"])
def test_mixed_line_endings_and_unescaped_quotes_parse_at_any_split_size(
    spark, tmp_path, split_bytes
):
    content = 'a,b\n1,y\r\n2,5" disk\r3,"\r\n\n4,""x""\n"\n\n5,\uffff\r\n6,3" tape'
    (tmp_path / "t.csv").write_bytes(content.encode())
    df = read_csv(
        session_with_split_size(spark, split_bytes),
        f"{tmp_path}/t.csv",
        schema(a=INT, b=TEXT),
    )
    assert collect_sorted_tuples(df) == [
        (1, "y"),
        (2, '5" disk'),
        (3, '\r\n\n4,"x"\n'),
        (5, "\uffff"),
        (6, '3" tape'),
    ]


def test_reads_third_party_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        '\ufeffname,active,since\r\n"Ana, M.Sc.",True,2011-02-10\r\n'.encode()
    )
    df = read_csv(
        spark, f"{tmp_path}/t.csv", schema(name=TEXT, active=BOOLEAN, since=DATE)
    )
    assert collect_sorted_tuples(df) == [("Ana, M.Sc.", True, date(2011, 2, 10))]


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "one [1].csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text('b,"a remark",a\n4,x,3\n')
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), schema(a=INT, b=INT))
    ) == [(1, 2), (3, 4)]
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path))) == [
        (1, 2, None),
        (3, 4, "x"),
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("a,c\n1,2\n", ValueError),
        ('a,b\n1,"2\n', ValueError),
        ("a,b\n1,x\n", SPARK_ERROR),
        ("a,b\n1\n", SPARK_ERROR),
    ],
)
def test_csv_with_missing_column_or_malformed_record_raises(
    spark, tmp_path, content, error
):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(error):
        read_csv(spark, f"{tmp_path}/t.csv", schema(a=INT, b=INT)).collect()


def test_wage_releases_support_schema_evolution(spark, tmp_path):
    (releases_dir := tmp_path / "releases").mkdir()
    (releases_dir / "9.csv").write_text(
        "kode_provinsi,nama_provinsi,ump_2025,ump_2026\n11,A,1,2\n11,A,3,4\n,Note,,\n"
    )
    (releases_dir / "10.csv").write_text(
        "ump_2027,catatan,kode_provinsi,ump_2026\n7,x,11,\n"
    )
    history_df = store_wage_history(spark, str(releases_dir), f"{tmp_path}/wages")
    assert collect_sorted_tuples(history_df) == [
        ("11", 2025, 0, 3, 3),
        ("11", 2026, 1, None, 4),
        ("11", 2027, 1, 7, 7),
    ]
    assert collect_sorted_tuples(read_wage_lines(spark, str(releases_dir)))[-1] == (
        4,
        11,
        None,
        None,
        None,
        3,
        None,
        7,
    )

    (releases_dir / "11.csv").write_text("kode,ump_2028\n11,8\n")
    with pytest.raises(ValueError, match="11.csv lacks the headings .'kode_provinsi'"):
        store_wage_history(spark, str(releases_dir), f"{tmp_path}/wages")


def test_export_is_sorted_and_superseded_by_next_export(spark, tmp_path):
    first_path = export_csv(
        spark.range(3).selectExpr("id", "-id AS back"),
        str(tmp_path),
        ["back"],
        hidden=["back"],
    )
    second_path = export_csv(spark.range(0), str(tmp_path), ["id"])
    assert read_csv_rows(first_path) == [["id"], ["2"], ["1"], ["0"]]
    assert read_csv_rows(second_path) == [["id"]]
    assert get_latest_export_path(spark, str(tmp_path)).endswith(second_path)


def test_reads_workbooks_with_shared_inline_and_rich_text_strings(spark, tmp_path):
    shared_strings_xml = "<si><t>Name</t></si><si><r><t>a_x000D_</t></r><r><t> &amp; _x005F_x0041_</t></r><rPh><t>no</t></rPh></si>"
    rows_xml = """<row r="1"><c r="B1" t="inlineStr"><is><t>Size</t></is></c><c r="AA1" t="s"><v>0</v></c></row>
        <row r="2"><c r="AA2" t="s"><v>1</v></c></row><row r="3"><c r="B3" s="1"/></row>
        <row r="7"><c r="B7"><f>6*7</f><v>42</v></c></row>"""
    write_workbook(tmp_path / "one é.xlsx", rows_xml, shared_strings_xml)
    write_workbook(
        tmp_path / "two.xlsx",
        build_inline_rows_xml(["Name", "Size"], [" <b>\n", "1"], [None, "2"]),
    )
    (tmp_path / "readme.txt").write_text("not a workbook")
    assert collect_sorted_tuples(
        read_workbooks(spark, str(tmp_path), schema(Name=TEXT, Size=INT))
    ) == [
        ("one é.xlsx", 2, "a\r & _x0041_", None),
        ("one é.xlsx", 7, None, 42),
        ("two.xlsx", 2, " <b>\n", 1),
        ("two.xlsx", 3, None, 2),
    ]


def test_reads_all_workbooks_regardless_of_file_name(spark, tmp_path):
    names = sorted(["a b.xlsx", "_c.xlsx", "D.XLSX", ".e.xlsx", "f[1]%20.xlsx"])
    for name in names:
        write_workbook(tmp_path / name, build_inline_rows_xml(["Name"], [name]))
    assert collect_sorted_tuples(
        read_workbooks(spark, str(tmp_path), schema(Name=TEXT))
    ) == [(name, 2, name) for name in names]


def test_adding_hidden_workbook_changes_fingerprint(spark, empty_dir, tmp_path):
    fingerprints = set()
    for name in ("a.xlsx", "_c.xlsx", ".d.xlsx"):
        write_workbook(tmp_path / name, build_inline_rows_xml(["Name"]))
        fingerprints.add(
            Sources(spark, empty_dir, school_workbooks=str(tmp_path)).fingerprint
        )
    assert len(fingerprints) == 3


def test_workbook_with_missing_column_raises(spark, tmp_path):
    write_workbook(tmp_path / "one.xlsx", build_inline_rows_xml(["Other"], ["x"]))
    with pytest.raises(SPARK_ERROR, match="one.xlsx lacks the headings"):
        read_workbooks(spark, str(tmp_path), schema(Name=TEXT)).collect()


def write_dump(directory: Path, *lines: str) -> str:
    (directory / "dump.sql").write_bytes("\r\n".join(lines).encode())
    return f"{directory}/dump.sql"
