"""Read the first sheet of multiple .xlsx workbooks.

A workbook is a non-splittable zip archive, and the format limits a sheet to about a million rows. Each task therefore
processes whole workbooks and streams their rows, with no shuffle. Formulas return their cached values. Styles,
including date formats, are not applied.
"""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmart.sources.whole_files import scan_files

_BATCH_ROWS = 10_000

# OOXML escape sequence for characters that XML cannot represent, such as _x000D_ for a carriage return.
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the data rows of a workbook, or of every workbook in a folder.

    Schema fields are matched to the header row by name, in any order; a missing header raises an error. Each row
    also includes its ``workbook`` name and its ``row_no`` in the sheet. Empty rows are skipped.
    """
    column_names = schema.names
    arrow_schema = pa.schema(
        {"workbook": pa.string(), "row_no": pa.int32(), "cells": pa.list_(pa.string())}
    )

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                rows = _iter_table_rows(name.as_py(), content.as_py(), column_names)
                for chunk in batched(rows, _BATCH_ROWS):
                    yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    df = scan_files(spark, path, ".xlsx").mapInArrow(
        parse_workbooks, "workbook string, row_no int, cells array<string>"
    )
    typed_cols = (
        F.col("cells")[index].cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return df.select("workbook", "row_no", *typed_cols)


def _iter_table_rows(
    name: str, content: bytes, column_names: list[str]
) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rows = _iter_sheet_rows(archive)
        _, header = next(rows, (0, {}))
        positions = {text: column for column, text in reversed(header.items())}
        if missing := [col for col in column_names if col not in positions]:
            raise ValueError(f"The first sheet of {name} lacks the headings {missing}")
        for row_no, cells in rows:
            yield {
                "workbook": name,
                "row_no": row_no,
                "cells": [cells.get(positions[col]) for col in column_names],
            }


def _iter_sheet_rows(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield the row number and the values, keyed by column number, of each non-empty row in the first sheet."""
    sheet_part, strings_part = _locate_parts(archive)
    shared_strings = (
        [_text(item) for item in _iter_xml_elements(archive, strings_part, "si")]
        if strings_part
        else []
    )
    row_no = 0
    for row in _iter_xml_elements(archive, sheet_part, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = (
                _parse_column_number(cell.get("r"))
                if "r" in cell.attrib
                else column + 1
            )
            if (inline_string := cell.find("{*}is")) is not None:
                cells[column] = _text(inline_string)
            elif value := cell.findtext("{*}v"):
                cells[column] = (
                    shared_strings[int(value)] if cell.get("t") == "s" else value
                )
        if cells:
            yield row_no, cells


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (not necessarily sheet1.xml) and the shared strings table."""
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    sheet_id = next(
        value for attribute, value in first_sheet.items() if attribute.endswith("}id")
    )
    parts_by_id, parts_by_type = {}, {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        parts_by_id[relationship.get("Id")] = parts_by_type[
            posixpath.basename(relationship.get("Type"))
        ] = member
    return parts_by_id[sheet_id], parts_by_type.get("sharedStrings")


def _iter_xml_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich-text runs of a string item, excluding phonetic hints."""
    text = "".join(
        part.text or ""
        for part in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
